"""Hand-made odd rows through the parsers and round trips. All values are made up for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from flintwork.sources.messages import parse_labelled_messages
from flintwork.sources.student_records import parse_student_lines


def test_labelled_message_rules(spark):
    ts = dt.datetime(2023, 1, 1)
    rows = [(1, ts, "s", "ham\thello there"), (1, ts, "s", "ham\thello there"), (2, ts, None, " spam \twin\tnow"),
            (3, ts, "s", "HAM\tupper"), (4, ts, "s", "no tab"), (5, ts, "s", "ham\t"), (6, ts, "s", "\ttext")]
    parsed = parse_labelled_messages(spark.createDataFrame(rows, "msg_id bigint, sent_at timestamp, sender string, line string"))
    valid = {r.msg_id: (r.label, r.content, r.is_spam) for r in parsed.valid.collect()}
    assert valid == {1: ("ham", "hello there", 0), 2: ("spam", "win now", 1), 5: ("ham", "", 0)}
    assert sorted(r.msg_id for r in parsed.quarantine.collect()) == [3, 4, 6]


def test_student_line_rules(spark):
    good = '"GP";"F";18;"U";"GT3";"A";4;4;"at_home";"teacher";"course";"mother";2;2;0;"yes";"no";"no";"no";"yes";"yes";"no";"no";4;3;4;1;1;3;6;"5";"6";6'
    lines = [good, good.replace(";18;", ";1O;"), good.replace(";18;", "; 7;"), good + ";extra",
             good.rsplit(";", 2)[0], "school;sex;age", "", good.replace(";6;", ";+6;", 1)]
    out = parse_student_lines(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string"))
    assert sorted(r.line_no for r in out.good.collect()) == [0, 3, 7]
    first = out.good.filter("line_no = 0").first()
    assert (first.school, first.age, first.g1, first.g3) == ("GP", 18, 5, 6)
