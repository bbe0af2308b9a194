"""Semicolon-delimited 33-field student records with typed columns and rejects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintwork.operators.relational import computed_once

# Field names in line order, and the fields that hold integers.
STUDENT_FIELDS = [
    "school", "sex", "age", "address", "famsize", "pstatus", "medu", "fedu", "mjob", "fjob", "reason",
    "guardian", "traveltime", "studytime", "failures", "schoolsup", "famsup", "paid", "activities", "nursery",
    "higher", "internet", "romantic", "famrel", "freetime", "goout", "dalc", "walc", "health", "absences",
    "g1", "g2", "g3",
]
INTEGER_FIELDS = {
    "age", "medu", "fedu", "traveltime", "studytime", "failures", "famrel", "freetime", "goout", "dalc",
    "walc", "health", "absences", "g1", "g2", "g3",
}
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


@dataclass
class StudentRecords:
    good: DataFrame
    rejected: DataFrame


def parse_student_lines(lines: DataFrame, line: str = "line", key: str = "line_no") -> StudentRecords:
    """Remove double quotes, split on ';' and type the first 33 fields; other lines are rejected."""
    split = lines.select(key, line, F.split(F.regexp_replace(F.col(line), '"', ""), ";", -1).alias("__parts"))
    parts = F.col("__parts")
    cols, checks = [], [F.size(parts) >= len(STUDENT_FIELDS)]
    for i, name in enumerate(STUDENT_FIELDS):
        raw = F.get(parts, i)
        if name in INTEGER_FIELDS:
            value = F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast("int"))
            checks.append(value.isNotNull())
            cols.append(value.alias(name))
        else:
            cols.append(raw.alias(name))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    tagged = computed_once(split, [key, line], [F.coalesce(ok, F.lit(False)).alias("__ok"), *cols])
    return StudentRecords(tagged.filter("__ok").select(key, *STUDENT_FIELDS),
                          tagged.filter(~F.col("__ok")).select(key, line))
