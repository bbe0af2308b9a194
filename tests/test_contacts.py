import re
from collections import Counter

import pytest

from flintwork.plans import contacts as C
from tests.compare import assert_matches

CASES = [
    (C.contact_report_sql, C.CONTACT_REPORT_SQL),
    (C.contact_filter_counts, C.CONTACT_FILTER_COUNTS_SQL),
    (C.contact_sort_orders, C.CONTACT_SORT_ORDERS_SQL),
    (C.extract_join_inner, C.EXTRACT_JOIN_INNER_SQL),
    (C.extract_join_left, C.EXTRACT_JOIN_LEFT_SQL),
    (C.extract_join_right, C.EXTRACT_JOIN_RIGHT_SQL),
    (C.extract_csv_export, C.EXTRACT_CSV_EXPORT_SQL),
    (C.extract_set_counts, C.EXTRACT_SET_COUNTS_SQL),
    (C.contact_change_report, C.CONTACT_CHANGE_REPORT_SQL),
    (C.reconcile_extracts, C.RECONCILE_EXTRACTS_SQL),
    (C.contacts_to_parquet, C.CONTACTS_TO_PARQUET_SQL),
    (C.contacts_avro_parquet, C.CONTACTS_AVRO_PARQUET_SQL),
    (C.contacts_jdbc_roundtrip, C.CONTACTS_JDBC_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_contacts_match_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_matches(job(spark, folder), folder, sql)


def _groups_one_by_one(rows):
    """Smallest id of each id's group, joined row by row."""
    root, owner = {row.id: row.id for row in rows}, {}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for row in rows:
        digits = re.sub("[^0-9]", "", row.phone or "")
        digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
        for address in filter(None, [digits, (row.email or "").strip().lower()]):
            low, high = sorted([find(row.id), find(owner.setdefault(address, row.id))])
            root[high] = low
    return {key: find(key) for key in root}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_duplicate_contacts_are_grouped(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = C._contacts(spark, folder).union(C._updates(spark, folder)).collect()
    wanted = _groups_one_by_one(rows)
    sizes = Counter(wanted.values())
    got = C.link_duplicate_contacts(spark, folder).collect()
    assert sorted(tuple(row) for row in got) == sorted((key, name, sizes[name]) for key, name in wanted.items())


def test_long_chains_and_blank_addresses(spark):
    # Contacts made up for this test: 40 ids in a chain of shared phones and e-mails, in mixed spellings.
    rows = [(f"{i:02}", None, f"+1 (555) 555-{i // 2:04}", f" Made.Up{(i + 1) // 2}@Example.com ") for i in range(40)]
    rows += [("x", None, None, "  "), ("y", None, "none", ""), ("z", None, "555555" + "0003", None)]
    frame = spark.createDataFrame(rows, "id string, student_name string, phone string, email string")
    got = {row.id: (row.group_id, row.group_size) for row in C.group_duplicates(frame).collect()}
    assert got == {**{f"{i:02}": ("00", 41) for i in range(40)}, "z": ("00", 41), "x": ("x", 1), "y": ("y", 1)}
    assert C.group_duplicates(frame.limit(0)).count() == 0
