"""Results that jobs store beside the one they return."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flintwork.plans import contacts, flowers, messages, students
from flintwork.session import output_path, read_table
from tests.compare import assert_matches


def test_projected_flowers_and_their_spectrum(spark, sf_small):
    costs = {row.k: row.cost for row in flowers.cluster_flowers_pca(spark, sf_small).collect()}
    projected = spark.read.parquet(output_path(spark, "projected_flowers", sf_small))
    assert projected.columns == ["sample_id", "pc1", "pc2", "pc3"] and projected.count() == flowers.flower_center(spark, sf_small).count()
    values = [row.singular_value for row in spark.read.parquet(output_path(spark, "flower_spectrum", sf_small)).collect()]
    assert np.isclose(sum(value**2 for value in values), costs[1], rtol=1e-6)


def test_split_counts_and_rejected_students(spark, sf_small):
    split = messages.message_stratified_split(spark, sf_small)
    counts = spark.read.parquet(output_path(spark, "message_split_counts", sf_small))
    assert counts.exceptAll(split.groupBy("is_spam", "split").agg(F.count("*").alias("messages"))).isEmpty() and counts.count() == 4
    good, lines = students.load_student_records(spark, sf_small), read_table(spark, sf_small, "student_lines")
    rejected = spark.read.parquet(output_path(spark, "rejected_students", sf_small))
    assert good.count() + rejected.count() == lines.count() and rejected.columns == ["line_no", "line"]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_contacts_in_the_order_of_their_numbers(spark, data_root, which):
    assert_matches(contacts.contacts_by_number(spark, f"{data_root}/{which}"), f"{data_root}/{which}", contacts.CONTACTS_BY_NUMBER_SQL)


def test_numbers_in_text_ids(spark, table_dir):
    ids = ["10", "9", " 07 ", "7", "+7", "-3", "9" * 30, "1.5", "", "x1"]
    frame = spark.createDataFrame([(i, None, None, None) for i in ids], "id string, student_name string, phone string, email string")
    frame.write.parquet(f"{table_dir}/contacts.parquet")
    frame.limit(0).write.parquet(f"{table_dir}/contact_updates.parquet")
    found = contacts.contacts_by_number(spark, table_dir).orderBy("position").collect()
    assert [row.id for row in found] == ["", "1.5", "9" * 30, "x1", "-3", " 07 ", "+7", "7", "9", "10"]


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_merged_groups_take_each_field_from_the_best_row(spark, data_root, which):
    folder = f"{data_root}/{which}"
    group = {row.id: row.group_id for row in contacts.link_duplicate_contacts(spark, folder).collect()}
    rows = [(late, row) for late, table in enumerate([contacts._contacts, contacts._updates]) for row in table(spark, folder).collect()]
    rows.sort(key=lambda r: (len(r[1].student_name or ""), r[0], *((v is not None, v or "") for v in (r[1].email, r[1].phone, r[1].student_name))), reverse=True)
    found = {row.group_id: row for row in contacts.merge_linked_contacts(spark, folder).collect()}
    assert set(found) == set(group.values())
    for name, merged in found.items():
        own = [row for _, row in rows if group[row.id] == name]
        assert merged.ids == sorted({row.id for row in own})
        for field in ("student_name", "phone", "email"):
            assert merged[field] == next((row[field] for row in own if re.search(r"\S", row[field] or "")), None)
