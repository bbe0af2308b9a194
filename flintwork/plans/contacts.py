"""Contact list jobs: SQL report, filters, sort orders, joins and reconciliation
of two extracts, and round trips through delimited text, Parquet and JDBC.

The contact list has text columns id, student_name, phone and email; the
update extract has the same columns.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.operators.components import connected_components, shared_value_links
from flintwork.operators.ordering import with_positions
from flintwork.operators.relational import best_row_per_key, prefixed_join, set_comparison_counts
from flintwork.session import output_path, read_table
from flintwork.sources import avro_schema, delimited, jdbc

CONTACT_COLUMNS = ["id", "student_name", "phone", "email"]

# The contact record as an Avro schema: four fields, each a union of string and null.
CONTACT_AVSC = """{
  "type": "record", "name": "ContactRecord", "namespace": "flintwork.contacts",
  "fields": [
    {"name": "id", "type": ["string", "null"]},
    {"name": "name", "type": ["string", "null"]},
    {"name": "phone", "type": ["string", "null"]},
    {"name": "email", "type": ["string", "null"]}
  ]
}"""

# The report itself: contacts with a name, as SQL over the re-read file.
NAMED_CONTACTS_SQL = """
SELECT id, student_name, phone, email
FROM contact_list
WHERE student_name IS NOT NULL AND student_name <> ''
"""


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts").select(*CONTACT_COLUMNS)


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contact_updates").select(*CONTACT_COLUMNS)


def contact_report_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts with a non-empty name, positioned by email descending (nulls last), then id.

    The list goes through a pipe-delimited file with a header, is read back as
    text columns, registered as the table ``contact_list`` and queried in SQL.
    """
    path = output_path(spark, "contact_list_psv", folder)
    delimited.write_delimited(_contacts(spark, folder), path, sep="|", header=True)
    delimited.read_delimited(spark, path, sep="|", header=True).createOrReplaceTempView("contact_list")
    named = spark.sql(NAMED_CONTACTS_SQL)
    return with_positions(named, [F.col("email").desc_nulls_last(), F.col("id").asc()], "pos")


def contact_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the report's filters, in one pass over the contact list."""
    c = _contacts(spark, folder)
    name = F.col("student_name")
    empty = name.isNull() | (name == "")
    return c.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("id").try_cast("double") > 5).alias("id_above_5"),
        F.count_if(empty).alias("empty_name"),
        F.count_if(empty | (name == "NULL")).alias("empty_or_null_text"),
        F.count_if(F.coalesce(name.startswith("M"), F.lit(False))).alias("starts_with_m"),
        F.count_if(~empty).alias("non_empty"),
    )


def contact_sort_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every contact under three orders on name and text id."""
    c = _contacts(spark, folder).select("id", "student_name")
    name, cid = F.col("student_name"), F.col("id")
    by_desc = with_positions(c, [name.desc_nulls_last(), cid.asc()], "pos_name_desc").select("id", "pos_name_desc")
    by_id = with_positions(c, [name.asc_nulls_first(), cid.asc()], "pos_name_id").select("id", "pos_name_id")
    by_id_desc = with_positions(c, [name.asc_nulls_first(), cid.desc()],
                                "pos_name_asc_id_desc").select("id", "pos_name_asc_id_desc")
    return by_desc.join(by_id, "id").join(by_id_desc, "id")


def extract_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of contacts (a_*) and updates (b_*) on id."""
    return prefixed_join(_contacts(spark, folder), _updates(spark, folder), "id", "inner")


def extract_join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every update row with its contact row where one exists."""
    return prefixed_join(_contacts(spark, folder), _updates(spark, folder), "id", "right_outer")


def extract_join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every contact row with each matching update row."""
    return prefixed_join(_contacts(spark, folder), _updates(spark, folder), "id", "left_outer")


def extract_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Name and email of the update extract, written as CSV with a header and read back by it."""
    path = output_path(spark, "update_export_csv", folder)
    out = _updates(spark, folder).withColumnRenamed("student_name", "name").select("name", "email")
    delimited.write_delimited(out, path, sep=",", header=True)
    return delimited.read_delimited(spark, path, sep=",", header=True)


def extract_set_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Union, intersection, difference and distinct counts of the two extracts as row sets."""
    return set_comparison_counts(_contacts(spark, folder), _updates(spark, folder), CONTACT_COLUMNS)


@dataclass
class Reconciled:
    merged: DataFrame
    counts: DataFrame


def reconcile_tables(primary: DataFrame, updates: DataFrame, path: str) -> Reconciled:
    """Merge two extracts into one row per id and store the merged table at ``path``.

    The longest name wins (null counts as length 0); on equal length the update
    wins, then the greatest (email, phone, name). The stored table replaces the
    previous version.
    """
    candidates = (primary.withColumn("source", F.lit("contacts")).withColumn("__rank", F.lit(0))
                  .unionByName(updates.withColumn("source", F.lit("contact_updates")).withColumn("__rank", F.lit(1))))
    preference = [F.coalesce(F.char_length("student_name"), F.lit(0)), F.col("__rank"),
                  F.col("email"), F.col("phone"), F.col("student_name")]
    merged = best_row_per_key(candidates, "id", preference).drop("__rank")
    merged.select(*CONTACT_COLUMNS, "source").write.mode("overwrite").parquet(path)
    stored = primary.sparkSession.read.parquet(path)
    return Reconciled(stored, set_comparison_counts(primary, updates, CONTACT_COLUMNS))


def reconcile_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per id across both extracts, keeping the row with the longest name."""
    path = output_path(spark, "reconciled_contacts", folder)
    return reconcile_tables(_contacts(spark, folder), _updates(spark, folder), path).merged


def contacts_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-delimited contact lines to typed records, stored as Parquet and read back.

    Nulls are written as empty fields, so they come back as ''.
    """
    text_path = output_path(spark, "contact_lines", folder)
    parquet_path = output_path(spark, "contact_records", folder)
    lines = _contacts(spark, folder).select(delimited.join_fields(CONTACT_COLUMNS, "|").alias("value"))
    delimited.write_text_lines(lines, text_path, header_line="id|name|phone|email")
    records = delimited.split_records(spark.read.text(text_path), ["id", "name", "phone", "email"],
                                      sep="|", header_token="id")
    records.write.mode("overwrite").parquet(parquet_path)
    back = spark.read.parquet(parquet_path)
    # Files from other writers may store text as plain binary.
    return back.select(*[F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "binary"
                         else F.col(f.name) for f in back.schema.fields])


def contacts_avro_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts stored as Parquet under the Avro contact record schema and read back under it."""
    path = output_path(spark, "contact_avro_records", folder)
    rows = _contacts(spark, folder).withColumnRenamed("student_name", "name")
    avro_schema.write_avro_shaped_parquet(rows, CONTACT_AVSC, path)
    return avro_schema.read_avro_shaped_parquet(spark, CONTACT_AVSC, path)


def contacts_jdbc_roundtrip(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Contacts loaded into a database table keyed by numeric ID and read back in 2 ID ranges.

    Without a ``url`` an in-memory database private to this process is used,
    one per input folder, so running the job again replaces its table.
    """
    url = url or jdbc.embedded_database_url("contacts_" + hashlib.sha1(folder.encode()).hexdigest()[:12])
    rows = _contacts(spark, folder).select(
        F.col("id").try_cast("bigint").alias("ID"), F.col("student_name").alias("NAME"),
        F.col("phone").alias("PHONE"), F.col("email").alias("EMAIL"))
    jdbc.write_table(rows, url, "CONTACTS",
                     column_types="ID BIGINT")
    back = jdbc.read_query(spark, url, "SELECT ID, NAME, PHONE, EMAIL FROM CONTACTS", "ID", 1, 100, 2)
    return back.select(F.col("ID").cast("bigint").alias("id"), F.col("NAME").alias("name"),
                       F.col("PHONE").alias("phone"), F.col("EMAIL").alias("email"))


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Field by field, what the rows of ``new`` would change in ``old``, matched by ``id``.

    A new id is one change of the field ``id``. Nulls are equal to each other and differ from ''.
    Repeated rows of ``new`` count once.
    """
    known = old.select(F.col("id").alias("known_id"), *[F.col(c).alias(f"old_{c}") for c in CONTACT_COLUMNS[1:]])

    def change(field: str, before: Column, after: str, changed: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), before.alias("old_value"), F.col(after).alias("new_value"),
                        changed.alias("changed"))

    found = F.col("known_id").isNotNull()
    fields = [change("id", F.lit(None).cast("string"), "id", ~found),
              *[change(c, F.col(f"old_{c}"), c, found & ~F.col(f"old_{c}").eqNullSafe(F.col(c)))
                for c in CONTACT_COLUMNS[1:]]]
    return (new.join(known, F.col("id") == F.col("known_id"), "left").select("id", F.inline(F.array(*fields)))
            .filter("changed").groupBy("id", "field", "new_value").agg(F.min("old_value").alias("old_value"))
            .select("id", "field", "old_value", "new_value"))


def contact_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the update extract would change in the contact list, before the two are merged."""
    return changes_between(_contacts(spark, folder), _updates(spark, folder))


def reachable_at(email: Column, phone: Column) -> Column:
    """The addresses of a contact, comparable across spellings: its e-mail and the digits of its phone.

    E-mails are trimmed and lower-cased; eleven digits lose their leading country code 1.
    """
    digits = F.regexp_replace(phone, "[^0-9]", "")
    digits = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    mail = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.array_compact(F.array(F.when(mail != "", F.concat(F.lit("mail "), mail)),
                                   F.when(digits != "", F.concat(F.lit("phone "), digits))))


def group_duplicates(contacts: DataFrame) -> DataFrame:
    """The group of every id: ids that share an e-mail or phone, directly or through others.

    A group is named by its smallest id. Rows that repeat an id add their addresses to it.
    """
    owned = contacts.select("id", F.explode(reachable_at(F.col("email"), F.col("phone"))).alias("address")).distinct()
    roots = connected_components(shared_value_links(owned, "id", "address"))
    groups = (contacts.select("id").distinct().join(roots.withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("root", "id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")


def link_duplicate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts of both extracts that are filed under different ids but belong together."""
    return group_duplicates(_contacts(spark, folder).unionByName(_updates(spark, folder)))


def contacts_by_number(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of both extracts in the order of their ids as numbers; ids that are no numbers come first."""
    rows = _contacts(spark, folder).unionByName(_updates(spark, folder))
    plain = F.regexp_replace("id", r"^\s+|\s+$", "")
    number = F.when(plain.rlike(r"^[+-]?[0-9]+\z"), plain.try_cast("bigint"))
    order = ["id_number", *CONTACT_COLUMNS]
    placed = with_positions(rows.withColumn("id_number", number), [F.asc_nulls_first(c) for c in order], "position")
    return placed.select("position", *order)


def merge_groups(contacts: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """One record per group of contacts that belong together, stored at ``path`` in place of the last version.

    Rows of a group are ranked as when single ids are reconciled: the longest name, then updates, then the
    greatest e-mail, phone and name. Each field comes from the first row where it is not blank.
    """
    rows = contacts.withColumn("__late", F.lit(0)).unionByName(updates.withColumn("__late", F.lit(1)))
    groups = group_duplicates(rows).select(F.col("id").alias("member"), "group_id")
    preference = F.struct(F.coalesce(F.char_length("student_name"), F.lit(0)), "__late", "email", "phone", "student_name")
    fields = [F.max_by(c, F.when(F.col(c).rlike(r"\S"), preference)).alias(c) for c in CONTACT_COLUMNS[1:]]
    merged = (rows.join(groups, F.col("id") == F.col("member")).groupBy("group_id")
              .agg(F.sort_array(F.collect_set("id")).alias("ids"), *fields))
    merged.write.mode("overwrite").parquet(path)
    return contacts.sparkSession.read.parquet(path)


def merge_linked_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The master contact list, with one record for each group of linked contacts of both extracts."""
    return merge_groups(_contacts(spark, folder), _updates(spark, folder), output_path(spark, "master_contacts", folder))


# Reference SQL (DuckDB dialect) over the input tables, stating each result exactly.

CONTACT_REPORT_SQL = """
SELECT id, student_name, phone, email,
       row_number() OVER (ORDER BY email DESC NULLS LAST, id ASC) AS pos
FROM contacts
WHERE student_name IS NOT NULL AND student_name <> ''
"""

CONTACT_FILTER_COUNTS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE TRY_CAST(id AS DOUBLE) > 5) AS id_above_5,
       count(*) FILTER (WHERE student_name IS NULL OR student_name = '') AS empty_name,
       count(*) FILTER (WHERE student_name IS NULL OR student_name IN ('', 'NULL')) AS empty_or_null_text,
       count(*) FILTER (WHERE starts_with(student_name, 'M')) AS starts_with_m,
       count(*) FILTER (WHERE student_name <> '') AS non_empty
FROM contacts
"""

CONTACT_SORT_ORDERS_SQL = """
SELECT id,
       row_number() OVER (ORDER BY student_name DESC NULLS LAST, id ASC) AS pos_name_desc,
       row_number() OVER (ORDER BY student_name ASC NULLS FIRST, id ASC) AS pos_name_id,
       row_number() OVER (ORDER BY student_name ASC NULLS FIRST, id DESC) AS pos_name_asc_id_desc
FROM contacts
"""

_EXTRACT_JOIN_SQL = """
SELECT a.id AS a_id, a.student_name AS a_student_name, a.phone AS a_phone, a.email AS a_email,
       b.id AS b_id, b.student_name AS b_student_name, b.phone AS b_phone, b.email AS b_email
FROM contacts a {how} JOIN contact_updates b ON a.id = b.id
"""
EXTRACT_JOIN_INNER_SQL = _EXTRACT_JOIN_SQL.format(how="INNER")
EXTRACT_JOIN_LEFT_SQL = _EXTRACT_JOIN_SQL.format(how="LEFT")
EXTRACT_JOIN_RIGHT_SQL = _EXTRACT_JOIN_SQL.format(how="RIGHT")

EXTRACT_CSV_EXPORT_SQL = "SELECT student_name AS name, email FROM contact_updates"

_ROWS_A = "SELECT id, student_name, phone, email FROM contacts"
_ROWS_B = "SELECT id, student_name, phone, email FROM contact_updates"
EXTRACT_SET_COUNTS_SQL = f"""
SELECT CAST((SELECT count(*) FROM contacts) + (SELECT count(*) FROM contact_updates) AS BIGINT) AS union_rows,
       (SELECT count(*) FROM ({_ROWS_A} INTERSECT {_ROWS_B})) AS intersect_rows,
       (SELECT count(*) FROM ({_ROWS_A} EXCEPT {_ROWS_B})) AS except_rows,
       (SELECT count(*) FROM ({_ROWS_A} UNION {_ROWS_B})) AS distinct_rows
"""

CONTACT_CHANGE_REPORT_SQL = """
SELECT id, 'id' AS field, CAST(NULL AS VARCHAR) AS old_value, id AS new_value
FROM contact_updates WHERE id NOT IN (SELECT id FROM contacts)
""" + "".join(f"""
UNION
SELECT u.id, '{field}', c.{field}, u.{field}
FROM contact_updates u JOIN contacts c USING (id) WHERE c.{field} IS DISTINCT FROM u.{field}
""" for field in CONTACT_COLUMNS[1:])

RECONCILE_EXTRACTS_SQL = """
WITH candidates AS (
  SELECT id, student_name, phone, email, 'contacts' AS source, 0 AS r FROM contacts
  UNION ALL
  SELECT id, student_name, phone, email, 'contact_updates' AS source, 1 AS r FROM contact_updates
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY coalesce(length(student_name), 0) DESC, r DESC, email DESC NULLS LAST,
               phone DESC NULLS LAST, student_name DESC NULLS LAST) AS rn
  FROM candidates
)
SELECT id, student_name, phone, email, source FROM ranked WHERE rn = 1
"""

CONTACTS_TO_PARQUET_SQL = """
SELECT id, coalesce(student_name, '') AS name, coalesce(phone, '') AS phone, coalesce(email, '') AS email
FROM contacts
"""

CONTACTS_AVRO_PARQUET_SQL = "SELECT id, student_name AS name, phone, email FROM contacts"

CONTACTS_JDBC_ROUNDTRIP_SQL = """
SELECT CAST(id AS BIGINT) AS id, student_name AS name, phone, email FROM contacts
"""

CONTACTS_BY_NUMBER_SQL = r"""
WITH both_lists AS (
  SELECT id, student_name, phone, email FROM contacts UNION ALL SELECT id, student_name, phone, email FROM contact_updates
), numbered AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id_number FROM both_lists
)
SELECT row_number() OVER (ORDER BY id_number NULLS FIRST, id NULLS FIRST, student_name NULLS FIRST, phone NULLS FIRST,
                          email NULLS FIRST) AS position, id_number, id, student_name, phone, email
FROM numbered
"""
