"""Student record jobs: typed loading with rejects, and grade summaries per school."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.functions.random import keyed_uniform
from flintwork.operators.evaluation import regression_errors
from flintwork.session import output_path, read_table
from flintwork.sources.student_records import INTEGER_FIELDS, STUDENT_FIELDS, parse_student_lines

SPLIT_SEED = 20240611
logger = logging.getLogger(__name__)


def load_student_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 33-field records of the lines that parse; the others are stored as ``rejected_students`` and counted in the log."""
    records = parse_student_lines(read_table(spark, folder, "student_lines"))
    path = output_path(spark, "rejected_students", folder)
    records.rejected.write.mode("overwrite").parquet(path)
    logger.info("%d student lines rejected, kept in %s", spark.read.parquet(path).count(), path)
    return records.good


def student_grade_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Students, mean grades, pass share (final grade of 10 or more) and mean failures per school.

    The aggregates combine on the map side, so a school with 40% of the rows
    does not gather its rows in one task.
    """
    good = parse_student_lines(read_table(spark, folder, "student_lines")).good
    return good.groupBy("school").agg(
        F.count(F.lit(1)).alias("students"), F.avg("g1").alias("avg_g1"), F.avg("g2").alias("avg_g2"),
        F.avg("g3").alias("avg_g3"), F.avg((F.col("g3") >= 10).cast("double")).alias("pass_share"),
        F.avg("failures").alias("avg_failures"))


def predict_student_grades(spark: SparkSession, folder: str, test_share: float = 0.2) -> DataFrame:
    """Held-out errors of a linear regression of the final grade on all other fields.

    Text fields are unordered categories, learned from training rows; a category first met in a test row
    counts as unknown. The split is a pure function of ``line_no``.
    """
    texts = [name for name in STUDENT_FIELDS if name not in INTEGER_FIELDS]
    numbers = [name for name in STUDENT_FIELDS if name in INTEGER_FIELDS and name != "g3"]
    held_out = keyed_uniform("line_no", SPLIT_SEED, "grade split") < test_share
    # Category names may not be empty, so each value gets a mark in front.
    marked = {name: F.concat(F.lit("="), F.col(name)) for name in texts}
    rows = parse_student_lines(read_table(spark, folder, "student_lines")).good.withColumns({"held_out": held_out, **marked}).cache()
    train = rows.filter("not held_out")
    coded, used = [f"{name}_code" for name in texts], [f"{name}_used" for name in texts]
    model = Pipeline(stages=[
        StringIndexer(inputCols=texts, outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=used),
        VectorAssembler(inputCols=[*numbers, *used], outputCol="features"),
        LinearRegression(labelCol="g3", regParam=0.01)]).fit(train)
    seen = train.agg(F.count(F.lit(1)).alias("rows"), F.avg("g3").alias("mean")).first()
    scored = model.transform(rows.filter("held_out")).withColumn("baseline", F.lit(seen["mean"]))
    errors = regression_errors(scored, "g3", "prediction").first()
    baseline = regression_errors(scored, "g3", "baseline").first()
    rows.unpersist()
    return spark.createDataFrame([(seen["rows"], errors["rows"], errors["sse"], errors["mse"], baseline["mse"])],
                                 "train_rows bigint, test_rows bigint, sse double, mse double, mse_baseline double")


# Reference SQL (DuckDB dialect) over the input tables, stating each result exactly.

def _student_sql() -> str:
    cols, checks = [], ["len(f) >= 33"]
    for i, name in enumerate(STUDENT_FIELDS, start=1):
        if name in INTEGER_FIELDS:
            cols.append(f"TRY_CAST(f[{i}] AS INTEGER) AS {name}")
            checks.append(f"regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL")
        else:
            cols.append(f"f[{i}] AS {name}")
    return (f"WITH p AS (SELECT line_no, string_split(replace(line, '\"', ''), ';') AS f FROM student_lines), "
            f"good AS (SELECT line_no, {', '.join(cols)} FROM p WHERE {' AND '.join(checks)})")


_GOOD_STUDENTS = _student_sql()

LOAD_STUDENT_RECORDS_SQL = _GOOD_STUDENTS + "\nSELECT * FROM good"

STUDENT_GRADE_BY_SCHOOL_SQL = _GOOD_STUDENTS + """
SELECT school, count(*) AS students, avg(g1) AS avg_g1, avg(g2) AS avg_g2, avg(g3) AS avg_g3,
       avg(CASE WHEN g3 >= 10 THEN 1.0 ELSE 0.0 END) AS pass_share, avg(failures) AS avg_failures
FROM good GROUP BY school
"""
