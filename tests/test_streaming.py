"""Streaming jobs over sources delivered in several files, with a restart between deliveries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flintwork.plans import messages as M
from flintwork.streaming import messages as SM
from tests.compare import duck_rows, normalized


def _deliver(df, folder, name, key, cuts, first=0):
    """Write ``df`` as one Parquet file per key range, in arrival order."""
    bounds = [None, *cuts, None]
    for n, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = df
        if lo is not None:
            part = part.filter(F.col(key) >= lo)
        if hi is not None:
            part = part.filter(F.col(key) < hi)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/stage-{n}")
        src = [f for f in os.listdir(f"{folder}/stage-{n}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/stage-{n}/{src}", f"{folder}/{name}-{first + n:03d}.parquet")


def _same(spark_df, folder, sql):
    cols, want = duck_rows(folder, sql)
    assert spark_df.columns == cols
    assert normalized(spark_df.collect(), 9) == normalized(want, 9)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_message_ingest_resumes_without_loss_or_repeats(spark, odd):
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    n = messages.agg(F.max("msg_id")).first()[0]
    first, second = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="src-")
    _deliver(messages.filter(F.col("msg_id") < n // 2), first, "messages", "msg_id", [n // 6, n // 3])
    _deliver(messages.filter(F.col("msg_id") >= n // 2), second, "messages", "msg_id", [2 * n // 3], first=10)
    root = tempfile.mkdtemp(prefix="ingest-")
    source = tempfile.mkdtemp(prefix="arrivals-")
    for f in os.listdir(first):
        if f.endswith(".parquet"):
            os.rename(f"{first}/{f}", f"{source}/{f}")
    SM.ingest_messages(spark, source, root, max_files=1, pattern="messages-*.parquet")
    for f in os.listdir(second):
        if f.endswith(".parquet"):
            os.rename(f"{second}/{f}", f"{source}/{f}")
    out = SM.ingest_messages(spark, source, root, max_files=1, pattern="messages-*.parquet")
    _same(out, odd, M.PARSE_LABELLED_MESSAGES_SQL)
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == quarantined.select("msg_id").distinct().count()


def test_hourly_windows_over_batches(spark, odd):
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    n = messages.agg(F.max("msg_id")).first()[0]
    source = tempfile.mkdtemp(prefix="arrivals-")
    _deliver(messages, source, "messages", "msg_id", [n // 4, n // 2, 3 * n // 4])
    root = tempfile.mkdtemp(prefix="hourly-")
    out = SM.hourly_counts(spark, source, root, by_sender=True, max_files=1, pattern="messages-*.parquet")
    _same(out, odd, SM.STREAM_SENDER_HOURLY_COUNTS_SQL)


def test_scores_are_accurate_for_a_table_stored_in_parts(spark, data_root, table_dir):
    spark.read.parquet(f"{data_root}/sf0.01/messages.parquet").repartition(3).write.parquet(f"{table_dir}/messages.parquet")
    out = SM.stream_score_messages(spark, table_dir)
    assert out.count() and out.agg(F.avg((F.col("prediction") == F.col("is_spam")).cast("double"))).first()[0] >= 0.9


def test_scores_are_accurate(spark, data_root):
    out = SM.stream_score_messages(spark, f"{data_root}/sf0.01")
    acc = out.agg(F.avg((F.col("prediction") == F.col("is_spam")).cast("double"))).first()[0]
    assert acc >= 0.9
    assert out.count() == out.select("msg_id").distinct().count()
