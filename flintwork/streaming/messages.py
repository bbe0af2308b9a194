"""Streaming jobs over arriving labelled messages."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.session import output_path
from flintwork.sources.messages import parse_fields
from flintwork.streaming.sinks import (batch_writer, parquet_stream, read_appended, read_latest, run_available,
                                       state_partitions)

# How far behind the latest event time a row may arrive and still count. The
# data promises at most 72 hours; the margin keeps every such row.
LATENESS = "96 hours"
VALID_SCHEMA = "msg_id bigint, sent_at timestamp, sender string, label string, content string, is_spam int"
QUARANTINE_SCHEMA = "msg_id bigint, line string"
# The messages table as stored in an input folder.
TABLE_FILE = "messages.parquet"


def message_stream(spark: SparkSession, source: str, max_files: int | None = None, pattern: str | None = None) -> DataFrame:
    """Message rows (msg_id, sent_at, sender, line) arriving as Parquet files in the folder ``source``."""
    return parquet_stream(spark, source, pattern, max_files).select("msg_id", "sent_at", "sender", "line")


def deduplicated(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Drop redelivered copies across batches; state is kept for ``lateness`` of event time.

    Copies share sent_at, so keying on (msg_id, sent_at) is exact and lets the
    watermark expire old keys instead of keeping every id forever.
    """
    return stream.withWatermark("sent_at", lateness).dropDuplicates(["msg_id", "sent_at"])


def parsed_columns(stream: DataFrame) -> DataFrame:
    label, content, usable = parse_fields()
    return stream.select("msg_id", "sent_at", "sender", "line", label.alias("label"), content.alias("content"),
                         usable.alias("usable"), (label == "spam").cast("int").alias("is_spam"))


def _valid(batch: DataFrame) -> DataFrame:
    return batch.filter("usable").select("msg_id", "sent_at", "sender", "label", "content", "is_spam")


def _quarantine(batch: DataFrame) -> DataFrame:
    return batch.filter(~F.col("usable")).select("msg_id", "line")


def ingest_messages(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                    pattern: str | None = None) -> DataFrame:
    """Parse arriving messages into ``<root>/messages`` and quarantine unusable lines in ``<root>/quarantine``."""
    stream = parsed_columns(deduplicated(message_stream(spark, source, max_files, pattern)))
    write = batch_writer({"messages": (f"{root}/messages", _valid), "quarantine": (f"{root}/quarantine", _quarantine)})
    run_available(stream, f"{root}/_checkpoint", write, partitions=state_partitions(spark, source, pattern))
    return read_appended(spark, f"{root}/messages", VALID_SCHEMA)


def _run_root(spark: SparkSession, job: str, folder: str) -> str:
    return f"{output_path(spark, job, folder)}/run-{uuid.uuid4().hex[:12]}"


def stream_ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages table ingested as a stream into a parsed message table."""
    return ingest_messages(spark, folder, _run_root(spark, "stream_ingest_messages", folder), pattern=TABLE_FILE)


def hourly_counts(spark: SparkSession, source: str, root: str, by_sender: bool,
                  max_files: int | None = None, pattern: str | None = None) -> DataFrame:
    """Messages and spam per one-hour event-time window (and sender), accepting late rows.

    Windows are updated as rows arrive and their state is dropped once the
    watermark passes them; the sink keeps the latest count per window.
    """
    valid = parsed_columns(deduplicated(message_stream(spark, source, max_files, pattern))).filter("usable")
    keys = [F.window("sent_at", "1 hour").alias("w")] + ([F.col("sender")] if by_sender else [])
    counts = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"),
                                      F.sum("is_spam").cast("bigint").alias("spam"))
    flat = counts.select(*(["sender"] if by_sender else []), F.col("w.start").alias("window_start"), "messages", "spam")
    run_available(flat, f"{root}/_checkpoint", batch_writer({"windows": (f"{root}/windows", lambda b: b)}),
                  output_mode="update", partitions=state_partitions(spark, source, pattern))
    key_cols = (["sender"] if by_sender else []) + ["window_start"]
    schema = ("sender string, " if by_sender else "") + "window_start timestamp, messages bigint, spam bigint"
    return read_latest(spark, f"{root}/windows", key_cols, schema)


def stream_sender_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and spam per sender and UTC hour over the message stream."""
    root = _run_root(spark, "stream_sender_hourly_counts", folder)
    return hourly_counts(spark, folder, root, by_sender=True, pattern=TABLE_FILE)


def stream_spam_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly message volume and spam share over the message stream."""
    root = _run_root(spark, "stream_spam_rate_hourly", folder)
    counts = hourly_counts(spark, folder, root, by_sender=False, pattern=TABLE_FILE)
    return counts.select("window_start", "messages", "spam", (F.col("spam") / F.col("messages")).alias("spam_share"))


def score_messages(spark: SparkSession, source: str, root: str, model: PipelineModel, since: str,
                   max_files: int | None = None, pattern: str | None = None) -> DataFrame:
    """Score arriving valid messages sent at or after ``since`` (UTC) with a fitted pipeline."""
    stream = parsed_columns(deduplicated(message_stream(spark, source, max_files, pattern)))
    cutoff = F.to_timestamp(F.lit(since + "Z"), "yyyy-MM-dd HH:mm:ssXXX")

    def scores(batch: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array
        from flintwork.functions import text

        due = _valid(batch).filter(F.col("sent_at") >= cutoff).withColumn("tokens", text.word_tokens("content"))
        out = model.transform(due)
        p = vector_to_array(F.col("probability"))[1]
        return out.select("msg_id", "sent_at", "is_spam", p.alias("probability"),
                          (p > 0.5).cast("int").alias("prediction"))

    write = batch_writer({"scores": (f"{root}/scores", scores), "quarantine": (f"{root}/quarantine", _quarantine)})
    run_available(stream, f"{root}/_checkpoint", write, partitions=state_partitions(spark, source, pattern))
    return read_appended(spark, f"{root}/scores",
                         "msg_id bigint, sent_at timestamp, is_spam int, probability double, prediction int")


SCORE_SINCE = "2023-07-01 00:00:00"


def train_scorer(valid: DataFrame, before: str = SCORE_SINCE, slots: int = 5000) -> PipelineModel:
    """Word tokens, hashed counts, IDF and L-BFGS logistic regression fitted on messages sent before ``before``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF
    from flintwork.functions import text

    cutoff = F.to_timestamp(F.lit(before + "Z"), "yyyy-MM-dd HH:mm:ssXXX")
    train = valid.filter(F.col("sent_at") < cutoff).withColumn("tokens", text.word_tokens("content"))
    stages = [HashingTF(numFeatures=slots, inputCol="tokens", outputCol="tf"),
              IDF(inputCol="tf", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="is_spam", maxIter=100, regParam=0.001)]
    train = train.cache()
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    return model


def stream_score_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Spam probability for every message sent from July 2023 on, scored as the messages arrive."""
    from flintwork.session import read_table
    from flintwork.sources.messages import parse_labelled_messages

    model = train_scorer(parse_labelled_messages(read_table(spark, folder, "messages")).valid)
    root = _run_root(spark, "stream_score_messages", folder)
    return score_messages(spark, folder, root, model, SCORE_SINCE, pattern=TABLE_FILE)


# Reference SQL (DuckDB dialect) over the input tables, stating each result exactly.

_VALID_MESSAGES = r"""
WITH once AS (
  SELECT msg_id, any_value(sent_at) AS sent_at, any_value(sender) AS sender, any_value(line) AS line
  FROM messages GROUP BY msg_id
), fields AS (SELECT msg_id, sent_at, sender, string_split(line, chr(9)) AS parts FROM once),
valid AS (
  SELECT msg_id, sent_at, sender, trim(parts[1]) AS label, array_to_string(parts[2:], ' ') AS content,
         CAST(CASE WHEN trim(parts[1]) = 'spam' THEN 1 ELSE 0 END AS INTEGER) AS is_spam
  FROM fields WHERE len(parts) >= 2 AND trim(parts[1]) IN ('ham', 'spam')
)"""

STREAM_INGEST_MESSAGES_SQL = _VALID_MESSAGES + "\nSELECT * FROM valid"

STREAM_SENDER_HOURLY_COUNTS_SQL = _VALID_MESSAGES + """
SELECT sender, date_trunc('hour', sent_at) AS window_start, count(*) AS messages, CAST(sum(is_spam) AS BIGINT) AS spam
FROM valid GROUP BY sender, date_trunc('hour', sent_at)
"""

STREAM_SPAM_RATE_HOURLY_SQL = _VALID_MESSAGES + """
SELECT date_trunc('hour', sent_at) AS window_start, count(*) AS messages, CAST(sum(is_spam) AS BIGINT) AS spam,
       sum(is_spam) / count(*) AS spam_share
FROM valid GROUP BY date_trunc('hour', sent_at)
"""
