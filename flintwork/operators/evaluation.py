"""Metrics for binary predictions and regressions, computed as aggregations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: tp, fp, tn, fn with 1 as the positive class."""
    y, p = F.col(label), F.col(pred)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))


def rates(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Accuracy, precision, recall, F1 and the mean of both class recalls; null on a zero denominator."""
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    recall_neg = F.try_divide(tn, tn + fp)
    return {
        "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn).cast("double"),
        "precision": precision.cast("double"),
        "recall": recall.cast("double"),
        "f1": F.try_divide(2 * precision * recall, precision + recall).cast("double"),
        "auc_hard": ((recall + recall_neg) / 2).cast("double"),
    }


def rank_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Area under the ROC curve of ``score``; a positive and a negative with equal scores count one half.

    Rows are first reduced to (score, positives, negatives), so the running
    sum runs over distinct scores only. Meant for scores with few distinct
    values (counts, grades); for continuous scores use
    ``flintwork.ml.classification.roc_area``, which sorts in parallel.
    """
    per_score = df.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("__pos"),
                                      F.count_if(F.col(label) == 0).alias("__neg"))
    below = F.coalesce(F.sum("__neg").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    wins = per_score.select((F.col("__pos") * (below + F.col("__neg") / 2)).alias("__w"), "__pos", "__neg")
    return wins.agg(F.try_divide(F.sum("__w"), F.sum("__pos") * F.sum("__neg")).cast("double").alias("auc"))


def score_metrics(df: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """Metrics of ``prediction = score >= threshold`` and the rank AUC of ``score``, in one row.

    Everything is derived from the per-score counts, so the rows are scanned
    once and the running sum covers distinct scores only (meant for scores
    with few distinct values, such as keyword counts).
    """
    per_score = df.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("__pos"),
                                      F.count_if(F.col(label) == 0).alias("__neg"))
    below = F.coalesce(F.sum("__neg").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    hit = F.col(score) >= threshold
    totals = per_score.withColumn("__below", below).agg(
        F.sum(F.when(hit, F.col("__pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("__neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(hit, 0).otherwise(F.col("__neg"))).alias("tn"),
        F.sum(F.when(hit, 0).otherwise(F.col("__pos"))).alias("fn"),
        F.sum(F.col("__pos") * (F.col("__below") + F.col("__neg") / 2)).alias("__wins"),
        F.sum("__pos").alias("__p"), F.sum("__neg").alias("__n"))
    r = rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return totals.select(
        (F.col("__p") + F.col("__n")).cast("bigint").alias("rows"), "tp", "fp", "tn", "fn",
        *[r[name].alias(name) for name in ("accuracy", "precision", "recall", "f1")],
        F.try_divide(F.col("__wins"), F.col("__p") * F.col("__n")).cast("double").alias("auc"),
        r["auc_hard"].alias("auc_hard"))


def confusion_cells(df: DataFrame, label: str, pred: str, out: str = "messages") -> DataFrame:
    """Counts for the four (label, prediction) cells, zeros included."""
    spark = df.sparkSession
    cells = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], f"{label} int, {pred} int")
    counts = df.groupBy(label, pred).agg(F.count(F.lit(1)).alias(out))
    return (F.broadcast(cells).join(counts, [label, pred], "left")
            .select(label, pred, F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)))


def regression_errors(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: rows, sse, mse, mean residual and largest absolute residual (residual = label - pred)."""
    r = F.col(label) - F.col(pred)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(r * r).alias("sse"),
                  F.avg(r * r).alias("mse"), F.avg(r).alias("mean_residual"),
                  F.max(F.abs(r)).alias("max_abs_residual"))


def auc_interval(df: DataFrame, label: str, score: str, level: float = 0.95, replicates: int = 2000,
                 seed: int = 20240601) -> DataFrame:
    """One row: ``rows``, ``auc`` (ties count one half) and its bootstrap interval ``auc_low`` to ``auc_high``.

    All replicates are drawn in one pass. A row drawn with replacement occurs a Poisson number of times, so
    each score has a vector of drawn positives and negatives, which follow from the seed and the score alone.
    Ranges of scores are summed by their own tasks and then joined in order: one row of vectors per range.
    """
    per_score = df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))

    def add_up(batches):
        first, pos, neg, wins = None, *np.zeros((3, replicates + 1))
        for batch in batches:
            for value, *counts in zip(*(column.to_pylist() for column in batch.columns)):
                draw = np.random.Generator(np.random.Philox(key=[seed, int(np.float64(value).view(np.uint64))]))
                # The first place has the true counts.
                drawn_pos, drawn_neg = (np.append(count, draw.poisson(count, replicates)) for count in counts)
                first = value if first is None else first
                wins += drawn_pos * (neg + drawn_neg / 2)
                pos += drawn_pos
                neg += drawn_neg
        if first is not None:
            yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.float64()),
                                              **{name: pa.array([v]) for name, v in (("pos", pos), ("neg", neg), ("wins", wins))}})

    ranges = (per_score.repartitionByRange("score").sortWithinPartitions("score")
              .mapInArrow(add_up, "first double, pos array<double>, neg array<double>, wins array<double>").collect())
    pos, neg, wins = np.zeros((3, replicates + 1))
    for part in sorted(ranges, key=lambda part: part["first"]):
        wins += np.array(part["wins"]) + np.array(part["pos"]) * neg
        pos += part["pos"]
        neg += part["neg"]
    found = (None, None, None)
    if pos[0] and neg[0]:
        both = (pos > 0) & (neg > 0)
        area = wins[both] / (pos[both] * neg[both])
        found = float(area[0]), *(float(x) for x in np.quantile(area[1:], [(1 - level) / 2, (1 + level) / 2]))
    return df.sparkSession.createDataFrame([(int(pos[0] + neg[0]), *found)], "rows long, auc double, auc_low double, auc_high double")
