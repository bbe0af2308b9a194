"""Order jobs against SQL, and the operators behind them on made-up tables with very uneven groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flintwork.operators import ordering


def test_a_group_is_summed_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "range_count", lambda df: 7)
    rows = [(None if k % 2 else k % 6, k, float(k % 11) if k % 6 != 4 else 0.0) for k in range(600)]
    frame = spark.createDataFrame(rows, "g int, k int, v double").repartition(3)
    found = {row.k: (row.rank, row.share) for row in ordering.running_share(frame, "v", [F.desc("v"), F.asc("k")], ["g"]).collect()}
    for group in {g for g, _, _ in rows}:
        own = sorted((-v, k) for g, k, v in rows if g == group)
        total, run = -sum(v for v, _ in own), 0.0
        for rank, (v, k) in enumerate(own, 1):
            run -= v
            assert found[k][0] == rank and (found[k][1] is None if not total else abs(found[k][1] - run / total) < 1e-12)


def test_larger_files_get_more_ranges(spark, table_dir, monkeypatch):
    spark.range(200_000).coalesce(1).write.parquet(f"{table_dir}/large")
    spark.range(10).coalesce(1).write.parquet(f"{table_dir}/small")
    monkeypatch.setattr(ordering, "RANGE_BYTES", 10_000)
    large, small = (ordering.range_count(spark.read.parquet(f"{table_dir}/{name}").filter("id >= 0")) for name in ("large", "small"))
    assert large > 2 * small
