"""Session settings and shared storage locations.

Jobs never set a master. ``build_session`` is a convenience for command-line
runs and tests; inside a cluster the caller's session is used as it is.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: UTC for all timestamp parsing and
# adaptive execution for runtime re-planning (coalescing, skew splits and
# broadcast of sides measured small at runtime).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app: str = "flintwork", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **SESSION_DEFAULTS, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime SQL settings the jobs depend on."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and the
    session runs in local mode is a private folder made and registered, so that
    lineage cuts and written tables still work on a single machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="flintwork-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, job: str, source: str = "") -> str:
    """Stable output location of a job for one input, under the shared folder.

    Re-running the job over the same input replaces this location.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12] if source else "default"
    return f"{shared_dir(spark)}/flintwork-out/{job}/{tag}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_partitions(rows: int, rows_per_partition: int = 200_000, cap: int | None = None) -> int:
    """Partition count for ``rows`` rows at about ``rows_per_partition`` each (at least 1)."""
    n = max(1, -(-rows // rows_per_partition))
    return min(n, cap) if cap else n


def right_sized(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Cache ``df`` in as many partitions as its size needs.

    Iterative fits run one job per iteration; small inputs spread over many
    partitions spend their time scheduling tasks, large ones keep their
    parallelism. The rows are first computed and cached at full parallelism,
    then moved into fewer partitions from the cache (a shuffle of cached rows,
    never a narrowing of the upstream computation).
    """
    first = df.cache()
    rows = first.count()
    n = sized_partitions(rows, rows_per_partition)
    if n >= first.rdd.getNumPartitions():
        return first
    shaped = first.repartition(n).cache()
    shaped.count()
    first.unpersist()
    return shaped
