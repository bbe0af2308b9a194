"""Inputs and intermediate tables of the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the cluster's shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/flintwork-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage: lost executors and later passes read the files instead of
    repeating the work above.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number in ``__row`` that no other row has; a ``doc_id`` can be missing or repeat."""
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")


def one_of_each(rows: DataFrame, groups: DataFrame, stays: Column) -> DataFrame:
    """The ``numbered`` rows, without their number, less all but one of each group.

    ``groups`` has ``__row`` and ``group``; rows that it leaves out stay. ``stays`` aggregates ``doc_id``
    and ``__row`` of a group to a struct with the ``__row`` that stays.
    """
    members = stored(groups.join(rows.select("__row", F.col("doc_id").cast("long")), "__row"), "members")
    kept = members.groupBy("group").agg(stays.alias("stays")).select("stays.__row")
    dropped = stored(members.select("__row").join(kept, "__row", "left_anti"), "dropped")
    return rows.join(dropped, "__row", "left_anti").drop("__row")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file (a few MB) in ``folder``, by default ``$TOKENIZER_DIR``.

    Read where the job starts and sent along with it, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows made from the rows of each partition by a plain generator, moved as Arrow batches.

    Output is handed on every few thousand rows, so a task holds no whole partition.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            # A thousand rows at a time: texts can be long.
            for at in range(0, batch.num_rows, 1000):
                yield from zip(*(column.to_pylist() for column in batch.slice(at, 1000).columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(rows(batches)):
            held.append(row)
            size += 64 + sum(len(value) for value in row if isinstance(value, bytes | str | list))
            if size > 4_000_000:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*held, strict=True), arrow, strict=True)],
            schema=arrow)

    return df.mapInArrow(run, schema)
