"""Exact deduplication: counting quotient filters find candidates, their bytes decide.

Each partition puts the 64-bit fingerprints of its texts into a counting quotient filter. The
filters are cut into sections of the fingerprint space and merged section by section: entries are
sorted, so a merge is lossless and only adds counts. Texts whose fingerprint counts more than one
are compared byte by byte; the others are known to be unique without moving their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import numbered, one_of_each, stored
from flintwork.session import read_table

# Fingerprints in one merged section, and repeated fingerprints that may be broadcast (8 bytes each).
SECTION_ROWS = 500_000
BROADCAST_ROWS = 1_000_000

FILTER_SCHEMA = "section long, quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary"


@dataclass
class QuotientFilter:
    """Counts of fingerprints; the upper bits of each (its quotient) are not stored.

    ``occupied`` has a bit for each quotient in use and ``run_ends`` one for the last entry of each
    quotient's run, which together give back the quotients of the sorted ``remainders``.
    """

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, key_bits: int) -> QuotientFilter:
        """A filter of distinct sorted ``keys`` (at least one) of ``key_bits`` bits each."""
        quotient_bits = min(key_bits - 1, max(3, len(keys).bit_length()))
        shift = np.uint64(key_bits - quotient_bits)
        quotients = keys >> shift
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        return cls(quotient_bits, np.packbits(occupied).tobytes(),
                   np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
                   (keys & ((np.uint64(1) << shift) - np.uint64(1))).tobytes(), counts.astype(np.int64).tobytes())

    def entries(self, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys and their counts."""
        remainders, counts = np.frombuffer(self.remainders, np.uint64), np.frombuffer(self.counts, np.int64)
        ends = np.unpackbits(np.frombuffer(self.run_ends, np.uint8), count=len(counts)).astype(np.int64)
        quotients = np.flatnonzero(np.unpackbits(np.frombuffer(self.occupied, np.uint8)))
        run = np.cumsum(ends) - ends
        return quotients[run].astype(np.uint64) << np.uint64(key_bits - self.quotient_bits) | remainders, counts


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """The values of the long column ``fingerprint`` that occur more than once.

    ``rows`` is the size of ``prints``; it sets the number of sections, so that the merge of one
    section stays small. A fingerprint adds one entry per partition, however often it occurs.
    """
    section_bits = max(1, (rows // SECTION_ROWS).bit_length())
    key_bits = 64 - section_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys, counts = added_up(np.append(keys, new), np.append(counts, np.ones(len(new), np.int64)))
        if not len(keys):
            return
        sections = keys >> np.uint64(key_bits)
        starts = np.flatnonzero(np.append(True, sections[1:] != sections[:-1]))
        for start, stop in zip(starts, [*starts[1:], len(keys)], strict=True):
            local = keys[start:stop] & np.uint64((1 << key_bits) - 1)
            made = QuotientFilter.build(local, counts[start:stop], key_bits)
            yield pa.RecordBatch.from_pydict({
                "section": pa.array([int(sections[start])], pa.int64()),
                "quotient_bits": pa.array([made.quotient_bits], pa.int32()),
                **{name: pa.array([getattr(made, name)], pa.binary())
                   for name in ("occupied", "run_ends", "remainders", "counts")}})

    def merge(filters: pa.Table) -> pa.Table:
        parts = [QuotientFilter(row["quotient_bits"], row["occupied"], row["run_ends"], row["remainders"],
                                row["counts"]).entries(key_bits) for row in filters.to_pylist()]
        keys, counts = added_up(*map(np.concatenate, zip(*parts, strict=True)))
        section = np.uint64(filters["section"][0].as_py() << key_bits)
        return pa.table({"fingerprint": (keys[counts > 1] | section).view(np.int64)})

    filters = prints.select("fingerprint").mapInArrow(build, FILTER_SCHEMA)
    return filters.groupBy("section").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row, which row of the same text stays.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` of that text), ``group_size``, ``kept``
    and ``text_sha256``. Texts are compared as they are; null counts as empty. A null ``doc_id``
    stays only if its text has no other. Rows that share text and ``doc_id`` are not told apart:
    they are kept or dropped together. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    prints = stored(texts.select("doc_id", F.xxhash64("text").alias("fingerprint"),
                                 F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "prints")
    repeated = stored(repeated_fingerprints(prints, prints.count()), "repeated")
    small = repeated.count() <= BROADCAST_ROWS
    candidates = (texts.withColumn("fingerprint", F.xxhash64("text"))
                  .join(F.broadcast(repeated) if small else repeated, "fingerprint", "left_semi"))
    # Grouping by the text itself compares bytes; each task first reduces its own copies to one row.
    groups = (candidates.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1")
              .select(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    return (prints.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all columns, for each text: that with the largest ``doc_id``.

    A row without ``doc_id`` stays only if no copy has one. Of copies that share the largest, any one stays.
    """
    rows = numbered(docs)
    copies = exact_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).filter("group_size > 1")
    return one_of_each(rows, copies.select(F.col("doc_id").alias("__row"), F.col("keep_id").alias("group")),
                       F.max(F.struct("doc_id", "__row")))


def documents_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays, for all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
