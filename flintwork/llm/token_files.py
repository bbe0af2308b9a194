"""Token files with direct access to any token: directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every id,
level 1 the next chunk of those ids that have one, and so on. Beside each level, a bitmap
tells which of its ids go on, and a rank directory counts the set bits before every
512th, so token i is found by one look into each level, without decoding its neighbours.

A file is a Parquet folder of blocks in document order. Each block holds whole documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import map_rows, new_folder, vocabulary_file
from flintwork.llm.words import library_encoder, per_worker
from flintwork.operators.ordering import range_count
from flintwork.session import read_table

BLOCK_TOKENS = 1 << 20
RANK_BYTES = 64

BLOCK_SCHEMA = ("part int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "codes array<binary>, more array<binary>, ranks array<binary>")


@dataclass
class DirectCodes:
    """Ids of one block; ``codes``, ``more`` and ``ranks`` hold one entry per level."""

    codes: list[bytes]
    more: list[bytes]
    ranks: list[bytes]

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        """Levels of ``ids`` (unsigned integers of any width); there is always a level 0."""
        levels = cls([], [], [])
        rest = ids
        while True:
            levels.codes.append((rest & 0xFF).astype(np.uint8).tobytes())
            rest = rest >> 8
            more = rest > 0
            bits = np.packbits(more, bitorder="little")
            levels.more.append(bits.tobytes())
            groups = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BYTES), dtype=np.uint32) \
                if len(bits) else np.zeros(0, np.uint32)
            levels.ranks.append((np.cumsum(groups, dtype="<u4") - groups).astype("<u4").tobytes())
            if not more.any():
                return levels
            rest = rest[more]

    def decode(self) -> np.ndarray:
        """All ids of the block."""
        ids = np.zeros(0, np.uint32)
        for codes, more in zip(reversed(self.codes), reversed(self.more), strict=True):
            upper, ids = ids, np.frombuffer(codes, np.uint8).astype(np.uint32)
            goes_on = np.unpackbits(np.frombuffer(more, np.uint8), count=len(ids), bitorder="little").astype(bool)
            ids[goes_on] |= upper << 8
        return ids

    def __getitem__(self, i: int) -> int:
        """Token ``i``: one look into each of its levels."""
        value = 0
        for level, (codes, more) in enumerate(zip(self.codes, self.more, strict=True)):
            value |= codes[i] << (8 * level)
            byte, bit = divmod(i, 8)
            if not more[byte] >> bit & 1:
                break
            group = byte // RANK_BYTES
            before = int.from_bytes(self.ranks[level][4 * group:4 * group + 4], "little")
            whole = int.from_bytes(more[group * RANK_BYTES:byte], "little").bit_count()
            i = before + whole + (more[byte] & ((1 << bit) - 1)).bit_count()
        return value


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, end_id: int) -> None:
    """Encode ``text`` of every row and write the ids, in ascending ``doc_id``, to ``path``.

    ``end_id`` closes each document. Null text counts as empty; a null ``doc_id`` comes
    first; rows with the same ``doc_id`` stay neighbours; other columns are ignored. No
    document is cut, so a block ends with the document that brings it to ``BLOCK_TOKENS``.
    """
    end = end_id.to_bytes(4, "little")

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoded = per_worker(f"library {zlib.crc32(vocabulary)}", lambda: library_encoder(vocabulary))
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, sizes, held, tokens = [], [], [], 0

        def block() -> tuple:
            levels = DirectCodes.encode(np.frombuffer(b"".join(held), "<u4"))
            return part, first, tokens, doc_ids, sizes, levels.codes, levels.more, levels.ranks

        for doc_id, text in rows:
            ids = encoded(text) + end
            doc_ids.append(doc_id)
            sizes.append(len(ids) // 4)
            held.append(ids)
            tokens += sizes[-1]
            if tokens >= BLOCK_TOKENS:
                yield block()
                first += tokens
                doc_ids, sizes, held, tokens = [], [], [], 0
        if doc_ids:
            yield block()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(range_count(docs), "doc_id").sortWithinPartitions("doc_id"))
    map_rows(ordered, blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of the files with ``block_start``: the number of tokens before each block."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).orderBy("part").collect()
    # One entry for each part that was written: bounded by the number of write tasks.
    starts = np.cumsum([0, *(row.tokens for row in totals)]).tolist()
    offsets = spark.createDataFrame([(row.part, start) for row, start in zip(totals, starts, strict=False)],
                                    "part int, part_start long")
    return (blocks.join(F.broadcast(offsets), "part")
            .withColumn("block_start", F.col("part_start") + F.col("first_token")).drop("part_start"))


def document_tokens(blocks: DataFrame) -> DataFrame:
    """One row per document, decoded from its block: where it starts, its length, a checksum."""

    def documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for start, doc_ids, sizes, codes, more, ranks in rows:
            ids = DirectCodes(codes, more, ranks).decode().astype("<u4", copy=False)
            at = 0
            for doc_id, size in zip(doc_ids, sizes, strict=True):
                yield doc_id, start + at, size, zlib.crc32(ids[at:at + size])
                at += size

    return map_rows(blocks.select("block_start", "doc_ids", "doc_tokens", "codes", "more", "ranks"), documents,
                    "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_as_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    path = new_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary_file("word_bpe_49k.json"), end_id=2)
    return document_tokens(read_token_files(spark, path))
