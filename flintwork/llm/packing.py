"""Best-fit packing of documents into sequences of a fixed number of tokens.

Pieces are range-sorted by length, longest first, across the cluster. What is still free
in the open sequences is kept as runs: sequences that have the same gap. Lengths take their
turn from the longest: a sweep finds the smallest gap that holds the length (its
successor), the pieces of that length compete for it by their rank, the gap shrinks, and the
sweep repeats until all are placed; a new run of sequences opens when no gap is large
enough. There are at most as many lengths and gaps as a sequence has tokens, so the runs stay
small however many documents there are, and every piece finds its place from its rank alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import map_rows, stored, vocabulary_file
from flintwork.llm.words import library_encoder, per_worker
from flintwork.operators.ordering import with_positions
from flintwork.session import read_table

SEQUENCE_TOKENS = 2048


def match_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place runs of equal lengths; ``counts`` has the number of pieces of each length.

    Returns one row for each match, in order of the pieces' ranks (longest first): rank of its
    first piece, length, pieces per sequence, first sequence, and what those sequences held.
    """
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    matches, rank, opened = [], 0, 0

    def free(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in runs:
                insort(gaps, gap)
            runs.setdefault(gap, []).append((first, sequences))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            successor = bisect_left(gaps, length)
            if successor == len(gaps):
                sequences = -(-left // (capacity // length))
                free(capacity, opened, sequences)
                opened += sequences
                continue
            gap = gaps[successor]
            first, sequences = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[successor]
            each = gap // length
            used = min(sequences, -(-left // each))
            placed = min(left, used * each)
            matches.append((rank, length, each, first, capacity - gap))
            whole, rest = divmod(placed, each)
            free(gap - each * length, first, whole)
            free(gap - rest * length, first + whole, used - whole)
            free(gap, first + used, sequences - used)
            rank += placed
            left -= placed
    return np.array(matches, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, key: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``capacity``.

    ``key`` orders pieces of one length; repeated keys are placed as separate pieces. Offsets
    within a sequence are gapless from 0. ``pieces`` should be cheap to read: it is read twice. Columns of
    ``pieces`` that have the names of the new ones are replaced; all others stay.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # <= capacity rows
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    matches = match_runs(counts, capacity)
    if not len(matches):
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})

    def place(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            rank = row[-1] - 1
            first_rank, length, each, first, held = matches[np.searchsorted(matches[:, 0], rank, "right") - 1].tolist()
            sequence, slot = divmod(rank - first_rank, each)
            yield *row[:-1], first + sequence, held + slot * length

    ranked = with_positions(pieces, [F.desc("length"), *key], "__rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return map_rows(ranked.select(*pieces.columns, "__rank"), place, f"{fields}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode ``text`` of every row and cut it into pieces of at most ``capacity`` tokens.

    ``end_id`` closes each document, so an empty or null text is one piece of one token. Only
    the first piece of a longer document may be shorter than ``capacity``. Returns ``doc_id``,
    ``piece``, ``start`` (tokens of the document before it), ``length`` and ``ids_crc32``;
    other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoded = per_worker(f"library {zlib.crc32(vocabulary)}", lambda: library_encoder(vocabulary))
        for doc_id, text in rows:
            ids = encoded(text) + end
            tokens = len(ids) // 4
            start, stop = 0, tokens % capacity or capacity
            for piece in range(-(-tokens // capacity)):
                yield doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])
                start, stop = stop, stop + capacity

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), cut,
                    "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_texts(docs: DataFrame, vocabulary: bytes, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode, cut and pack the texts of ``docs``: one row per piece with its place."""
    return pack(stored(token_pieces(docs, vocabulary, end_id, capacity), "pieces"), ["doc_id", "piece", "ids_crc32"],
                capacity)


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_texts(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
