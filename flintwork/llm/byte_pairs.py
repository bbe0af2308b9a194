"""Byte-level byte-pair encoding and decoding by a table of ranks.

A word starts as its bytes. A segment tree over the byte positions keeps the lowest rank
among neighbouring pairs and, of equal ranks, the leftmost. Each merge joins the pair at the
root and renews the three positions it touches, which costs a logarithm of the word's length;
a node has many children, so a usual word is a single node.
Even a word of a million bytes is encoded in near-linear time.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import map_rows, vocabulary_file
from flintwork.llm.words import BYTE_LEVEL_PATTERN, WordMemory, packed, per_worker, splitter
from flintwork.session import read_table

# Above every rank; a tree entry is rank * SHIFT + position, so the minimum is leftmost.
SHIFT = 1 << 40
NO_PAIR = SHIFT * SHIFT
# Children of a node of the segment tree.
FAN = 32


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The table of a rank file: lines of a base64 token and its rank, which is its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the neighbours of lowest rank, leftmost first, while any has a rank."""
    if word in ranks:
        return [ranks[word]]
    size, rank_of = len(word), ranks.get
    leaves = [NO_PAIR if (rank := rank_of(word[i:i + 2])) is None else rank * SHIFT + i for i in range(size - 1)]
    levels = [leaves]
    while len(levels[-1]) > FAN:
        below = levels[-1]
        levels.append([min(below[i:i + FAN]) for i in range(0, len(below), FAN)])
    top, steps = levels[-1], list(zip(levels, levels[1:], strict=False))
    # The live part that starts at i ends at after[i], where its neighbour starts; before[] leads back.
    after, before = list(range(1, size + 1)), list(range(-1, size))

    while (least := min(top)) != NO_PAIR:
        i = least % SHIFT
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        left = before[i]
        changed = [i]
        leaves[i] = NO_PAIR
        if end < size:
            if (rank := rank_of(word[i:after[end]])) is not None:
                leaves[i] = rank * SHIFT + i
            leaves[gone] = NO_PAIR
            changed.append(gone)
        if left >= 0:
            leaves[left] = NO_PAIR if (rank := rank_of(word[left:end])) is None else rank * SHIFT + left
            changed.append(left)
        for below, above in steps:
            changed = {i // FAN for i in changed}
            for i in changed:
                above[i] = min(below[i * FAN:i * FAN + FAN])
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i:after[i]]])
        i = after[i]
    return ids


def rank_encoder(content: bytes) -> Callable[[str | None], bytes]:
    """A function from a text to its packed ids for a rank file; each match of the split pattern is a word."""
    ranks, split = read_ranks(content), splitter(BYTE_LEVEL_PATTERN)
    ids = WordMemory(lambda word: packed(encode_word(word.encode(), ranks)))
    return lambda text: b"".join(ids.of(split(text or "")))


def encode_texts(docs: DataFrame, content: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` (packed little-endian unsigned 32-bit) of every row's whole ``text``.

    Null text counts as empty and has no ids; other columns are ignored.
    """

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoded = per_worker(f"ranks {zlib.crc32(content)}", lambda: rank_encoder(content))
        for doc_id, text in rows:
            yield doc_id, encoded(text)

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, content: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for, to ``doc_id`` and ``ids``."""

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokens = per_worker(f"tokens {zlib.crc32(content)}",
                            lambda: {rank: token for token, rank in read_ranks(content).items()})
        for doc_id, ids in rows:
            yield doc_id, ids, b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))

    return map_rows(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, decoded binary")


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids again, and report length and digests of both."""
    content = vocabulary_file("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), content), content)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
