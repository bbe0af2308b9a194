"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Tokens are reduced to the byte offsets where they end. The shorter of both lists of ends is looked
up in the longer one by galloping search; ends found in both cut the text into groups, and the ranks
of two neighbouring ones in each list tell which tokens a group holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import map_rows, stored, vocabulary_file
from flintwork.llm.words import byte_letters, library_encoder, per_worker
from flintwork.session import read_table

# The most frequent linked pairs, sent to every task; the others are joined by a shuffle.
FREQUENT_PAIRS = 200_000
# A linked pair of ids as one number: the first above these bits, the second in them.
SECOND_BITS = 32

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in ``a`` and in ``b`` of the values that both strictly ascending lists hold.

    All values of the shorter list gallop through the longer one at once. Each starts where its rank lets
    it expect its match, steps away in steps that double until the value is passed, and halves the last step.
    """
    if len(a) > len(b):
        second, first = common_ends(b, a)
        return first, second
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.arange(len(a)) * len(b) // len(a)
    forward = b[start] < a
    # ``low`` is before the first value that isn't smaller, ``high`` at or after it.
    low, high, step = np.where(forward, start, -1), np.where(forward, len(b), start), 1
    open_ = np.arange(len(a))
    while len(open_):
        probe = start[open_] + np.where(forward[open_], step, -step)
        inside = (probe >= 0) & (probe < len(b))
        open_, probe = open_[inside], probe[inside]
        smaller = b[probe] < a[open_]
        low[open_[smaller]] = probe[smaller]
        high[open_[~smaller]] = probe[~smaller]
        open_ = open_[smaller == forward[open_]]
        step *= 2
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) // 2
        smaller = b[middle] < a[open_]
        low[open_[smaller]] = middle[smaller]
        high[open_[~smaller]] = middle[~smaller]
    found = np.flatnonzero(b[np.minimum(high, len(b) - 1)] == a)
    return found, high[found]


class Aligned(NamedTuple):
    """A text's groups as text, its numbers of tokens, and the ids that end together, as pairs in one number."""

    groups: str
    n_a: int
    n_b: int
    pairs: np.ndarray


NOT_ALIGNED = Aligned("", 0, 0, np.zeros(0, np.int64))


class Aligner:
    """Aligns a ``tokenizers`` byte-level vocabulary with a ``sentencepiece`` model, given both files' content."""

    def __init__(self, vocabulary: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first, self.second = Tokenizer.from_str(vocabulary.decode()), SentencePieceProcessor(model_proto=model)
        self.encode_first = library_encoder(vocabulary)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        names = [first.id_to_token(i) for i in range(first.get_vocab_size())]
        self.bytes_a = [bytes(map(letters.get, name)) if set(name) <= letters.keys() else b"" for name in names]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else
                        b"" if self.second.is_control(i) or self.second.is_unknown(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array([len(token) for token in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # An id as it is written after each sign: within a group, at its start, and between both sides.
        self.written = [f"{sign}{i}" for sign, tokens in ((",", self.bytes_a), (";", self.bytes_a), (",", self.bytes_b), ("|", self.bytes_b))
                        for i in range(len(tokens))]

    def __call__(self, text: str | None) -> Aligned:
        """Groups of a space and ``text``; none if the text is empty or either vocabulary does not give back its bytes."""
        if not text:
            return NOT_ALIGNED
        a = np.frombuffer(self.encode_first(" " + text), "<u4").astype(np.int64)
        ids = self.second.encode(text)
        b, whole = np.array(ids), b" " + text.encode()
        ends_a, ends_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        # A byte-level vocabulary has a token for every byte, so its tokens' total size tells.
        if ends_a[-1] != len(whole) or b"".join(map(self.bytes_b.__getitem__, ids)) != whole:
            return NOT_ALIGNED
        last_a, last_b = common_ends(ends_a, ends_b)
        return Aligned(self.write(a, b, last_a, last_b), len(a), len(b), a[last_a] << SECOND_BITS | b[last_b])

    def write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """All groups in order: the ids of one side up to its last rank, then those of the other."""
        stops_a, stops_b = last_a + 1, last_b + 1
        sizes_a, sizes_b = np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0)
        codes_a, codes_b = a.copy(), b + 2 * len(self.bytes_a)
        codes_a[stops_a - sizes_a] += len(self.bytes_a)
        codes_b[stops_b - sizes_b] += len(self.bytes_b)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(stops_b - sizes_b, sizes_a)] = codes_a
        codes[np.arange(len(b)) + np.repeat(stops_a, sizes_b)] = codes_b
        return "".join(map(self.written.__getitem__, codes.tolist()))[1:]


def align_texts(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Align the tokens of every row's whole ``text``, with a space before it.

    Returns ``doc_id``, the numbers of tokens and groups, ``groups`` as text (``a1,a2|b1;a3|b2,b3`` by ids)
    and each distinct pair of ids that end together with how many ``times``. Special tokens inside texts
    are plain text. A null or empty text has no tokens, nor has one that either vocabulary changes.
    Repeated rows each have a row; other columns are ignored.
    """

    def align(rows: Iterator[tuple]) -> Iterator[tuple]:
        key = f"aligner {zlib.crc32(vocabulary)} {zlib.crc32(model)}"
        aligner = per_worker(key, lambda: Aligner(vocabulary, model))
        for doc_id, text in rows:
            found = aligner(text)
            pairs, times = np.unique(found.pairs, return_counts=True)
            yield doc_id, found.n_a, found.n_b, len(found.pairs), found.groups, pairs.tolist(), times.tolist()

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), align, ALIGNED)


def score_links(links: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """For each ``row`` of ``links`` (``row``, ``pair``, ``times``): its links' counts over all rows.

    Returns ``row``, ``count_sum`` (each link counts as often as its pair occurs in all rows) and ``n_best``
    (links whose pair is the most frequent one of its second id, ties included).
    """
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count"))
                    .withColumn("second", F.col("pair").bitwiseAND(F.lit((1 << SECOND_BITS) - 1))), "pair-counts")
    # One row per id of the second vocabulary.
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    known = stored(counts.join(F.broadcast(most), "second")
                   .select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pairs")
    # A pair found in most texts would gather their rows in one task, so the frequent ones are looked up instead.
    found = links.join(F.broadcast(known.orderBy(F.desc("count"), "pair").limit(frequent)), "pair", "left")
    rare = found.filter("count is null").select("pair", "row", "times").join(known, "pair")
    return (found.filter("count is not null").unionByName(rare).groupBy("row")
            .agg(F.sum(F.col("times") * F.col("count")).alias("count_sum"),
                 F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")))


def documents_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """All documents aligned between a byte-level and a sentence-piece vocabulary, their links counted over the corpus."""
    aligned = align_texts(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"),
                          vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rows = stored(aligned.withColumn("groups_sha256", digest).drop("groups")
                  .withColumn("row", F.monotonically_increasing_id()), "aligned")
    scores = score_links(rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times")))))
    return (rows.select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256").join(scores, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                    F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
                    "groups_sha256"))
