"""Similarity join of texts by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; texts that agree in a band meet in a bucket, and those
that meet are compared on their full n-gram sets. Texts with equal sets count as one text with copies.

A bucket can hold a large share of all texts, so it is dealt in blocks: each pair of blocks is a
group of bounded size, compared as a matrix. A group reports the number of links of each text and
the links that hold its linked texts together, never all pairs. Buckets with the same members are one
bucket, and each pair is compared once, in the lowest bucket where it meets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import md5
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flintwork.llm.storage import map_rows, numbered, one_of_each, stored
from flintwork.llm.words import WordMemory, per_worker
from flintwork.operators.components import connected_components
from flintwork.session import read_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128

# A block of a bucket: at most about so many texts and characters.
BLOCK_TEXTS = 512
BLOCK_CHARACTERS = 8_000_000
# Texts that may be broadcast by their 16-byte key.
BROADCAST_ROWS = 500_000


def band_shape(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the most rows per band whose bands still find ``recall`` of pairs at ``similarity``."""
    best = None
    for rows in range(1, most_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("this recall takes more hashes")
    return best


class NgramHasher:
    """Hashes the word n-grams of texts: lower case, words between white space."""

    def __init__(self, words: int):
        self.words = words
        self.hashes = WordMemory(xxhash.xxh3_64_intdigest)

    def __call__(self, text: str) -> np.ndarray:
        """Hashes of the n-grams in order, repeated ones too; a shorter text is one n-gram."""
        words = text.lower().split()
        hashes = np.fromiter(self.hashes.of(words), np.uint64, len(words))
        count = max(1, len(words) - self.words + 1)
        grams = np.full(count, 0x9E3779B97F4A7C15, np.uint64)
        for i in range(min(self.words, len(words))):
            grams = (grams ^ hashes[i:i + count]) * np.uint64(0xFF51AFD7ED558CCD)
            grams ^= grams >> np.uint64(32)
        return grams


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of an n-gram set."""
    rng = np.random.default_rng(1)
    factors = rng.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, (1 << 64) - 1, np.uint64)
    for at in range(0, len(grams), 2048):
        np.minimum(least, (factors[:, None] * grams[at:at + 2048]).min(1), out=least)
    mixed = np.arange(1, bands + 1, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        mixed = (mixed ^ row) * np.uint64(0xC4CEB9FE1A85EC53)
        mixed ^= mixed >> np.uint64(33)
    return mixed


def linked_pairs(sets: list[np.ndarray], candidates: np.ndarray, similarity: float) -> np.ndarray:
    """Which ``candidates`` (a square matrix of booleans) reach ``similarity`` on their full sets."""
    sizes = np.array([len(s) for s in sets])
    grams, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[column] > 1
    order = np.argsort(column[shared], kind="stable")
    row, column = row[shared][order], column[shared][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    while len(column):
        # As many n-grams at a time as fit a small matrix.
        stop = np.searchsorted(column, column[0] + 4096)
        names, place = np.unique(column[:stop], return_inverse=True)
        has = np.zeros((len(sets), len(names)), np.float32)
        has[row[:stop], place] = 1
        common += has @ has.T
        row, column = row[stop:], column[stop:]
    return candidates & (common >= similarity * (sizes[:, None] + sizes - common) - 1e-6)


def group_roots(links: np.ndarray) -> np.ndarray:
    """For each text of a symmetric matrix of links, the first text it is linked to, directly or through others."""
    roots = np.arange(len(links))
    while True:
        least = np.minimum(roots, np.where(links, roots[None, :], len(links)).min(1))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, words: int = NGRAM_WORDS,
                recall: float = RECALL) -> DataFrame:
    """For every row, its class of linked texts and the number of its links.

    Two rows are linked when the sets of their n-grams of ``words`` words have a Jaccard similarity of at
    least ``similarity``; equal texts always are. Returns ``doc_id``, ``class_id`` (the lowest ``doc_id`` of
    all rows linked directly or through others) and ``n_links``, for every row. Null text counts as empty;
    texts without words are linked with each other; a text of fewer words is one n-gram. A null ``doc_id``
    never names a class unless it has no other. Other columns are ignored.
    """
    bands, rows = band_shape(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.unhex(F.md5(F.col("text").cast("binary"))).alias("key")

    def sign(found: Iterator[tuple]) -> Iterator[tuple]:
        hasher = per_worker(f"n-grams {words}", lambda: NgramHasher(words))
        for doc_id, text_key, text in found:
            grams = np.unique(hasher(text))
            yield (doc_id, text_key, md5(grams.tobytes()).digest(), len(text),
                   band_hashes(grams, bands, rows).view(np.int64).tolist())

    signed = stored(map_rows(texts.select("doc_id", key, "text"), sign,
                             "doc_id long, key binary, node binary, n_chars long, bands array<long>"), "signatures")
    # One text stands for all with its n-gram set.
    nodes = stored(signed.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "n_chars")).alias("text"),
        F.min("bands").alias("bands")).select("node", "doc_id", "copies", "text.key", "text.n_chars", "bands"), "nodes")
    return _classes(signed, nodes, _links(texts.select(key, "text"), nodes, _meetings(nodes), similarity, words))


def _meetings(nodes: DataFrame) -> DataFrame:
    """Which ``node`` meets others in which ``bucket``, dealt in how many ``blocks``; of equal buckets only the lowest."""
    met = nodes.select("node", "n_chars", F.explode("bands").alias("band"))
    found = met.groupBy("band").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("n_chars").alias("chars"), F.bit_xor(F.xxhash64("node")).alias("members"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("members_again")).filter("texts > 1")
    same = Window.partitionBy("texts", "members", "members_again")
    buckets = stored(found.select("band", F.min("band").over(same).alias("bucket"), F.greatest(
        F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("chars") / BLOCK_CHARACTERS)).cast("int").alias("blocks")), "buckets")
    small = buckets.count() <= BROADCAST_ROWS
    return stored(met.join(F.broadcast(buckets) if small else buckets, "band").select("node", "bucket", "blocks").distinct(), "meetings")


def _links(texts: DataFrame, nodes: DataFrame, meetings: DataFrame, similarity: float, words: int) -> DataFrame:
    """Compare the texts of each pair of blocks: ``node``, its number of links there, and a ``peer`` it belongs with."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (meetings.select("bucket", "node", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node"))
    met = stored(meetings.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
                 .join(nodes.select("node", "key", "copies"), "node"), "met")
    wanted = met.select("key")
    found = (texts.join(F.broadcast(wanted) if met.count() <= BROADCAST_ROWS else wanted, "key", "left_semi").groupBy("key")
             .agg(F.min("text").alias("text")).join(met, "key").select("node", "copies", "buckets", "text"))

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        hasher = per_worker(f"n-grams {words}", lambda: NgramHasher(words))
        for (bucket, low, high), group in groupby(rows, key=lambda row: row[:3]):
            keys, own, copies, sets, earlier = [], [], [], [], {}
            for *_, block, key, count, buckets, text in group:
                for other in buckets:
                    if other < bucket:
                        earlier.setdefault(other, []).append(len(keys))
                keys.append(key)
                own.append(block)
                copies.append(count)
                sets.append(np.unique(hasher(text)))
            first = np.ones((len(keys), len(keys)), bool)
            for members in earlier.values():
                first[np.ix_(members, members)] = False
            if low != high:
                own = np.array(own)
                first &= own[:, None] != own
            np.fill_diagonal(first, False)
            if first.any():
                links = linked_pairs(sets, first, similarity)
                roots, counts = group_roots(links), links @ np.array(copies)
                for i in np.flatnonzero(counts):
                    yield keys[i], keys[roots[i]], int(counts[i])

    groups = (dealt.join(found, "node").select("bucket", "low", "high", "own", "node", "copies", "buckets", "text")
              .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high"))
    return stored(map_rows(groups, compare, "node binary, peer binary, links long"), "links")


def _classes(signed: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Class and number of links of every row, from the links between different texts."""
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = stored(nodes.select("node", "doc_id", "copies").join(counts, "node", "left")
                    .join(connected_components(links), "node", "left")
                    .select("node", F.coalesce("root", "node").alias("root"), "doc_id",
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "placed")
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return (signed.select("doc_id", "node")
            .join(placed.join(classes, "root").select("node", "class_id", "n_links"), "node")
            .select("doc_id", "class_id", "n_links"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all columns, for each class of near copies: that with the lowest ``doc_id``.

    A row without ``doc_id`` stays only if no other of its class has one. Of rows that share the lowest, any one stays.
    """
    rows = numbered(docs)
    linked = near_copies(rows.select(F.col("__row").alias("doc_id"), "text")).filter("n_links > 0")
    return one_of_each(rows, linked.select(F.col("doc_id").alias("__row"), F.col("class_id").alias("group")),
                       F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row")))


def documents_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of all documents."""
    return near_copies(read_table(spark, folder, "documents"))
