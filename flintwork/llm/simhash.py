"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits, found by exact comparison.

Every two fingerprints are compared, tile by tile, with exclusive-or and bit counts over whole
matrices. A difference of d bits changes the number of ones by at most d, in both halves of the
fingerprint together, so tiles whose counts are further apart are never brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import map_rows, stored
from flintwork.operators.components import connected_components
from flintwork.session import read_table

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Fingerprints in one tile, about, and rows of a tile compared at a time.
TILE = 8192
STRIP = 256
# Each half of a fingerprint has 0 to 32 ones.
COUNTS = 33


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed number: a bit is set if over half of the shingles' hashes have it.

    Only A to Z are put in lower case, and only ASCII white space parts words. A shorter text is one
    shingle; one without words has the fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    count = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def tile_links(first: np.ndarray, second: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what is within ``radius`` bits between two tiles, or inside ``first`` if ``second`` is empty.

    Returns fingerprints and, for each, one that it is linked to directly or through others of these
    tiles: at most one link for each fingerprint, however many pairs are near.
    """
    inside = not len(second)
    other = first if inside else second
    prints = first if inside else np.concatenate([first, second])
    start = 0 if inside else len(first)
    roots = np.arange(len(prints))
    for at in range(0, len(first), STRIP):
        near = np.bitwise_count(first[at:at + STRIP, None] ^ other) <= radius
        # Inside a tile every fingerprint is near itself.
        for i in np.flatnonzero(near.sum(1) > inside):
            group = np.append(roots[start + np.flatnonzero(near[i])], roots[at + i])
            if (group != group[0]).any():
                roots[np.isin(roots, group)] = group.min()
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return prints[linked], prints[roots[linked]]


def ones_cell(upper: Column, lower: Column) -> Column:
    """One number for the counts of ones in both halves of a fingerprint."""
    return (upper * COUNTS + lower).cast("int")


def meeting_tiles(prints: DataFrame, radius: int, tile: int) -> DataFrame:
    """Pairs of tiles that may hold near fingerprints: ``first`` and ``second``, which is empty for a tile with itself.

    ``prints`` has distinct values of ``fingerprint``. Those with equal counts of ones form a cell, dealt
    into tiles by a hash; each fingerprint goes to every tile that its counts allow.
    """
    ones = prints.select("fingerprint", F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("upper"),
                         F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("lower"))
    # One row per cell: 33 x 33 at most, so it may be broadcast.
    sizes = stored(ones.groupBy(ones_cell(F.col("upper"), F.col("lower")).alias("cell"))
                   .agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles")), "tiles")
    steps = [(up, low) for up in range(-radius, radius + 1) for low in range(-radius, radius + 1)
             if abs(up) + abs(low) <= radius]
    reach = F.array(*[F.struct((F.col("upper") + up).alias("upper"), (F.col("lower") + low).alias("lower"))
                      for up, low in steps])
    own = sizes.select(F.col("cell").alias("own_cell"), F.col("tiles").alias("own_tiles"))

    def tile_of(cell: str, number: Column) -> Column:
        return F.col(cell).cast("long") * F.lit(1 << 32) + number

    dealt = (ones.withColumn("own_cell", ones_cell(F.col("upper"), F.col("lower"))).join(F.broadcast(own), "own_cell")
             .select("fingerprint", tile_of("own_cell", F.pmod(F.xxhash64("fingerprint"), F.col("own_tiles"))).alias("own"),
                     F.explode(reach).alias("near"))
             .filter(F.col("near.upper").between(0, COUNTS - 1) & F.col("near.lower").between(0, COUNTS - 1))
             .select("fingerprint", "own", ones_cell(F.col("near.upper"), F.col("near.lower")).alias("cell"))
             .join(F.broadcast(sizes), "cell")
             .select("fingerprint", "own", "cell", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("number"))
             .select("fingerprint", "own", tile_of("cell", F.col("number")).alias("other")))
    low = F.least("own", "other")
    return (dealt.groupBy(low.alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list(F.when(F.col("own") == low, F.col("fingerprint"))).alias("first"),
                 F.collect_list(F.when(F.col("own") != low, F.col("fingerprint"))).alias("second"))
            .filter((F.size("first") > 0) & ((F.size("second") > 0) | (F.col("low") == F.col("high"))))
            .select("first", "second"))


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``node`` and ``peer`` that connect all fingerprints within ``radius`` bits of each other.

    The work grows with the square of the number of distinct fingerprints, less what the counts of ones
    rule out; the links, one for each fingerprint and pair of tiles at most, do not.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, second = (batch.column(name)[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                                 for name in ("first", "second"))
                nodes, peers = tile_links(first, second, radius)
                yield pa.RecordBatch.from_pydict({"node": pa.array(nodes.view(np.int64)),
                                                  "peer": pa.array(peers.view(np.int64))})

    return stored(meeting_tiles(prints, radius, tile).mapInArrow(compare, "node long, peer long"), "simhash-links")


def simhash_components(docs: DataFrame, radius: int = RADIUS, words: int = SHINGLE_WORDS, tile: int = TILE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest ``doc_id`` that a row reaches over such links, its own included. Null text counts as empty,
    and texts without words share the fingerprint 0. A null ``doc_id`` names a component only if it has
    no other. Repeated rows each have a row; other columns are ignored.
    """

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, fingerprint(text, words)

    signed = stored(map_rows(docs.select(F.col("doc_id").cast("long"), "text"), sign, "doc_id long, fingerprint long"),
                    "simhashes")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-simhashes")
    roots = connected_components(near_fingerprints(prints.select("fingerprint"), radius, tile))
    rooted = stored(prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")), "simhash-roots")
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (signed.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def documents_simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and component of all documents."""
    return simhash_components(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
