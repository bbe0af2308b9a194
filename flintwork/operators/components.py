"""Connected components of links between keys, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintwork.session import checkpoint

# The links of one key are dealt to at most so many groups, so a hub's links are joined by many tasks.
HUB_PARTS = 64


def shared_value_links(owned: DataFrame, key: str, value: str) -> DataFrame:
    """Links (``node``, ``peer``) that hold the keys of each value together.

    Every key points to the smallest key with the same value, so a value that many keys
    share adds one link per key and never all pairs.
    """
    first = owned.groupBy(value).agg(F.min(key).alias("peer"))
    return owned.join(first, value).select(F.col(key).alias("node"), "peer").filter("node != peer").distinct()


def with_smallest_peer(links: DataFrame, parts: int = HUB_PARTS) -> DataFrame:
    """Add ``least``, the smallest ``peer`` of the link's ``node``.

    The links of a node are split by a hash of their peer. Each part finds its minimum, the minima
    meet in one row per node and part, and that row goes back to its part alone.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64("peer"), F.lit(parts)).cast("int"))
    per_part = dealt.groupBy("node", "part").agg(F.min("peer").alias("least"))
    least = (per_part.groupBy("node").agg(F.min("least").alias("least"), F.collect_list("part").alias("parts"))
             .select("node", "least", F.explode("parts").alias("part")))
    return dealt.join(least, ["node", "part"]).select("node", "peer", "least")


def are_stars(links: DataFrame) -> bool:
    """Whether every node has a single peer that is no node itself."""
    ends = links.select("node", F.lit(1).alias("up")).union(links.select("peer", F.lit(0)))
    return (ends.groupBy("node").agg(F.sum("up").alias("peers"), F.min("up").alias("least"))
            .filter("peers > 1 or (peers = 1 and least = 0)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest key (``root``) that each ``node`` of ``links`` reaches, however long the chain.

    Each pass hangs the greater neighbours of a node, then the smaller ones, on the smallest of them.
    Links never grow in number, and chains shorten geometrically; it ends when every component is a
    star around its root. Keys without links to others are not in the result.
    """
    links = checkpoint(links.select(F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer"))
                       .filter("node != peer").distinct())
    while not are_stars(links):
        both = links.union(links.select("peer", "node"))
        hung = checkpoint(with_smallest_peer(both).filter("peer > node")
                          .select(F.col("peer").alias("node"), F.least("least", "node").alias("peer")).distinct())
        lower = F.array(F.struct("node", F.col("least").alias("peer")), F.struct(F.col("peer").alias("node"), F.col("least").alias("peer")))
        links = checkpoint(with_smallest_peer(hung).select(F.inline(lower)).filter("node != peer").distinct())
    return links.select("node", F.col("peer").alias("root"))
