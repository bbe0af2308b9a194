"""Document fingerprints: the shingle hashes below a fixed fraction of the hash range.

Whether a shingle is kept depends on its hash alone, so fingerprints of parts merge into that of
the whole, and the share of a short text inside a much longer one can be estimated from both
fingerprints. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import stored
from flintwork.operators.ordering import with_positions
from flintwork.session import read_table

SHINGLE_WORDS = 5
# One in so many shingles is kept; with fewer, short texts often share no kept one with a text that contains them.
KEPT_OF = 2


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it per element."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, words: int = SHINGLE_WORDS, kept_of: int = KEPT_OF) -> Column:
    """Sorted distinct hashes of the kept shingles of ``words`` words, in lower case.

    A shorter text is one shingle, an empty text included. The lowest hash is always kept, so
    every text has a fingerprint. Null text counts as empty.
    """
    limit = -(1 << 63) + (1 << 64) // kept_of
    tokens = F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^\s+|\s+\z", ""), r"\s+")
    hashes = _with(tokens, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(t) - (words - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(t, i, F.lit(words)))))
    return _with(hashes, lambda all_of: _with(
        F.array_min(all_of), lambda least: F.array_sort(F.array_distinct(F.filter(
            all_of, lambda h: (h < F.lit(limit)) | (h == least))))))


def contained(part: Column, whole: Column) -> Column:
    """Estimated share, 0 to 1, of the shingles behind ``part`` that ``whole`` has too."""
    return F.size(F.array_intersect(part, whole)) / F.size(part)


def merged(first: Column, second: Column) -> Column:
    """The fingerprint of two texts taken together."""
    return F.array_sort(F.array_union(first, second))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: the last eight hexadecimal digits of each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def neighbours(docs: DataFrame) -> DataFrame:
    """For each ``doc_id``, in ``for_id``, the next lower one (after the lowest: the highest).

    ``half`` is half the number of characters of the text of ``for_id``. Only ids and lengths are
    moved. Rows without an id take no part; repeated ids count once, with their longest text.
    """
    sizes = stored(docs.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.length("text")).alias("n_chars")), "lengths")
    placed = with_positions(sizes, [F.desc("doc_id")])
    following = placed.select(F.col("doc_id").alias("next_id"), F.col("pos").alias("next_pos"))
    return stored(placed.join(following, F.col("next_pos") == F.col("pos") % sizes.count() + 1).select(
        "next_id", F.col("doc_id").alias("for_id"), F.floor(F.col("n_chars") / 2).cast("int").alias("half")), "chain")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited text, whose second half is the start of the next document.

    The next document is that of the next lower ``doc_id``. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, and the share of the text's shingles in the edited text
    and in the next document. Null text counts as empty; a row without ``doc_id`` has an empty next
    document; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Each document sends its neighbour no more of its text than the edit takes. Both joins are outer
    # ones, so they share one shuffle of the texts; rows without a neighbour end in a group of their own.
    sent = (texts.join(neighbours(texts), F.col("doc_id") == F.col("next_id"), "left")
            .select("for_id", F.struct(F.expr("substring(text, 1, half)").alias("head"),
                                       sketch(F.col("text")).alias("sketch")).alias("next"))
            .groupBy("for_id").agg(F.max("next").alias("next"))
            .select("for_id", F.col("next.head").alias("head"), F.col("next.sketch").alias("next_sketch")))
    kept = F.expr("substring(text, 1, length(text) - floor(length(text) / 2))")
    sketches = (texts.join(sent, F.col("doc_id") == F.col("for_id"), "left")
                .withColumn("edited", F.concat(kept, F.coalesce("head", F.lit(""))))
                .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        F.explode(F.array(F.struct(sketch(F.col("text")).alias("own"),
                                                   sketch(F.col("edited")).alias("edited"),
                                                   F.coalesce("next_sketch", sketch(F.lit(""))).alias("next"))))
                        .alias("s")))
    return sketches.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("s.own")).alias("fingerprint"),
                           as_text(F.col("s.edited")).alias("edited_fingerprint"),
                           contained(F.col("s.own"), F.col("s.edited")).alias("near_edited"),
                           contained(F.col("s.own"), F.col("s.next")).alias("near_next"))


def documents_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, their edited texts, and how near each is to its neighbour."""
    return compare_edited(read_table(spark, folder, "documents"))
