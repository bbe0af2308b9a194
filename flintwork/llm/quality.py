"""Quality classifier on learned subword embeddings.

Every word and every group of three or four characters inside it has a vector, found by a
hash; a word that merely repeats its predecessor counts as one mark, whatever the word. A
document is the average of its vectors; a softmax layer turns it into the probability of each
label. Vectors and layer are learned together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flintwork.llm.storage import map_rows, stored
from flintwork.llm.words import WordMemory, per_worker
from flintwork.session import read_table

BUCKETS = 1 << 17
CHARACTERS = (3, 4)
# Stands for a word that repeats the one before it; no word contains white space.
REPEATED = "\n"
# Longer words, such as whole sentences of scripts without spaces, are not remembered.
LONGEST_REMEMBERED = 64
# Learning takes at most so many labelled documents, whichever the corpus' size.
SAMPLE_ROWS = 6_000
LEAST_STEPS = 6_000
# What their features may take on the driver.
SAMPLE_BYTES = 200_000_000


def words_of(text: str | None) -> list[str]:
    """White-space separated words, repetitions replaced by their mark."""
    words = (text or "").split()
    return [REPEATED if word == last else word for word, last in zip(words, ["", *words], strict=False)]


def word_features(word: str) -> list[int] | np.ndarray:
    """Buckets of a word and of all its groups of characters, its borders marked."""
    marked = f"<{word}>"
    if word.isascii():
        # One byte is one character, which spares encoding each group.
        marked = marked.encode()
        groups = (crc32(marked[i:i + n]) for n in CHARACTERS for i in range(len(marked) - n + 1))
    else:
        groups = (crc32(marked[i:i + n].encode()) for n in CHARACTERS for i in range(len(marked) - n + 1))
    if len(word) > LONGEST_REMEMBERED:
        # An array takes a tenth of a list's memory; for short words a list is faster.
        return np.fromiter(chain([crc32(word.encode())], groups), "<u4") % BUCKETS
    return [crc32(word.encode()) % BUCKETS, *(group % BUCKETS for group in groups)]


@dataclass
class QualityModel:
    """What the softmax layer makes of each bucket's vector, as log-odds of label 1, and its bias."""

    odds: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text to the probability of label 1; texts without words get the bias alone."""
        odds = self.odds

        def of_word(word: str) -> complex:
            features = word_features(word)
            return complex(odds[features].sum(), len(features))

        # The real part sums log-odds and the imaginary part counts features, in one pass.
        values = WordMemory(of_word, longest=LONGEST_REMEMBERED)

        def score(text: str | None) -> float:
            total = sum(values.of(words_of(text)))
            return float(1 / (1 + np.exp(-np.clip(self.bias + total.real / (total.imag or 1), -30, 30))))

        return score


def bag_of(text: str | None, features: WordMemory) -> bytes:
    """The buckets of a text as packed ids in order, then the share of each as a 32-bit float."""
    found = np.frombuffer(b"".join(features.of(words_of(text))), "<u4")
    buckets, counts = np.unique(found, return_counts=True)
    return buckets.tobytes() + (counts / max(1, len(found))).astype("<f4").tobytes()


def packed_features() -> WordMemory:
    """Packed buckets of each word, for ``bag_of``."""
    return WordMemory(lambda word: np.asarray(word_features(word), "<u4").tobytes(), longest=LONGEST_REMEMBERED)


def fit(bags: list[bytes], labels: list[int], size: int = 8, epochs: int = 3, rate: float = 4.0,
        seed: int = 7) -> QualityModel:
    """Learn from the bags of labelled texts (labels 0 and 1); the same rows in the same order give the same model.

    Few texts are gone through more often, for ``LEAST_STEPS`` steps in all.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    rows = [(np.frombuffer(bag, "<u4", len(bag) // 8), np.frombuffer(bag, "<f4", offset=len(bag) // 2)) for bag in bags]
    epochs = max(epochs, LEAST_STEPS // max(1, len(rows)))
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, weights = rows[i]
            mean = weights @ vectors[buckets]
            scores = np.exp((raw := mean @ layer + bias) - raw.max())
            error = scores / scores.sum()
            error[labels[i]] -= 1
            pace = rate * (1 - step / steps)
            vectors[buckets] -= np.outer(weights, pace * (layer @ error))
            layer -= 0.1 * pace * np.outer(mean, error)
            bias -= 0.01 * pace * error
            step += 1
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, most_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """Fit on at most ``rows`` documents that have a ``quality`` label, drawn by a hash of ``doc_id``.

    Unlabelled rows, null texts included, teach nothing. A repeated ``doc_id`` teaches each of its
    labels with one text, the highest. Tasks turn the texts into bags of buckets, and the driver receives
    the first bags in the order of a checksum that take ``most_bytes`` together. With no labelled row, or
    with empty tables, the model is neutral.
    """
    drawn = (labels.select("doc_id", F.col("quality").cast("int")).filter("quality in (0, 1) and doc_id is not null")
             .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(drawn), "doc_id")
             .filter("text is not null").groupBy("doc_id", "quality").agg(F.max("text").alias("text")))

    def bags(rows: Iterator[tuple]) -> Iterator[tuple]:
        features = per_worker("bags", packed_features)
        for doc_id, quality, text in rows:
            yield doc_id, quality, bag_of(text, features)

    found = stored(map_rows(texts, bags, "doc_id long, quality int, bag binary"), "bags")
    order = F.struct(F.crc32(F.col("doc_id").cast("string").cast("binary")), "doc_id", "quality")
    # The sizes of at most ``rows`` bags are added up in one task.
    so_far = F.sum(F.length("bag")).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    kept = found.select("doc_id", "quality", so_far.alias("bytes")).filter(F.col("bytes") <= most_bytes)
    taken = found.join(F.broadcast(kept.select("doc_id", "quality")), ["doc_id", "quality"]).collect()
    taken.sort(key=lambda row: (crc32(str(row.doc_id).encode()), row.doc_id, row.quality))
    return fit([row.bag for row in taken], [row.quality for row in taken])


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for label 1) of every row's whole ``text``; null counts as empty."""
    key = f"quality {crc32(model.odds.tobytes())} {model.bias}"

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        of = per_worker(key, model.scorer)
        for doc_id, text in rows:
            yield doc_id, of(text)

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def held_out() -> F.Column:
    """Whether a document is kept from learning: a quarter of all, by a checksum of ``doc_id``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def documents_quality(spark: SparkSession, folder: str, accepted: float = 0.7) -> DataFrame:
    """Score all documents with a classifier that has not seen the held-out quarter's labels."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                           (F.col("score") >= accepted).cast("int").alias("predicted"))
