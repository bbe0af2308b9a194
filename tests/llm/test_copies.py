"""Exact and near copies, fingerprints and shards against brute force on small made-up texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flintwork.llm import exact_dedup, fingerprints, near_copies, sharding
from flintwork.llm.storage import new_folder
from flintwork.operators.components import connected_components
from flintwork.session import read_table
from tests.llm.odd_rows import SENTENCE, TEXTS, documents


def test_merged_filters_count_every_fingerprint():
    draw = np.random.default_rng(4)
    parts = [draw.integers(0, 500, 300).astype(np.uint64) << np.uint64(40) for _ in range(3)]
    entries = []
    for part in parts:
        keys, counts = exact_dedup.added_up(part, np.ones(len(part), np.int64))
        entries.append(exact_dedup.QuotientFilter.build(keys, counts, 63).entries(63))
        assert (entries[-1][0] == keys).all() and (entries[-1][1] == counts).all()
    keys, counts = exact_dedup.added_up(*map(np.concatenate, zip(*entries, strict=True)))
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert (keys == expected[0]).all() and (counts == expected[1]).all()


def test_largest_id_of_equal_texts_stays(spark):
    rows = exact_dedup.exact_duplicates(documents(spark)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = dict(TEXTS)[row.doc_id] or ""
        group = [i for i, other in TEXTS if (other or "") == text]
        assert row.group_size == len(group) and row.kept == (row.keep_id == row.doc_id)
        assert row.keep_id == max((i for i in group if i), default=None)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.without_copies(documents(spark))
    assert kept.columns == documents(spark).columns
    assert {row.doc_id for row in kept.collect()} == {4, 5, 7, 8, 9, 10, 11, 12, 13, None}
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


def test_copies_are_dropped_by_row_not_by_id(spark):
    near = SENTENCE.replace(" ", "  ")
    rows = [(5, SENTENCE), (9, SENTENCE), (5, "no copy"), (None, SENTENCE), (None, "alone"), (None, "twice"),
            (None, "twice"), (7, "same row"), (7, "same row"), (9, near), (5, near)]
    kept = [(row.doc_id, row.text) for row in exact_dedup.without_copies(documents(spark, rows)).collect()]
    others = [(5, "no copy"), (None, "alone"), (None, "twice"), (7, "same row")]
    assert sorted(kept, key=str) == sorted([(9, SENTENCE), (9, near), *others], key=str)
    kept = [(row.doc_id, row.text.split()) for row in near_copies.one_of_each_class(documents(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([(i, text.split()) for i, text in [(5, SENTENCE), *others]], key=str)


def edited(words, draw, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
    return " ".join(words)


def test_every_link_between_near_copies_is_found(spark, monkeypatch):
    # Small blocks, so that one bucket is dealt over several groups.
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 8)
    draw = random.Random(6)
    bases = [[f"w{draw.randrange(400)}" for _ in range(150)] for _ in range(3)]
    rows = [(100 + i, edited(bases[i % 3], draw, draw.randrange(4))) for i in range(90)]
    rows += TEXTS[:8] + [(300, rows[0][1]), (301, rows[0][1])]

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    sets = [grams(text) for _, text in rows]
    links = [[j for j in range(len(rows)) if j != i and len(s & sets[j]) >= 0.8 * len(s | sets[j])]
             for i, s in enumerate(sets)]
    classes = list(range(len(rows)))
    for _ in rows:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(rows))]
    lowest = {c: min(rows[i][0] for i in range(len(rows)) if classes[i] == c) for c in classes}
    found = near_copies.near_copies(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.class_id, row.n_links) for row in found) == sorted(
        (doc_id, lowest[classes[i]], len(links[i])) for i, (doc_id, _) in enumerate(rows))


def test_one_document_of_each_class_stays(spark):
    kept = near_copies.one_of_each_class(documents(spark))
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 3, 6, 7, 8, 9, 10, 11]
    assert near_copies.near_copies(documents(spark, [])).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near_copies.band_shape(0.8, 0.999)
    assert 1 - (1 - 0.8**rows)**bands >= 0.999 and bands * rows <= near_copies.MOST_HASHES


def test_components_of_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(50, 50)], "node long, peer long")
    roots = {row.node: row.root for row in connected_components(edges).collect()}
    assert roots == {i: 0 if i <= 20 else 21 for i in range(41) if i not in (0, 21)}


def test_edited_texts_and_their_fingerprints(spark):
    rows = {row.doc_id: row for row in fingerprints.compare_edited(documents(spark)).collect()}
    assert len(rows) == len(TEXTS)
    order = sorted((i for i, _ in TEXTS if i), reverse=True)
    texts = {i: text or "" for i, text in TEXTS}
    for doc_id, following in zip(order, [*order[1:], order[0]], strict=True):
        half = len(texts[doc_id]) // 2
        text = texts[doc_id][:len(texts[doc_id]) - half] + texts[following][:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(text.encode()).hexdigest(), doc_id
        assert rows[doc_id].n_chars == len(texts[doc_id])
    assert rows[1].fingerprint == rows[2].fingerprint == rows[12].fingerprint != rows[9].fingerprint
    assert rows[2].near_next == 1 and 0.3 < rows[9].near_edited < 0.7 and rows[9].near_next == 0
    assert fingerprints.compare_edited(documents(spark, [])).count() == 0


def test_share_of_a_part_in_its_whole(spark):
    words = [f"t{i}" for i in range(4000)]
    row = spark.createDataFrame([(" ".join(words[:800]), " ".join(words[800:]), " ".join(words))], "a string, b string, w string").select(
        fingerprints.contained(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("w"))).alias("part"),
        fingerprints.contained(fingerprints.sketch(F.col("w")), fingerprints.sketch(F.col("a"))).alias("whole"),
        fingerprints.contained(fingerprints.merged(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))),
                               fingerprints.sketch(F.col("w"))).alias("merged")).first()
    assert row.part == 1 and abs(row.whole - 0.2) < 0.06 and row.merged > 0.97


def test_short_texts_are_found_in_a_longer_one(spark):
    parts = [" ".join(f"p{i}w{j}" for j in range(24)) for i in range(200)]
    rows = spark.createDataFrame([(part, " ".join(parts)) for part in parts], "part string, whole string")
    shares = rows.select(fingerprints.contained(fingerprints.sketch(F.col("part")), fingerprints.sketch(F.col("whole"))).alias("share"))
    assert shares.filter("share > 0.5").count() == len(parts)


def test_one_more_shard_only_takes(spark):
    keys = np.arange(20000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before = sharding.jump_hash(keys, 1)
    assert (before == 0).all()
    for shards in range(2, 12):
        after = sharding.jump_hash(keys, shards)
        assert (after[after != before] == shards - 1).all()
        assert abs((after != before).mean() * shards - 1) < 0.15
        before = after
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), 0)


def test_slots_are_gapless(spark):
    docs = documents(spark).withColumn("shard", sharding.shard_of(F.col("doc_id"), 3))
    rows = sharding.with_slots(docs, ["doc_id"]).collect()
    for shard in range(3):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    clashing = docs.selectExpr("*", "1 as pos", "2 as first", "3 as slot")
    assert {(row.pos, row.first) for row in sharding.with_slots(clashing, ["doc_id"]).collect()} == {(1, 2)}
    empty = documents(spark, []).withColumn("shard", sharding.shard_of(F.col("doc_id"), 3))
    assert sharding.with_slots(empty, ["doc_id"]).count() == 0


def test_sentence_is_long_enough():
    assert len(SENTENCE.split()) > near_copies.NGRAM_WORDS


def test_shards_written_and_dealt_as_one_by_one(spark, data_root):
    """Every document's row, from the definition of the jumps."""
    def jump(key, shards):
        shard, following = 0, 0
        while following < shards:
            shard = following
            key = (key * 2862933555777941757 + 1) % (1 << 64)
            following = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
        return shard

    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("doc_id").alias("key")).collect()
    expected = {doc.doc_id: (len((doc.text or "").encode()) + 1, zlib.crc32((doc.text or "").encode()), jump(doc.key % (1 << 64), 8),
                             jump(doc.key % (1 << 64), 9)) for doc in docs}
    rows = sharding.documents_in_shards(spark, folder).collect()
    assert {row.doc_id: (row.size, row.text_crc32, row.shard, row.grown_shard) for row in rows} == expected
    path = new_folder(spark, "test")
    sharding.write_shards(documents(spark), "doc_id", 3, path)
    assert spark.read.parquet(path).groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).filter("n > 1").isEmpty()
    assert spark.read.parquet(path).count() == len(TEXTS)
