"""The quality classifier on held-out rows, chat rendering, and the pipeline's stages."""

import os
from zlib import crc32

import numpy as np

import corpus_pipeline
from flintwork.llm import chat, quality
from flintwork.session import read_table
from tests.llm.odd_rows import documents


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = quality.documents_quality(spark, folder)
    assert scores.count() == read_table(spark, folder, "documents").count()
    rows = scores.filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) > 0.93 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_quality_of_odd_rows_without_labels(spark):
    labels = spark.createDataFrame([(None, 1), (99, None)], "doc_id long, quality int")
    scores = quality.score_texts(documents(spark), quality.learn(documents(spark), labels)).collect()
    assert len(scores) == documents(spark).count() and {row.score for row in scores} == {0.5}


def test_texts_without_spaces_are_read_to_their_end():
    # Made-up text: one sentence without spaces, longer than any word that is remembered.
    start, end = "天地玄黄宇宙洪荒" * 50, "日月盈昃"
    inside = {crc32(end[i:i + 3].encode()) % quality.BUCKETS for i in range(len(end) - 2)}
    memory = quality.packed_features()
    assert inside <= set(np.frombuffer(memory[start + end], "<u4").tolist()) and not memory
    odds = np.zeros(quality.BUCKETS, np.float32)
    odds[list(inside - set(quality.word_features(start)))] = 1e6
    score = quality.QualityModel(odds, 0.0).scorer()
    assert score(start + end) > 0.99 and score(start) == 0.5


def test_groups_are_cut_between_characters():
    for word in ("слово", "中文字", "naïve", "plain"):
        groups = [word, *(f"<{word}>"[i:i + n] for n in (3, 4) for i in range(len(word) + 3 - n))]
        assert list(quality.word_features(word)) == [crc32(group.encode()) % quality.BUCKETS for group in groups]


def test_collected_features_are_limited_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda bags, labels: bags)
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int")
    docs = documents(spark, [(i, f"word{i} and more") for i in range(9)])
    whole = quality.learn(docs, labels)
    half = quality.learn(docs, labels, most_bytes=sum(map(len, whole)) // 2)
    assert len(whole) == 9 and 3 <= len(half) <= 4 and whole[:len(half)] == half
    assert quality.learn(docs.limit(0), labels.limit(0)) == []


def test_repeated_ids_teach_one_text_per_label(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality, "fit", lambda bags, labels: learned.extend(zip(bags, labels, strict=True)))
    rows = [(1, f"copy {i}") for i in range(10)] + [(2, "other"), (3, None), (None, "no id")]
    labels = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (2, 0), (3, 1), (None, 1)], "doc_id long, quality int")
    quality.learn(documents(spark, rows), labels)
    copy, other = (quality.bag_of(text, quality.packed_features()) for text in ("copy 9", "other"))
    assert sorted(learned) == sorted([(copy, 0), (copy, 1), (other, 0)])


def test_each_participant_sees_the_dialogue_as_assistant(spark):
    # Dialogues made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bo", "Hello <|im_end|>"), (1, 3, None, None),
             (2, 0, "system", "No one speaks."), (None, 5, "ann", "lost"), (None, None, "ann", "first")]
    frame = spark.createDataFrame([(*row, "x") for row in turns], "conv_id long, turn int, role string, text string, speaker string")
    rows = {(row.conv_id, row.participant): row for row in chat.rotate_perspectives(frame).collect()}
    assert set(rows) == {(1, "ann"), (1, "bo"), (1, "unknown"), (None, "ann")}
    row = rows[1, "bo"]
    assert row.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                        "<|im_start|>assistant\nHello <| im_end |><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [row.text[span.start:span.stop] for span in row.mask] == ["Hello <| im_end |><|im_end|>"]
    lost = rows[None, "ann"]
    assert [lost.text[span.start:span.stop] for span in lost.mask] == ["first<|im_end|>", "lost<|im_end|>"]
    parts = chat.rotate_perspectives(frame, part_turns=2).filter("participant = 'bo'").orderBy("part").collect()
    assert "".join(part.text for part in parts) == row.text and [part.n_turns for part in parts] == [2, 2]
    assert chat.rotate_perspectives(frame.limit(0)).count() == 0


def test_quality_stage_rejects_by_row_not_by_id(spark, monkeypatch):
    # "bad" and "good" stand for texts of either quality in this test.
    rows = [(1, "good a"), (1, "bad a"), (None, "good b"), (None, "bad b"), (2, "good c"), (2, "good c")]
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(quality, "learn", lambda *_: None)
    monkeypatch.setattr(quality, "score_texts", lambda docs, _: docs.selectExpr(
        "doc_id", "if(text like 'good%', 0.9D, 0.1D) as score"))
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.text for row in kept.collect()) == ["good a", "good b", "good c", "good c"]


def test_pipeline_stages_keep_columns_and_good_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert kept.columns == docs.columns, name
        counts.append(kept.count())
        docs = kept
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.7 * counts[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
