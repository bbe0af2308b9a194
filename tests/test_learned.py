"""What jobs learn from whole tables: spectra, intervals, schemas, lemma rules, abbreviations and projections."""

import json

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flintwork.ml.decomposition import sparse_components
from flintwork.operators import evaluation, sentences
from flintwork.plans import embeddings, messages
from flintwork.session import read_table
from flintwork.sources import avro_schema


def test_spectrum_equals_a_full_decomposition(spark, sf_small, table_dir):
    valid = messages.valid_messages(spark, sf_small)
    found = messages.term_spectrum(valid, f"{table_dir}/coordinates", 40).orderBy("rank").collect()
    weights = messages.message_tfidf(spark, sf_small).collect()
    ids = {row.msg_id: i for i, row in enumerate(valid.select("msg_id").collect())}
    terms = {term: j for j, term in enumerate(sorted({row.term for row in weights}))}
    matrix = np.zeros((len(ids), len(terms)))
    for row in weights:
        matrix[ids[row.msg_id], terms[row.term]] = row.weight
    matrix -= matrix.mean(0)
    left, exact, _ = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose([row.singular_value for row in found], exact[:40], rtol=0.01)
    assert np.allclose([row.explained_variance for row in found], (exact**2).cumsum()[:40] / (exact**2).sum(), rtol=0.01)
    stored = {row.msg_id: row.coordinates for row in spark.read.parquet(f"{table_dir}/coordinates").collect()}
    assert set(stored) == set(ids)
    first = np.array([stored[msg_id][0] for msg_id in ids])
    assert abs(abs(first @ left[:, 0]) / exact[0] - 1) < 1e-3
    assert messages.term_spectrum(valid.limit(0), f"{table_dir}/none").count() == 0


@pytest.mark.parametrize("rows, size, filled", [(900, 400, 30), (900, 400, 0), (60, 300, 5), (40, 6, 3)])
def test_sparse_components_equal_a_full_decomposition(spark, rows, size, filled):
    draw = np.random.default_rng(7)
    matrix = np.zeros((rows, size))
    for row in matrix[:-1]:
        places = draw.choice(size, draw.integers(0, filled + 1), replace=False)
        row[places] = draw.random(len(places)) * (1 + 9 / (1 + places))
    vectors = [(i, Vectors.sparse(size, [(int(j), float(row[j])) for j in np.flatnonzero(row)])) for i, row in enumerate(matrix)]
    frame = spark.createDataFrame(vectors, StructType().add("id", "integer").add("v", VectorUDT())).repartition(3)
    found = sparse_components(frame, "v", size, 10)
    exact = np.linalg.eigvalsh(np.cov(matrix.T))[::-1][:10]
    assert np.allclose(found.eigenvalues, exact, rtol=1e-6, atol=1e-9)
    assert np.isclose(found.total_variance, np.trace(np.cov(matrix.T)))
    scores = np.array([row.scores for row in found.project(frame, "v", ["id"]).orderBy("id").collect()])
    assert np.allclose(scores, (matrix - matrix.mean(0)) @ found.loadings)
    assert np.allclose(np.cov(scores.T), np.diag(exact), atol=1e-6 * max(exact[0], 1e-3))


def test_interval_matches_resampled_rows(spark):
    draw = np.random.default_rng(5)
    label = (draw.random(400) < 0.3).astype(int)
    score = np.floor(draw.random(400) * 4 + label)

    def area(rows):
        pos, neg = score[rows][label[rows] == 1], score[rows][label[rows] == 0]
        return ((pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2) / (len(pos) * len(neg))

    low, high = np.quantile([area(draw.integers(0, 400, 400)) for _ in range(3000)], [0.025, 0.975])
    frame = spark.createDataFrame(list(zip(label.tolist(), score.tolist())), "y int, s double")
    row, again = (evaluation.auc_interval(frame.repartition(n), "y", "s").first() for n in (1, 5))
    assert row == again and row.rows == 400 and abs(row.auc - area(np.arange(400))) < 1e-12
    assert abs(row.auc_low - low) < 0.1 * (high - low) and abs(row.auc_high - high) < 0.1 * (high - low)
    assert evaluation.auc_interval(frame.filter("y = 1"), "y", "s").first().auc is None


def record(**fields):
    return {"type": "record", "name": "R", "fields": [{"name": name, **field} for name, field in fields.items()]}


def test_records_are_read_under_a_newer_schema(spark, table_dir):
    old = record(id={"type": "int"}, label={"type": ["null", "string"]}, gone={"type": "string"})
    new = record(key={"type": "long", "aliases": ["id"]}, label={"type": ["null", "string"]}, size={"type": "double", "default": 1.5})
    avro_schema.write_records(spark.createDataFrame([(1, None, "x"), (2, "b", "y")], "id int, label string, gone string"), json.dumps(old), table_dir)
    assert sorted(map(tuple, avro_schema.read_records(spark, table_dir, json.dumps(new)).collect())) == [(1, None, 1.5), (2, "b", 1.5)]
    for field, kind in (("label", {"type": "long"}), ("missing", {"type": "string"}), ("id", {"type": "string"})):
        with pytest.raises(avro_schema.IncompatibleSchemas, match=field):
            avro_schema.read_records(spark, table_dir, json.dumps(record(**{field: kind})))


def test_lemma_rules_find_held_out_base_forms(spark, sf_small):
    rows = messages.learn_lemma_rules(spark, sf_small).collect()
    assert len(rows) == read_table(spark, sf_small, "word_forms").count() and {row.fold for row in rows} == set(range(5))
    assert len({(row.lemma, row.fold) for row in rows}) == len({row.lemma for row in rows})
    right = sum(row.predicted == row.lemma for row in rows) / len(rows)
    path = messages.output_path(spark, "lemma_rules", sf_small)
    assert right >= 0.7 and abs(spark.read.parquet(f"{path}/held_out").first().right_share - right) < 1e-12
    words = {row.word: row.predicted for row in spark.read.parquet(f"{path}/words").collect()}
    assert words and None not in words.values() and not set(words) & {row.form for row in rows}


def test_learned_abbreviations_end_no_sentence(spark):
    # Text made up for this test: "approx." is an abbreviation, the other words are not.
    texts = [(i, f"We saw approx. {word} birds there! Nobody knew why.. The {word} flew.\nThey came approx. twice") for i, word in
             enumerate(["ten", "six", "red", "old", "big", "shy"] * 5)] + [(90, None), (91, " \n "), (92, "One. two")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = sentences.learn_abbreviations(frame)
    assert found == ["approx"]
    rows = {}
    for row in sentences.split_sentences(frame, "doc_id", found).orderBy("doc_id", "sentence_no").collect():
        rows.setdefault(row.doc_id, []).append(row.sentence)
    assert rows[0] == ["We saw approx. ten birds there!", "Nobody knew why..", "The ten flew.", "They came approx. twice"]
    assert rows[92] == ["One.", "two"] and len(rows) == 31
    assert sentences.learn_abbreviations(frame.limit(0)) == []
    assert sentences.split_sentences(frame, "doc_id", []).filter("doc_id = 0").count() == 6


def test_projection_keeps_distances(spark, sf_small):
    rows = [row for row in embeddings.project_embeddings(spark, sf_small).join(read_table(spark, sf_small, "embeddings"), "vec_id").collect()]
    whole = [row for row in rows if row.projected is not None]
    assert len(whole) > 100 and all(row.embedding is None or len(row.embedding) != 64 or None in row.embedding
                                    or not np.isfinite(row.embedding).all() for row in rows if row.projected is None)
    before, after = (np.array([row[name] for row in whole], float) for name in ("embedding", "projected"))
    a, b = np.triu_indices(len(whole), 1)
    old, new = np.linalg.norm(before[a] - before[b], axis=1), np.linalg.norm(after[a] - after[b], axis=1)
    assert (np.abs(new[old > 0] / old[old > 0] - 1) < 0.3).mean() > 0.95
    made_up = spark.createDataFrame([(0, [1.0, 2.0]), (1, None), (2, [1.0]), (3, [1.0, None]), (4, [float("nan"), 1.0])], "i int, v array<double>")
    once, twice = ({row.i: row.projected for row in embeddings.random_projection(made_up.repartition(n, F.col("i")), "v", 2, 3).collect()} for n in (1, 4))
    assert once == twice and [i for i in once if once[i]] == [0]
