import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flintwork.plans import flowers as FL
from tests.compare import assert_matches, duck

CASES = [
    (FL.flower_row_summaries, FL.FLOWER_ROW_SUMMARIES_SQL),
    (FL.flower_sqrt_log, FL.FLOWER_SQRT_LOG_SQL),
    (FL.flower_vectors, FL.FLOWER_VECTORS_SQL),
    (FL.flower_sparse_vectors, FL.FLOWER_SPARSE_VECTORS_SQL),
    (FL.flower_vector_arithmetic, FL.FLOWER_VECTOR_ARITHMETIC_SQL),
    (FL.flower_vector_slice_concat, FL.FLOWER_VECTOR_SLICE_CONCAT_SQL),
    (FL.flower_matrix_csv, FL.FLOWER_MATRIX_CSV_SQL),
    (FL.flower_matrix_transpose_slice, FL.FLOWER_MATRIX_TRANSPOSE_SLICE_SQL),
    (FL.flower_gram_matrix, FL.FLOWER_GRAM_MATRIX_SQL),
    (FL.species_matrix_combine, FL.SPECIES_MATRIX_COMBINE_SQL),
    (FL.flower_center, FL.FLOWER_CENTER_SQL),
    (FL.flower_species_codes, FL.FLOWER_SPECIES_CODES_SQL),
    (FL.flower_stats_by_species, FL.FLOWER_STATS_BY_SPECIES_SQL),
    (FL.flower_cluster_cost, FL.FLOWER_CLUSTER_COST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_flowers_match_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_matches(job(spark, folder), folder, sql)


def _complete(folder):
    return duck(folder, "SELECT * FROM flowers WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL "
                        "AND petal_length IS NOT NULL AND petal_width IS NOT NULL ORDER BY sample_id")


def _species_cov(folder):
    df = _complete(folder)
    df["key"] = df["species"].str.strip().str.lower()
    return {s: np.cov(g[FL.MEASUREMENTS].to_numpy().T) for s, g in df.groupby("key") if s in FL.SPECIES}


def test_species_inverse_and_eigen(spark, data_root):
    folder = f"{data_root}/sf0.01"
    covs = _species_cov(folder)
    inv = FL.species_covariance_inverse(spark, folder).collect()
    for s, c in covs.items():
        cells = {(r.i, r.j): r.inverse for r in inv if r.species == s}
        m = np.array([[cells[(i, j)] for j in range(4)] for i in range(4)])
        assert np.allclose(c @ m, np.eye(4), atol=1e-6)
        assert not any(r.singular for r in inv if r.species == s)
    eig = FL.species_covariance_eigen(spark, folder).collect()
    for r in eig:
        v = np.array(r.eigenvector)
        assert np.allclose(covs[r.species] @ v, r.eigenvalue * v, atol=1e-6)
        assert abs(np.linalg.norm(v) - 1) < 1e-9 and v[np.argmax(np.abs(v))] > 0


def test_principal_components_and_singular_values(spark, data_root):
    folder = f"{data_root}/sf0.01"
    x = _complete(folder)[FL.MEASUREMENTS].to_numpy()
    values, vectors = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(values)[::-1]
    pcs = sorted(FL.flower_principal_components(spark, folder).collect(), key=lambda r: r.rank)
    for r, k in zip(pcs, order):
        assert math.isclose(r.variance, values[k], rel_tol=1e-9)
        assert math.isclose(r.explained_variance, values[k] / values.sum(), rel_tol=1e-9)
        assert abs(abs(np.dot(r.loadings, vectors[:, k])) - 1) < 1e-9
    s = np.linalg.svd(x - x.mean(0), compute_uv=False)
    svs = sorted(FL.flower_singular_values(spark, folder).collect(), key=lambda r: r.rank)
    for r in svs:
        assert math.isclose(r.singular_value, s[r.rank - 1], rel_tol=1e-9)
        assert math.isclose(r.singular_share, s[: r.rank].sum() / s[:3].sum(), rel_tol=1e-9)
        assert math.isclose(r.explained_variance, (s[: r.rank] ** 2).sum() / (s ** 2).sum(), rel_tol=1e-9)


def test_clusters_reproduce_from_centres(spark, data_root):
    folder = f"{data_root}/sf0.01"
    x = _complete(folder)[FL.MEASUREMENTS].to_numpy()
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    rows = sorted(FL.cluster_flowers(spark, folder).collect(), key=lambda r: r.cluster)
    centres = np.array([r.centre for r in rows])
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    nearest = d.argmin(1)
    for r in rows:
        assert r.size == int((nearest == r.cluster).sum())
        assert math.isclose(r.cost, d[nearest == r.cluster, r.cluster].sum(), rel_tol=1e-6, abs_tol=1e-9)
    assert sum(r.size for r in rows) == len(x)


def test_pca_elbow_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    costs = {r.k: r.cost for r in FL.cluster_flowers_pca(spark, folder).collect()}
    x = _complete(folder)[FL.MEASUREMENTS].to_numpy()
    xc = x - x.mean(0)
    values, vectors = np.linalg.eigh(np.cov(x.T))
    p = xc @ vectors[:, np.argsort(values)[::-1][:3]]
    assert math.isclose(costs[1], ((p - p.mean(0)) ** 2).sum(), rel_tol=1e-9)
    assert all(costs[k] <= costs[1] * (1 + 1e-12) for k in costs)


def test_sample_and_draws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    n = FL._flowers(spark, folder).count()
    s = FL.flower_sample(spark, folder).count()
    assert abs(s - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    d = FL.flower_uniform_draws(spark, folder)
    m = d.agg(F.avg("draw"), F.min("draw"), F.max("draw")).first()
    assert abs(m[0] - 5) <= 4 * math.sqrt(8.34 / n) and m[1] >= 0 and m[2] < 10
    for k, share in d.groupBy(F.floor("draw")).count().collect():
        assert abs(share / n - 0.1) <= 4 * math.sqrt(0.09 / n)


def test_species_are_told_apart_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = {row.species: row for row in FL.classify_flower_species(spark, folder).collect()}
    sizes = _complete(folder)["species"].str.strip().str.lower().value_counts()
    assert {name: row.train_rows + row.test_rows for name, row in rows.items()} == {name: sizes[name] for name in FL.SPECIES}
    assert all(sum(row[f"predicted_{name}"] for name in FL.SPECIES) == row.test_rows for row in rows.values())
    assert sum(row[f"predicted_{name}"] for name, row in rows.items()) >= 0.9 * sum(row.test_rows for row in rows.values())
