"""Flower measurement jobs: per-row and per-species statistics, vectors, matrix
operations, covariance algebra per species, principal components, k-means,
reproducible samples and a lookup join.

Input table ``flowers`` has sample_id, four measurements in centimetres and a
species name. A row is complete when all four measurements are present.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flintwork.functions import vectors as vec
from flintwork.functions.random import keyed_uniform
from flintwork.ml import clustering
from flintwork.ml.decomposition import principal_components
from flintwork.operators import matrices, stats
from flintwork.operators.ordering import with_positions
from flintwork.session import output_path, read_table, right_sized
from flintwork.sources import delimited

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
# The three species, in the order used for matrix rows and tie-breaks.
SPECIES = ["alba", "rubra", "lutea"]
SEED = 20240621


def species_key(col: str = "species"):
    """Species name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def _flowers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flowers")


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    f = _flowers(spark, folder)
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return f.filter(cond)


def _species_means(complete: DataFrame, with_sd: bool = False) -> DataFrame:
    """Mean (and sample deviation) of each measurement per known species, over complete rows."""
    keyed = complete.withColumn("key", species_key()).filter(F.col("key").isin(*SPECIES))
    aggs = [F.avg(c).alias(c) for c in MEASUREMENTS]
    if with_sd:
        aggs += [F.stddev_samp(c).alias("sd_" + c) for c in MEASUREMENTS]
    return keyed.groupBy("key").agg(*aggs)


def _centres(complete: DataFrame) -> list[tuple[str, list[float]]]:
    """Per-species mean vectors in the fixed species order (at most three small rows reach the driver)."""
    rows = {r["key"]: [r[c] for c in MEASUREMENTS] for r in _species_means(complete).collect()}
    return [(s, rows[s]) for s in SPECIES if s in rows]


def flower_row_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample variance, deviation, max and sum across each row's measurements."""
    return stats.row_summaries(_flowers(spark, folder), "sample_id", MEASUREMENTS)


def natural_log(col):
    """ln(x), with minus infinity at 0 and NaN below 0; null stays null."""
    x = F.col(col)
    return F.when(x.isNull(), None).when(x == 0, F.lit(float("-inf"))).when(x < 0, F.lit(float("nan"))).otherwise(F.ln(x))


def flower_sqrt_log(spark: SparkSession, folder: str) -> DataFrame:
    """Square root and natural logarithm of every measurement."""
    f = _flowers(spark, folder)
    return f.select("sample_id", *[F.sqrt(c).alias("sqrt_" + c) for c in MEASUREMENTS],
                    *[natural_log(c).alias("log_" + c) for c in MEASUREMENTS])


def flower_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Dense vector of the four measurements with missing values as 0.0."""
    f = _flowers(spark, folder)
    missing = sum(F.col(c).isNull().cast("int") for c in MEASUREMENTS)
    return f.select("sample_id", vec.pack(MEASUREMENTS, fill=0.0).alias("features"), missing.alias("missing"))


def flower_sparse_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse vector (size, indices, values) of the non-missing, non-zero measurements."""
    f = _flowers(spark, folder)
    indices, values = vec.sparse_parts(vec.pack(MEASUREMENTS), len(MEASUREMENTS))
    return f.select("sample_id", F.lit(len(MEASUREMENTS)).alias("size"), indices.alias("indices"),
                    values.alias("values"))


def flower_vector_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete flower's vector scaled by 10, minus its species mean, and dotted with that mean."""
    complete = _complete(spark, folder)
    means = _species_means(complete).select("key", vec.pack(MEASUREMENTS).alias("m"))
    v = vec.pack(MEASUREMENTS)
    # At most one row per known species.
    joined = complete.withColumn("key", species_key()).join(F.broadcast(means), "key")
    return joined.select("sample_id", vec.scale(v, 10.0).alias("scaled"), vec.subtract(v, F.col("m")).alias("diff"),
                         vec.dot(v, F.col("m")).alias("dot"))


def flower_vector_slice_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Sepal part, petal part and petal followed by sepal, per complete flower."""
    v = vec.pack(MEASUREMENTS)
    sepal, petal = vec.slice0(v, 0, 2), vec.slice0(v, 2, 4)
    return _complete(spark, folder).select("sample_id", sepal.alias("sepal"), petal.alias("petal"),
                                           F.concat(petal, sepal).alias("petal_then_sepal"))


def _matrix_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows with ``i``: 0-based position in sample_id order."""
    ranked = with_positions(_complete(spark, folder).select("sample_id", *MEASUREMENTS), [F.col("sample_id")], "pos")
    return ranked.select((F.col("pos") - 1).alias("i"), *MEASUREMENTS)


def flower_matrix_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The measurement matrix written as comma-separated text with a row-number column, read back as cells."""
    path = output_path(spark, "flower_matrix_csv", folder)
    delimited.write_delimited(_matrix_rows(spark, folder), path, sep=",", header=False)
    schema = "i bigint, " + ", ".join(f"{c} double" for c in MEASUREMENTS)
    back = delimited.read_delimited(spark, path, sep=",", header=False, schema=schema, multiline=False)
    return matrices.cells(back, "i", vec.pack(MEASUREMENTS)).select("i", F.col("j").cast("int"), "v")


def flower_matrix_transpose_slice(spark: SparkSession, folder: str, start: int = 10, stop: int = 20) -> DataFrame:
    """Transpose of rows [start, stop) of the measurement matrix, rows rebased to 0.

    Only the first ``stop`` rows in sample_id order are needed, so they are
    taken with a top-k instead of numbering the whole table.
    """
    first = _complete(spark, folder).orderBy("sample_id").limit(stop)
    block = (first.withColumn("r", F.row_number().over(Window.orderBy("sample_id")) - 1)
             .filter(F.col("r") >= start).withColumn("r", F.col("r") - start))
    cells = matrices.cells(block, F.col("r").cast("int"), vec.pack(MEASUREMENTS))
    return matrices.transpose(cells).select(F.col("i").cast("int"), F.col("j").cast("int"), "v")


def flower_gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """transpose(M) times M over complete rows, a 4 x 4 matrix."""
    return matrices.gram(_complete(spark, folder), MEASUREMENTS).select(
        F.col("i").cast("int"), F.col("j").cast("int"), "value")


def species_matrix_combine(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, cell-wise product and both stackings of the species mean (A) and deviation (B) matrices."""
    per = _species_means(_complete(spark, folder), with_sd=True)
    order = F.array_position(F.array(*[F.lit(s) for s in SPECIES]), F.col("key")).cast("int") - 1
    a = matrices.cells(per, order, vec.pack(MEASUREMENTS)).select(F.col("i").cast("int"), F.col("j").cast("int"), "v")
    b = matrices.cells(per, order, vec.pack(["sd_" + c for c in MEASUREMENTS])).select(
        F.col("i").cast("int"), F.col("j").cast("int"), "v")
    parts = [matrices.add(a, b).withColumn("op", F.lit("add")),
             matrices.hadamard(a, b).withColumn("op", F.lit("hadamard")),
             matrices.vstack(a, b, len(SPECIES)).withColumn("op", F.lit("vstack")),
             matrices.hstack(a, b, len(MEASUREMENTS)).withColumn("op", F.lit("hstack"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("op", "i", "j", "v")


def _species_covariances(spark: SparkSession, folder: str) -> DataFrame:
    keyed = _complete(spark, folder).withColumn("species", species_key()).filter(F.col("species").isin(*SPECIES))
    return matrices.group_covariances(keyed, "species", MEASUREMENTS)


def species_covariance_inverse(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse of each species' 4 x 4 covariance matrix, with singular ones flagged."""
    return matrices.inverses(_species_covariances(spark, folder), "species", len(MEASUREMENTS))


def species_covariance_eigen(spark: SparkSession, folder: str) -> DataFrame:
    """Eigenvalues and eigenvectors of each species' covariance matrix."""
    return matrices.symmetric_eigen(_species_covariances(spark, folder), "species")


def flower_principal_components(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top ``k`` principal components of the measurements with their variances."""
    pc = principal_components(_complete(spark, folder), MEASUREMENTS)
    total = float(np.sum(pc.eigenvalues))
    rows = [(r + 1, [float(x) for x in pc.loadings[:, r]], float(pc.eigenvalues[r]),
             float(pc.eigenvalues[r] / total) if total else None) for r in range(k)]
    return spark.createDataFrame(rows, "rank int, loadings array<double>, variance double, explained_variance double")


def flower_singular_values(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top ``k`` singular values of the centred matrix with cumulative shares."""
    pc = principal_components(_complete(spark, folder), MEASUREMENTS)
    sv = np.sqrt(np.clip(pc.eigenvalues * (pc.rows - 1), 0.0, None))
    top, sq = sv[:k], sv ** 2
    rows = [(r + 1, float(top[r]), float(top[: r + 1].sum() / top.sum()) if top.sum() else None,
             float(sq[: r + 1].sum() / sq.sum()) if sq.sum() else None) for r in range(k)]
    return spark.createDataFrame(rows, "rank int, singular_value double, singular_share double, explained_variance double")


def flower_center(spark: SparkSession, folder: str) -> DataFrame:
    """Each measurement minus its mean over complete rows."""
    complete = _complete(spark, folder)
    moments = stats.column_moments(complete, MEASUREMENTS)
    return complete.select("sample_id", *[(F.col(c) - F.lit(moments[c][0])).alias("c_" + c) for c in MEASUREMENTS])


def flower_sample(spark: SparkSession, folder: str, fraction: float = 0.2) -> DataFrame:
    """Reproducible sample of about ``fraction`` of all rows, keyed on sample_id."""
    return _flowers(spark, folder).filter(keyed_uniform("sample_id", SEED, "sample") < fraction)


def flower_uniform_draws(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible uniform draw in [0, 10) for every row."""
    draw = keyed_uniform("sample_id", SEED, "uniform") * F.lit(10.0)
    return _flowers(spark, folder).select("sample_id", draw.alias("draw"))


def flower_species_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per species code from a lookup built in the job, plus the rows that match no code."""
    lookup = spark.createDataFrame([(s, i + 1) for i, s in enumerate(SPECIES)], "species string, code int")
    f = _flowers(spark, folder).withColumn("key", species_key())
    # The lookup holds one row per known species.
    coded = f.join(F.broadcast(lookup.withColumnRenamed("species", "key")), "key", "left")
    counts = coded.groupBy("code").agg(F.count(F.lit(1)).alias("samples"))
    known = (lookup.join(counts, "code", "left")
             .select("code", "species", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples")))
    unmatched = coded.agg(F.count_if(F.col("code").isNull()).alias("samples")).select(
        F.lit(None).cast("int").alias("code"), F.lit(None).cast("string").alias("species"), "samples")
    return known.unionByName(unmatched)


def flower_stats_by_species(spark: SparkSession, folder: str) -> DataFrame:
    """n, mean, sample variance, deviation, max and sum of each measurement per species key."""
    return stats.grouped_column_stats(_flowers(spark, folder), species_key(), MEASUREMENTS, "species")


def flower_cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and squared-distance cost per species-mean centre, each complete row to its nearest centre."""
    complete = _complete(spark, folder)
    centres = _centres(complete)
    assigned = clustering.assign(complete, vec.pack(MEASUREMENTS), [c for _, c in centres])
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"), F.sum("sqdist").alias("cost"))
    names = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(centres)], "cluster int, species string")
    return (names.join(per, "cluster", "left")
            .select("species", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost")))


@dataclass
class FlowerClusters:
    profile_before: DataFrame
    profile_after: DataFrame
    elbow: DataFrame
    clusters: DataFrame


def cluster_table(complete: DataFrame, k: int = 3, max_iter: int = 5, sample_fraction: float = 0.2,
                  seed: int = SEED) -> FlowerClusters:
    """Profile, standardise, pick k by an elbow on a keyed sample, and cluster all rows by k-means."""
    spark = complete.sparkSession
    before = stats.column_profile(complete, MEASUREMENTS)
    scaled = right_sized(stats.zscore_columns(complete.select("sample_id", *MEASUREMENTS), MEASUREMENTS, prefix=""))
    after = stats.column_profile(scaled, MEASUREMENTS)
    sample = scaled.filter(keyed_uniform("sample_id", seed, "elbow") < sample_fraction).cache()
    elbow = spark.createDataFrame(clustering.elbow(sample, MEASUREMENTS, range(1, 8), max_iter, seed),
                                  "k int, cost double")
    centres = clustering.fit_kmeans(clustering.as_vectors(scaled, MEASUREMENTS), k, max_iter, seed)
    assigned = clustering.assign(scaled, vec.pack(MEASUREMENTS), centres)
    per = {r["cluster"]: (r["size"], r["cost"]) for r in
           assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("sqdist").alias("cost")).collect()}
    clusters = spark.createDataFrame(
        [(i, int(per.get(i, (0, 0.0))[0]), [float(x) for x in c], float(per.get(i, (0, 0.0))[1]))
         for i, c in enumerate(centres)], "cluster int, size bigint, centre array<double>, cost double")
    sample.unpersist()
    scaled.unpersist()
    return FlowerClusters(before, after, elbow, clusters)


def cluster_flowers(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means clusters of standardised complete flowers: size, centre and cost."""
    return cluster_table(_complete(spark, folder)).clusters


def cluster_flowers_pca(spark: SparkSession, folder: str, ks=range(1, 8), max_iter: int = 5) -> DataFrame:
    """k-means cost for k = 1..7 on complete rows centred and projected onto the top 3 components.

    The singular values with their shares are stored as ``flower_spectrum``, the projected rows, with
    ``sample_id``, as ``projected_flowers``.
    """
    flower_singular_values(spark, folder).write.mode("overwrite").parquet(output_path(spark, "flower_spectrum", folder))
    complete = _complete(spark, folder)
    pc = principal_components(complete, MEASUREMENTS)
    names = ["pc1", "pc2", "pc3"]
    projected = right_sized(complete.select("sample_id", *[e.alias(n) for e, n in zip(pc.projection(3), names)]))
    projected.write.mode("overwrite").parquet(output_path(spark, "projected_flowers", folder))
    costs = clustering.elbow(projected, names, ks, max_iter, SEED)
    projected.unpersist()
    return spark.createDataFrame(costs, "k int, cost double")


def classify_flower_species(spark: SparkSession, folder: str, test_share: float = 0.2) -> DataFrame:
    """Held-out confusion matrix of a logistic regression that tells the species by their measurements.

    The split is a pure function of ``sample_id``; scaling is fitted with the model, on training rows only.
    """
    rows = _complete(spark, folder).withColumn("species", species_key()).filter(F.col("species").isin(*SPECIES))
    label = F.array_position(F.array(*map(F.lit, SPECIES)), F.col("species")) - 1
    held_out = keyed_uniform("sample_id", SEED, "species split") < test_share
    data = clustering.as_vectors(rows.select("species", label.cast("double").alias("label"), held_out.alias("held_out"),
                                             *MEASUREMENTS), MEASUREMENTS)
    train = right_sized(data.filter("not held_out").select("label", "features"))
    model = LogisticRegression(family="multinomial", maxIter=200).fit(train)
    train.unpersist()
    hits = [F.count_if(F.col("held_out") & (F.col("prediction") == i)).alias(f"predicted_{name}")
            for i, name in enumerate(SPECIES)]
    return model.transform(data).groupBy("species").agg(
        F.count_if(~F.col("held_out")).alias("train_rows"), F.count_if("held_out").alias("test_rows"), *hits)


# Reference SQL (DuckDB dialect) over the input tables, stating each result exactly.

_KEY = r"lower(regexp_replace(species, '^\s+|\s+$', '', 'g'))"
_COMPLETE = ("complete AS (SELECT * FROM flowers WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL "
             "AND petal_length IS NOT NULL AND petal_width IS NOT NULL)")
_V = "[sepal_length, sepal_width, petal_length, petal_width]"
_MEANS = f"""means AS (
  SELECT {_KEY} AS key, avg(sepal_length) AS m1, avg(sepal_width) AS m2, avg(petal_length) AS m3,
         avg(petal_width) AS m4, stddev_samp(sepal_length) AS s1, stddev_samp(sepal_width) AS s2,
         stddev_samp(petal_length) AS s3, stddev_samp(petal_width) AS s4
  FROM complete WHERE {_KEY} IN ('alba', 'rubra', 'lutea') GROUP BY 1)"""

FLOWER_ROW_SUMMARIES_SQL = f"""
WITH v AS (SELECT sample_id, list_filter({_V}, lambda x: x IS NOT NULL) AS l FROM flowers)
SELECT sample_id, CAST(len(l) AS INTEGER) AS n, CASE WHEN len(l) > 0 THEN list_avg(l) END AS mean,
       CASE WHEN len(l) >= 2 THEN list_aggregate(l, 'var_samp') END AS var_samp,
       CASE WHEN len(l) >= 2 THEN sqrt(list_aggregate(l, 'var_samp')) END AS stddev,
       list_max(l) AS max_value, CASE WHEN len(l) > 0 THEN list_sum(l) END AS sum_value
FROM v
"""

FLOWER_SQRT_LOG_SQL = "SELECT sample_id, " + ", ".join(
    [f"CASE WHEN {c} < 0 THEN 'nan'::DOUBLE ELSE sqrt({c}) END AS sqrt_{c}" for c in MEASUREMENTS]
    + [f"CASE WHEN {c} = 0 THEN '-inf'::DOUBLE WHEN {c} < 0 THEN 'nan'::DOUBLE ELSE ln({c}) END AS log_{c}"
       for c in MEASUREMENTS]) + " FROM flowers"

FLOWER_VECTORS_SQL = ("SELECT sample_id, [" + ", ".join(f"coalesce({c}, 0.0)" for c in MEASUREMENTS)
                      + "]::DOUBLE[] AS features, CAST(" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in MEASUREMENTS)
                      + " AS INTEGER) AS missing FROM flowers")

FLOWER_SPARSE_VECTORS_SQL = f"""
WITH v AS (SELECT sample_id, {_V}::DOUBLE[] AS v FROM flowers),
idx AS (SELECT sample_id, v, list_filter([0, 1, 2, 3], lambda i: v[i + 1] IS NOT NULL AND v[i + 1] <> 0) AS ix FROM v)
SELECT sample_id, CAST(4 AS INTEGER) AS size, CAST(ix AS INTEGER[]) AS indices,
       list_transform(ix, lambda i: v[i + 1]) AS "values"
FROM idx
"""

FLOWER_VECTOR_ARITHMETIC_SQL = f"""
WITH {_COMPLETE}, {_MEANS}
SELECT c.sample_id,
       [c.sepal_length * 10, c.sepal_width * 10, c.petal_length * 10, c.petal_width * 10] AS scaled,
       [c.sepal_length - m.m1, c.sepal_width - m.m2, c.petal_length - m.m3, c.petal_width - m.m4] AS diff,
       c.sepal_length * m.m1 + c.sepal_width * m.m2 + c.petal_length * m.m3 + c.petal_width * m.m4 AS dot
FROM complete c JOIN means m ON m.key = lower(regexp_replace(c.species, '^\\s+|\\s+$', '', 'g'))
"""

FLOWER_VECTOR_SLICE_CONCAT_SQL = f"""
WITH {_COMPLETE}
SELECT sample_id, [sepal_length, sepal_width] AS sepal, [petal_length, petal_width] AS petal,
       [petal_length, petal_width, sepal_length, sepal_width] AS petal_then_sepal
FROM complete
"""

_MATRIX = f"""WITH {_COMPLETE}, m AS (
  SELECT row_number() OVER (ORDER BY sample_id) - 1 AS i, {_V} AS v FROM complete)"""

FLOWER_MATRIX_CSV_SQL = _MATRIX + """
SELECT CAST(i AS BIGINT) AS i, CAST(unnest(range(0, 4)) AS INTEGER) AS j, unnest(v) AS v FROM m
"""

FLOWER_MATRIX_TRANSPOSE_SLICE_SQL = _MATRIX + """
, b AS (SELECT i - 10 AS r, v FROM m WHERE i >= 10 AND i < 20)
SELECT CAST(j AS INTEGER) AS i, CAST(r AS INTEGER) AS j, v FROM (
  SELECT r, unnest(range(0, 4)) AS j, unnest(v) AS v FROM b)
"""

FLOWER_GRAM_MATRIX_SQL = f"""
WITH {_COMPLETE}, m AS (SELECT {_V} AS v FROM complete),
idx AS (SELECT CAST(a AS INTEGER) AS i, CAST(b AS INTEGER) AS j FROM range(0, 4) t1(a), range(0, 4) t2(b))
SELECT idx.i, idx.j, sum(m.v[idx.i + 1] * m.v[idx.j + 1]) AS value FROM idx, m GROUP BY idx.i, idx.j
"""

SPECIES_MATRIX_COMBINE_SQL = f"""
WITH {_COMPLETE}, {_MEANS},
ord AS (SELECT *, CAST(CASE key WHEN 'alba' THEN 0 WHEN 'rubra' THEN 1 ELSE 2 END AS INTEGER) AS i FROM means),
a AS (SELECT i, CAST(unnest(range(0, 4)) AS INTEGER) AS j, unnest([m1, m2, m3, m4]) AS v FROM ord),
b AS (SELECT i, CAST(unnest(range(0, 4)) AS INTEGER) AS j, unnest([s1, s2, s3, s4]) AS v FROM ord)
SELECT 'add' AS op, a.i, a.j, a.v + b.v AS v FROM a JOIN b USING (i, j)
UNION ALL SELECT 'hadamard', a.i, a.j, a.v * b.v FROM a JOIN b USING (i, j)
UNION ALL SELECT 'vstack', i, j, v FROM a UNION ALL SELECT 'vstack', i + 3, j, v FROM b
UNION ALL SELECT 'hstack', i, j, v FROM a UNION ALL SELECT 'hstack', i, j + 4, v FROM b
"""

FLOWER_CENTER_SQL = f"WITH {_COMPLETE} SELECT sample_id, " + ", ".join(
    f"{c} - avg({c}) OVER () AS c_{c}" for c in MEASUREMENTS) + " FROM complete"

FLOWER_SPECIES_CODES_SQL = f"""
WITH lookup(species, code) AS (VALUES ('alba', 1), ('rubra', 2), ('lutea', 3)),
coded AS (SELECT l.code FROM flowers f LEFT JOIN lookup l ON l.species = {_KEY.replace('species', 'f.species')})
SELECT CAST(l.code AS INTEGER) AS code, l.species, (SELECT count(*) FROM coded WHERE coded.code = l.code) AS samples
FROM lookup l
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), (SELECT count(*) FROM coded WHERE code IS NULL)
"""

FLOWER_STATS_BY_SPECIES_SQL = f"""
WITH long AS (
  {' UNION ALL '.join(f"SELECT {_KEY} AS species, '{c}' AS feature, {c} AS value FROM flowers" for c in MEASUREMENTS)})
SELECT species, feature, count(value) AS n, avg(value) AS mean, var_samp(value) AS var_samp,
       stddev_samp(value) AS stddev, max(value) AS max_value, sum(value) AS sum_value
FROM long GROUP BY species, feature
"""

FLOWER_CLUSTER_COST_SQL = f"""
WITH {_COMPLETE}, {_MEANS},
c AS (SELECT * FROM means),
d AS (
  SELECT f.sample_id, c.key,
         CASE c.key WHEN 'alba' THEN 0 WHEN 'rubra' THEN 1 ELSE 2 END AS o,
         (f.sepal_length - c.m1) ** 2 + (f.sepal_width - c.m2) ** 2 + (f.petal_length - c.m3) ** 2
           + (f.petal_width - c.m4) ** 2 AS d
  FROM complete f CROSS JOIN c),
best AS (SELECT sample_id, arg_min(key, (d, o)) AS key, min(d) AS d FROM d GROUP BY sample_id)
SELECT c.key AS species, count(best.sample_id) AS rows, coalesce(sum(best.d), 0.0) AS cost
FROM c LEFT JOIN best USING (key) GROUP BY c.key
"""
