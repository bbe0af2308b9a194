"""Small hand-made tables through the generic operators, checked against plain Python."""

import math

import numpy as np
from pyspark.sql import functions as F

from flintwork.functions import vectors as vec
from flintwork.functions.random import keyed_poisson, keyed_uniform, poisson_cdf
from flintwork.operators import matrices, ordering, relational


def test_vector_builders(spark):
    row = spark.range(1).select(
        vec.linspace(2, 10, 5).alias("lin"), vec.arange(0, 1, 0.25).alias("ar"), vec.filled(3).alias("z"),
        vec.dot(F.array(*[F.lit(float(x)) for x in range(5)]), vec.filled(5, 2.0)).alias("d"),
        vec.scalar_op(F.array(F.lit(7), F.lit(-7)), "div", 2).alias("q"),
        vec.add(F.array(F.lit(1.0)), F.array(F.lit(2.0))).alias("s")).first()
    assert row.lin == [2.0, 4.0, 6.0, 8.0, 10.0]
    assert row.ar == [0.0, 0.25, 0.5, 0.75]
    assert row.z == [0.0, 0.0, 0.0]
    assert row.d == 20.0
    assert row.q == [3, -3]
    assert row.s == [3.0]


def test_vector_length_mismatch_raises(spark):
    df = spark.range(1).select(vec.add(F.array(F.lit(1.0)), F.array(F.lit(1.0), F.lit(2.0))).alias("x"))
    try:
        df.collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_matrix_algebra(spark):
    a = spark.createDataFrame([(0, 0, 4.0), (0, 1, 7.0), (1, 0, 3.0), (1, 1, -5.0)], "i long, j long, v double")
    ident = matrices.identity(spark, 2)
    prod = {(r.i, r.j): r.v for r in matrices.multiply(a, ident).collect()}
    assert prod == {(0, 0): 4.0, (0, 1): 7.0, (1, 0): 3.0, (1, 1): -5.0}
    reshaped = matrices.reshape(spark.createDataFrame([(k, float(k + 2)) for k in range(4)], "p long, x double"),
                                "p", "x", 2)
    assert {(r.i, r.j): r.v for r in reshaped.collect()} == {(0, 0): 2.0, (1, 0): 3.0, (0, 1): 4.0, (1, 1): 5.0}
    covs = spark.createDataFrame([("g", [4.0, 7.0, 3.0, -5.0])], "g string, cov array<double>")
    inv = {(r.i, r.j): r.inverse for r in matrices.inverses(covs, "g", 2).collect()}
    want = np.linalg.inv(np.array([[4, 7], [3, -5]]))
    assert all(math.isclose(inv[(i, j)], want[i, j]) for i in range(2) for j in range(2))
    singular = spark.createDataFrame([("s", [1.0, 2.0, 2.0, 4.0])], "g string, cov array<double>")
    assert all(r.singular and r.inverse is None for r in matrices.inverses(singular, "g", 2).collect())
    block = matrices.block(matrices.tabulated(spark, 3, 3, lambda i, j: i * 10 + j), 1, 3, 0, 2)
    assert {(r.i, r.j): r.v for r in block.collect()} == {(0, 0): 10.0, (0, 1): 11.0, (1, 0): 20.0, (1, 1): 21.0}


def test_positions_and_running_share(spark):
    df = spark.createDataFrame([(k, float(k % 7)) for k in range(200)], "k long, v double").repartition(5)
    pos = {r.k: r.pos for r in ordering.with_positions(df, [F.col("v").desc(), F.col("k")], "pos").collect()}
    expected = sorted(range(200), key=lambda k: (-(k % 7), k))
    assert [pos[k] for k in expected] == list(range(1, 201))
    share = ordering.running_share(df, "v", [F.col("k")]).orderBy("k").collect()
    total = sum(k % 7 for k in range(200))
    run = 0
    for r in share:
        run += r.k % 7
        assert r.rank == r.k + 1 and math.isclose(r.share, run / total)


def test_top_k_per_group_and_best_row(spark):
    df = spark.createDataFrame([("a", i, float(i)) for i in range(50)] + [("b", 1, 5.0)], "g string, i int, v double")
    top = ordering.top_k_per_group(df, ["g"], [F.col("v").desc()], 3)
    assert sorted((r.g, r.i, r.rank) for r in top.collect()) == [("a", 47, 3), ("a", 48, 2), ("a", 49, 1), ("b", 1, 1)]
    best = relational.best_row_per_key(
        spark.createDataFrame([("x", None, 1), ("x", "b", 2), ("y", "a", 3)], "k string, s string, n int"),
        "k", [F.col("s")])
    assert {(r.k, r.s, r.n) for r in best.collect()} == {("x", "b", 2), ("y", "a", 3)}


def test_set_counts_treat_nulls_as_equal(spark):
    a = spark.createDataFrame([("1", None), ("1", None), ("2", "x")], "id string, v string")
    b = spark.createDataFrame([("1", None), ("3", "y")], "id string, v string")
    r = relational.set_comparison_counts(a, b).first()
    assert (r.union_rows, r.intersect_rows, r.except_rows, r.distinct_rows) == (5, 1, 1, 3)


def test_keyed_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    one = df.select("k", keyed_uniform("k", 7).alias("u"), keyed_poisson("k", 7, 5.0).alias("p"))
    many = df.repartition(9).select("k", keyed_uniform("k", 7).alias("u"), keyed_poisson("k", 7, 5.0).alias("p"))
    assert one.exceptAll(many).count() == 0
    assert abs(poisson_cdf(5.0)[0] - math.exp(-5)) < 1e-15


def test_describe_schema(spark):
    df = spark.createDataFrame([], "a int, b array<string>")
    assert [(r.name, r.type, r.nullable) for r in relational.describe_schema(df).collect()] == \
        [("a", "int", True), ("b", "array<string>", True)]
