"""Exact arithmetic helpers."""

from pyspark.sql import functions as F

from tripyard.functions.numeric import cents, mean_of_cents, mean_of_units, ratio_units


def test_ratio_units_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, 3), (-1, 3), (2, 3), (1, 8), (5, 0), (5, -2), (5_000_000_000, 7), (None, 3)],
        "t long, f long",
    )
    got = [r[0] for r in df.select(ratio_units("t", "f")).collect()]
    assert got == [3333333333, -3333333333, 6666666667, 1250000000, None, None, 7142857142857142857, None]


def test_cents_and_means(spark):
    df = spark.createDataFrame([(0.29,), (1.1,), (float("nan"),), (None,), (2.0,)], "x double")
    assert [r[0] for r in df.select(cents("x")).collect()] == [29, 110, None, None, 200]
    two = spark.createDataFrame([(1.0,), (1.01,)], "x double")
    assert two.agg(mean_of_cents(cents("x"), 2)).first()[0] == 1.01
    neg = spark.createDataFrame([(-1.0,), (-1.01,)], "x double")
    assert neg.agg(mean_of_cents(cents("x"), 2)).first()[0] == -1.01
    u = spark.createDataFrame([(125,), (None,)], "u long")
    assert u.agg(mean_of_units(F.col("u"), 1, 100)).first()[0] == 1.3
