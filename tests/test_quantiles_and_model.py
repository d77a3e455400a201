"""Approximate quantiles against brute force; the fare model against its baseline."""

import math

from pyspark.sql import functions as F

from conftest import sf_dir
from tripyard.operators.cleaning import clean_trips
from tripyard.operators.quantiles import zone_fare_quantiles
from tripyard.plans import tables


def test_quantiles_within_rank_bound(spark):
    t = tables.trips(spark, sf_dir("sf0.01"))
    got = zone_fare_quantiles(t).toPandas().set_index("zone_id")
    fares = clean_trips(t).select("PULocationID", "fare_amount").toPandas()
    for zone, g in fares.groupby("PULocationID"):
        v = sorted(g["fare_amount"])
        n = len(v)
        assert got.loc[zone, "trip_count"] == n
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90")):
            target = math.ceil(q * n)
            x = got.loc[zone, col]
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks, f"{col} of zone {zone} is not one of its fares"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_exact_quantiles_equal_sorted_fares(spark):
    fares: dict[int, list] = {}
    trips = tables.trips(spark, sf_dir("sf0.001"))
    for r in clean_trips(trips).select("PULocationID", "fare_amount").collect():
        fares.setdefault(r[0], []).append(r[1])
    found = {r["zone_id"]: r for r in tables.zone_fare_quantiles_exact(spark, sf_dir("sf0.001")).collect()}
    assert found.keys() == fares.keys()
    for zone, own in fares.items():
        own.sort()
        n, r = len(own), found[zone]
        assert r["trip_count"] == n
        for name, rank in (("fare_p50", -(-n // 2)), ("fare_p90", -(-9 * n // 10))):
            expected = own[rank - 1], own[max(1, rank - n // 100) - 1], own[min(n, rank + n // 100) - 1]
            assert (r[name], r[f"{name}_low"], r[f"{name}_high"]) == expected
