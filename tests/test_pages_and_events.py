"""Dashboard pages agree with their standalone queries; published events carry the trips."""

import json
import math

from conftest import sf_dir
from tripyard.plans import tables
from tripyard.schema import EVENT_FIELDS


def _section(page_rows, name):
    return [json.loads(r["data"]) for r in sorted((r for r in page_rows if r["section"] == name), key=lambda r: r["row_no"])]


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_zone_page_matches_its_queries(spark):
    d = sf_dir("sf0.001")
    page = tables.zone_analytics_report(spark, d).collect()
    assert _section(page, "profile") == _as_dicts(tables.zone_hour_profile(spark, d))
    assert sorted(map(json.dumps, _section(page, "heatmap"))) == sorted(map(json.dumps, _as_dicts(tables.demand_heatmap(spark, d))))
    assert {r["zone_id"] for r in _section(page, "peak_hours")} == {r["zone_id"] for r in _as_dicts(tables.zone_peak_hours(spark, d))}


def test_fare_page_matches_its_queries(spark):
    d = sf_dir("sf0.001")
    page = tables.fare_insights_report(spark, d).collect()
    assert _section(page, "fare_distribution") == _as_dicts(tables.fare_distribution(spark, d))
    assert _section(page, "fare_bins") == _as_dicts(tables.fare_bins_capped(spark, d))
    assert _section(page, "peak_fare_bin") == _as_dicts(tables.peak_fare_bin(spark, d))
    assert _section(page, "tip_by_hour") == _as_dicts(tables.tip_by_hour(spark, d))
    assert _section(page, "peak_tip_hour") == _as_dicts(tables.peak_tip_hour(spark, d))


def test_published_events_carry_every_trip(spark):
    d = sf_dir("odd")
    events = tables.publish_trip_events(spark, d).toPandas()
    trips = tables.trips(spark, d).toPandas()
    assert len(events) == len(trips)

    def val(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    def as_int(v):
        return None if val(v) is None else int(v)

    def zero(v):
        return 0.0 if val(v) is None else float(v)

    def ts(v):
        return None if val(v) is None else v.strftime("%Y-%m-%d %H:%M:%S")

    def expected(r):
        zone = as_int(r["PULocationID"]) or 0
        return (str(zone), json.dumps({
            "VendorID": as_int(r["VendorID"]),
            "tpep_pickup_datetime": ts(r["tpep_pickup_datetime"]),
            "tpep_dropoff_datetime": ts(r["tpep_dropoff_datetime"]),
            "passenger_count": as_int(r["passenger_count"]),
            "trip_distance": zero(r["trip_distance"]),
            "PULocationID": zone,
            "DOLocationID": as_int(r["DOLocationID"]) or 0,
            "payment_type": as_int(r["payment_type"]),
            "fare_amount": zero(r["fare_amount"]),
            "tip_amount": zero(r["tip_amount"]),
            "total_amount": zero(r["total_amount"]),
        }, sort_keys=True))

    trips = trips.astype(object).where(trips.notna(), None)
    want = sorted(expected(r) for _, r in trips.iterrows())
    got = sorted((k, json.dumps({f: json.loads(v)[f] for f in EVENT_FIELDS}, sort_keys=True)) for k, v in zip(events["key"], events["value"]))
    assert set(json.loads(events["value"][0])) == set(EVENT_FIELDS)
    assert got == want
