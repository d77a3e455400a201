"""Writers checked by reading back what they wrote."""

import os
import tempfile

from conftest import sf_dir
from helpers import rows, trip, trips_df
from tripyard.plans import tables
from tripyard.sources import export, store, zones


def _multiset(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_csv_export_round_trip_keeps_every_row(spark):
    t = tables.trips(spark, sf_dir("odd"))
    snap = export.export_csv(t, tempfile.mkdtemp(prefix="csv-"), files=4)
    files = [f for f in os.listdir(snap.path) if f.endswith(".csv")]
    assert 1 <= len(files) <= 4
    back = export.read_exported(spark, snap.path)
    assert back.columns == t.columns
    assert _multiset(back) == _multiset(t)


def test_csv_header_and_nulls(spark):
    t = trips_df(spark, [trip("2024-01-01 08:00:00.123456", None, store_and_fwd_flag=None, tip_amount=None)])
    snap = export.export_csv(t, tempfile.mkdtemp(prefix="csv-"), files=4)
    part = [f for f in os.listdir(snap.path) if f.endswith(".csv")][0]
    with open(os.path.join(snap.path, part)) as f:
        assert f.readline().strip().split(",") == t.columns
    r = rows(export.read_exported(spark, snap.path))[0]
    assert r["tpep_dropoff_datetime"] is None and r["store_and_fwd_flag"] is None and r["tip_amount"] is None
    assert r["tpep_pickup_datetime"].microsecond == 123456


def test_snapshots_replace_without_deleting(spark):
    target = tempfile.mkdtemp(prefix="snap-")
    a = store.publish(spark.range(3), target)
    b = store.publish(spark.range(5), target)
    assert (a.rows, b.rows) == (3, 5)
    assert store.read_latest(spark, target).count() == 5
    assert spark.read.parquet(a.path).count() == 3


def test_zone_load_keeps_values_as_they_are(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="zones-"), "zones.csv")
    with open(path, "w") as f:
        # Made-up zone rows for the test; the header names differ on purpose.
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"EWR","Newark Airport","EWR"\n')
        f.write('264,"Unknown","N/A","N/A"\n')
        f.write('7,"Queens","Astoria, North ",\n')
    out = sorted(rows(zones.read_zone_source(spark, path)), key=lambda r: r["location_id"])
    assert out[1] == {"location_id": 7, "borough": "Queens", "zone_name": "Astoria, North ", "service_zone": None}
    assert out[2]["zone_name"] == "N/A"


def test_read_mart_takes_the_newest_snapshot(spark):
    from tripyard.sources.jdbc import read_mart
    target = tempfile.mkdtemp(prefix="mart-")
    store.publish(spark.range(2), target)
    store.publish(spark.range(7), target)
    assert read_mart(spark, target).count() == 7


def test_parquet_files_export_to_csv(spark):
    src = tempfile.mkdtemp(prefix="pq-")
    spark.createDataFrame([(1, "a b "), (2, None)], "id int, s string").write.mode("append").parquet(src)
    snap = export.export_parquet_as_csv(spark, src, tempfile.mkdtemp(prefix="csv-"), files=1)
    back = sorted(rows(export.read_exported(spark, snap.path, schema="id int, s string")), key=lambda r: r["id"])
    assert back == [{"id": 1, "s": "a b "}, {"id": 2, "s": None}]
