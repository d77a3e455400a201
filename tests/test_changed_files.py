"""Jobs repeated in one session see files that changed in between."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from tripyard.plans import tables


@pytest.fixture
def growing(tmp_path):
    """A table folder whose trips are January only, and a function that adds February."""
    for name in ("zones", "trip_events"):
        shutil.copyfile(f"{sf_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    trips = pq.read_table(f"{sf_dir('sf0.001')}/trips.parquet")
    (tmp_path / "trips.parquet").mkdir()

    def add(month: str) -> int:
        own = trips.filter(pc.match_substring(trips["source_file"], f"yellow_tripdata_{month}"))
        pq.write_table(own, tmp_path / "trips.parquet" / f"{month}.parquet")
        return own.num_rows

    return str(tmp_path), add


def test_new_trip_files_are_landed_and_get_route_means(spark, growing):
    folder, add = growing
    january = add("2024-01")
    assert tables.land_monthly_files(spark, folder).count() == january
    tables.fare_features_job(spark, folder).count()
    february = add("2024-02")
    assert tables.land_monthly_files(spark, folder).count() == january + february
    assert tables.fare_features_job(spark, folder).where("zone_pair_avg_fare is null").count() == 0


def test_replaced_zone_names_are_used(spark, growing):
    folder, add = growing
    add("2024-01")
    tables.top_zones(spark, folder).collect()
    path = f"{folder}/zones.parquet"
    zones = pq.read_table(path)
    at = zones.column_names.index("zone_name")
    renamed = zones.set_column(at, "zone_name", pc.binary_join_element_wise("New", zones["zone_name"], " "))
    pq.write_table(renamed, path)
    assert all(r["zone_name"] is None or r["zone_name"].startswith("New ") for r in tables.top_zones(spark, folder).collect())


def test_live_queries_read_the_topic_as_a_folder(spark, growing):
    folder, _ = growing
    key = lambda df: sorted(map(str, df.collect()))
    whole, feed = key(tables.live_zone_demand(spark, folder)), tables.live_feed(spark, folder).collect()
    path = f"{folder}/trip_events.parquet"
    events = pq.read_table(path)
    shutil.move(path, f"{folder}/moved")
    parts = Path(path)
    parts.mkdir()
    half = events.num_rows // 2
    pq.write_table(events.slice(0, half), parts / "a.parquet")
    pq.write_table(events.slice(half), parts / "b.parquet")
    assert whole and key(tables.live_zone_demand(spark, folder)) == whole
    assert tables.live_feed(spark, folder).collect() == feed and feed[0]["entries"] > 0
