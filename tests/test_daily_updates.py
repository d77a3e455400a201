"""Marts kept up to date, curated trips and demand forecasts. All trips are made up for the tests."""

import datetime as dt

from conftest import sf_dir
from helpers import rows, trip, trips_df

from tripyard.operators import marts
from tripyard.operators.forecast import forecast_zone_demand
from tripyard.plans import curation, daily, tables
from tripyard.schema import TRIP_COLUMNS
from tripyard.sources.store import latest_run

FILES = "file_name string, size_bytes long"


def day_trips(day: int, file: str, fares: list[float], **columns) -> list[dict]:
    at = f"2024-03-{day:02d}"
    return [trip(f"{at} 08:00:00", f"{at} 08:10:00", fare_amount=fare, source_file=file, **columns) for fare in fares]


def by_date(frame) -> dict:
    return {r.pop("trip_date").day: r for r in rows(frame)}


def test_updated_mart_equals_a_rebuild_and_repeats_change_nothing(spark, tmp_path):
    target = str(tmp_path / "mart")
    first = day_trips(1, "a", [10.0, 12.5]) + day_trips(2, "a", [3.33, 3.34, 900.0], payment_type=2) + day_trips(1, "other", [99.0])
    later = day_trips(2, "b", [7.0], passenger_count=None) + day_trips(3, "b", [5.0], total_amount=None) + day_trips(3, "a ", [1.0])
    daily.update_daily_mart(trips_df(spark, first), spark.createDataFrame([("a", 1), ("empty", 1)], FILES), target)
    assert by_date(daily.read_daily_mart(spark, target)) == by_date(marts.daily_summary(trips_df(spark, first[:-1])))

    arriving = spark.createDataFrame([("a", 1), ("b", 1), ("empty", 1)], FILES)
    changed = by_date(daily.update_daily_mart(trips_df(spark, later), arriving, target))
    full = by_date(marts.daily_summary(trips_df(spark, first[:-1] + later[:-1])))
    assert {day: row.pop("trips_added") for day, row in changed.items()} == {2: 1, 3: 1}
    assert changed == {day: full[day] for day in (2, 3)}
    assert by_date(daily.read_daily_mart(spark, target)) == full

    before = latest_run(spark, target)
    assert daily.update_daily_mart(trips_df(spark, later), arriving, target).collect() == []
    assert latest_run(spark, target) == before


def test_a_changed_file_replaces_its_own_trips(spark, tmp_path):
    target = str(tmp_path / "mart")
    old, kept, new = day_trips(1, "a", [10.0] * 3), day_trips(1, "b", [20.0]), day_trips(1, "a", [40.0])
    daily.update_daily_mart(trips_df(spark, old + kept), spark.createDataFrame([("a", 1), ("b", 1)], FILES), target)
    (row,) = rows(daily.update_daily_mart(trips_df(spark, new), spark.createDataFrame([("a", 2)], FILES), target))
    assert (row["trips_added"], row["total_trips"], row["avg_fare"]) == (1, 2, 30.0)


def test_updated_dates_of_the_tables_equal_a_rebuild(spark):
    folder = sf_dir("sf0.001")
    actions = {r["file_name"] for r in tables.land_incremental(spark, folder).where("action IN ('skip', 'new', 'replace')").collect()}
    full = {r["trip_date"]: r for r in rows(marts.daily_summary(tables.trips(spark, folder).where(tables.F.col("source_file").isin(*actions))))}
    found = rows(tables.update_daily_mart(spark, folder))
    assert found and all(r.pop("trips_added") > 0 for r in found)
    assert found == [full[r["trip_date"]] for r in found]


def test_curated_and_quarantined_trips_are_all_trips(spark, tmp_path):
    target, nan = str(tmp_path / "curated"), float("nan")
    good = day_trips(1, "a", [10.0, 10.0])
    bad = {
        "pickup_time": trip(None, None, fare_amount=-1.0),
        "fare": trip("2024-03-01 08:00:00", None, fare_amount=nan, trip_distance=None),
        "distance": trip("2024-03-01 08:00:00", None, trip_distance=nan),
        "pickup_zone": trip("2024-03-01 08:00:00", None, PULocationID=None, DOLocationID=None),
        "dropoff_zone": trip("2024-03-01 08:00:00", None, DOLocationID=None),
    }
    every = trips_df(spark, good + list(bad.values()))
    curation.curate_trips(trips_df(spark, []), target)
    assert curation.tally_outcomes(spark, target).collect() == []
    curation.curate_trips(every, target)
    columns = [*TRIP_COLUMNS, "source_file"]
    assert sorted(map(str, curation.read_curated(spark, target).select(columns).collect())) == sorted(map(str, trips_df(spark, good).select(columns).collect()))
    assert {r["reason"]: r["fare_amount"] for r in rows(curation.read_quarantine(spark, target))}.keys() == bad.keys()
    assert {r["outcome"]: r["trip_count"] for r in rows(curation.tally_outcomes(spark, target)) if r["source_file"] == "a"} == {"curated": 2}


def test_forecast_beats_last_week_and_ignores_later_trips(spark):
    start = dt.datetime(2024, 12, 1)
    found = {(r["zone_id"], r["hour_start"]): r for r in rows(tables.forecast_zone_demand(spark, sf_dir("sf0.01")))}
    demand = {(r["zone_id"], r["hour_start"]): r["trip_count"] for r in rows(tables.hourly_mart(spark, sf_dir("sf0.01")))}
    zones = {zone for zone, hour in demand if hour < start}
    assert found.keys() == {(zone, start + dt.timedelta(hours=h)) for zone in zones for h in range(168)}
    assert all(r["trip_count"] == demand.get(key, 0) and r["predicted_trips"] >= 0 for key, r in found.items())
    week = dt.timedelta(days=7)
    error = sum((r["predicted_trips"] - r["trip_count"]) ** 2 for r in found.values())
    assert error**0.5 <= 0.85 * sum((demand.get((zone, hour - week), 0) - r["trip_count"]) ** 2 for (zone, hour), r in found.items()) ** 0.5

    hourly = spark.createDataFrame([(1, start - week, 4), (1, start, 100), (2, start, 9)], "zone_id int, hour_start timestamp, trip_count long")
    small = {r["hour_start"]: r for r in rows(forecast_zone_demand(hourly, "2024-12-01", hours=2, weeks=4, prior_weeks=0))}
    assert [(r["zone_id"], r["trip_count"], r["predicted_trips"]) for _, r in sorted(small.items())] == [(1, 100, 1.0), (1, 0, 0.0)]
