"""Physical plans: filters reach the scan, small sides are broadcast, no Python on trip rows."""

from conftest import sf_dir
from tripyard.operators import marts
from tripyard.plans import tables


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_are_pushed_to_the_scan(spark):
    text = plan(marts.hourly_zone_demand(tables.trips(spark, sf_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in text
    assert "GreaterThan(fare_amount,0.0)" in text and "LessThan(trip_distance,200.0)" in text
    assert "_metadata" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(marts.daily_summary(tables.trips(spark, sf_dir("sf0.001"))))
    assert "store_and_fwd_flag" not in text and "airport_fee" not in text


def test_no_python_evaluation_on_trip_rows(spark):
    for df in (
        marts.hourly_zone_demand(tables.trips(spark, sf_dir("sf0.001"))),
        marts.zone_hour_stats(tables.trips(spark, sf_dir("sf0.001"))),
        marts.zone_hour_stats_from_text(tables.trip_lines(spark, sf_dir("sf0.001"))),
        tables.sliding_zone_demand(spark, sf_dir("sf0.001")),
    ):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_on_few_dates_scan_only_those(spark):
    text = plan(tables.hourly_trips(spark, sf_dir("sf0.001")))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-03-01" in text
    assert "LessThan(tpep_pickup_datetime,2024-04-01" in text


def test_zone_reports_scan_trips_once(spark):
    for report in (tables.zone_peak_hours, tables.demand_heatmap):
        assert plan(report(spark, sf_dir("sf0.001"))).count("trips.parquet") == 1
