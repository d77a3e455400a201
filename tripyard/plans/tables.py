"""Jobs and reports over a folder of tables, one ``<name>.parquet`` per table.

Each function takes a session and the folder and returns a DataFrame. Jobs that
publish a dataset write a new snapshot under the session's output root (see
``tripyard.session.output_root``) and return that snapshot read back. Reports
build the mart they need from the trips in the same lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import cleaning, flow, forecast, insights, marts, model, profile, quality, quantiles, reports
from tripyard.operators.features import fare_features
from tripyard.operators.joins import materialize
from tripyard.plans import curation, daily, ingest, jobs, pages
from tripyard.schema import PICKUP
from tripyard.session import output_root, prepare_session
from tripyard.sources import export, landing
from tripyard.sources import zones as zone_source
from tripyard.sources.text import read_text_lines
from tripyard.sources.store import new_run_id, publish, read_snapshot
from tripyard.sources.trips import scan_trips
from tripyard.streaming import events, lateness, live, replay, sessions, trip_table
from tripyard.streaming import publish as publish_events

# The report range used by the dashboard queries: the whole of 2024.
YEAR_FROM = "2024-01-01"
YEAR_TO = "2024-12-31"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def dataset_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/tripyard/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(table_path(tables_dir, name))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_trips(prepare_session(spark), table_path(tables_dir, "trips"), has_source_file=True)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_lines").select("file_name", "line_no", "line")


def hourly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.hourly_zone_demand(trips(spark, tables_dir))


def daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_summary(trips(spark, tables_dir))


# Batch jobs -----------------------------------------------------------------


def hourly_zone_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly zone demand mart, published and read back."""
    prepare_session(spark)
    snap = jobs.hourly_zone_demand_job(
        spark, table_path(tables_dir, "trips"), dataset_path(spark, "hourly_zone_demand")
    )
    return read_snapshot(spark, snap)


def daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and payment-mix mart, published and read back."""
    prepare_session(spark)
    snap = jobs.daily_summary_job(
        spark, table_path(tables_dir, "trips"), dataset_path(spark, "daily_summary")
    )
    return read_snapshot(spark, snap)


def fare_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare-model features as Snappy Parquet, published and read back."""
    prepare_session(spark)
    snap = jobs.fare_features_job(
        spark, table_path(tables_dir, "trips"), dataset_path(spark, "fare_features")
    )
    return read_snapshot(spark, snap)


def fare_features_at_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare-model features as known at each pickup, published and read back."""
    prepare_session(spark)
    snap = jobs.fare_features_at_pickup_job(spark, table_path(tables_dir, "trips"), dataset_path(spark, "fare_features_at_pickup"))
    return read_snapshot(spark, snap)


def zone_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per zone and hour, and the cabs gathered since midnight."""
    return flow.zone_flow_balance(trips(spark, tables_dir), zones(spark, tables_dir))


def profile_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column statistics per monthly file, published so that validation need not read the trips, and read back."""
    found = profile.profile_columns(trips(spark, tables_dir))
    return read_snapshot(spark, publish(found, dataset_path(spark, "trip_file_profile")))


def route_avg_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare and trip count per directed route over clean trips."""
    return marts.zone_pair_avg_fare(trips(spark, tables_dir))


def zone_hour_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hour statistics from the exported CSV lines, published and read back."""
    snap = jobs.zone_hour_stats_job(trip_lines(spark, tables_dir), dataset_path(spark, "zone_hour_stats"))
    return read_snapshot(spark, snap)


def payment_fare_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-code statistics from the exported CSV lines, published and read back."""
    snap = jobs.payment_fare_stats_job(
        trip_lines(spark, tables_dir), dataset_path(spark, "payment_fare_stats")
    )
    return read_snapshot(spark, snap)


def zone_hour_stats_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hour statistics from typed trip rows."""
    return marts.zone_hour_stats(trips(spark, tables_dir))


def payment_fare_stats_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-code statistics from typed trip rows."""
    return marts.payment_fare_stats(trips(spark, tables_dir))


# Reports over the marts -------------------------------------------------------


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.date_bounds(hourly_mart(spark, tables_dir))


def trailing_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trailing_range(hourly_mart(spark, tables_dir), days=7)


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_summary(hourly_mart(spark, tables_dir), YEAR_FROM, YEAR_TO)


def zone_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_hour_profile(
        hourly_mart(spark, tables_dir), zones(spark, tables_dir), YEAR_FROM, YEAR_TO
    )


def payment_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_breakdown(daily_mart(spark, tables_dir), YEAR_FROM, YEAR_TO)


def tip_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_by_hour(hourly_mart(spark, tables_dir), YEAR_FROM, YEAR_TO)


def fare_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_distribution(hourly_mart(spark, tables_dir), YEAR_FROM, YEAR_TO, 5)


def fare_bins_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.fare_bins_capped(fare_distribution(spark, tables_dir), 10, 100)


def zone_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.zone_peak_hours(zone_hour_profile(spark, tables_dir), 5)


def demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.demand_heatmap(zone_hour_profile(spark, tables_dir), 20)


def payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.payment_share(payment_breakdown(spark, tables_dir))


def tip_vs_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.tip_vs_average(tip_by_hour(spark, tables_dir))


def hourly_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    march = cleaning.clean_trips(trips(spark, tables_dir), start="2024-03-01", end="2024-04-01")
    return reports.hourly_trips(
        marts.hourly_zone_demand(march, cleaned=True), "2024-03-01", "2024-03-31", zone_id=161, hour_from=7, hour_to=9
    )


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue(daily_mart(spark, tables_dir), YEAR_FROM, YEAR_TO)


def top_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_zones(
        hourly_mart(spark, tables_dir), zones(spark, tables_dir), YEAR_FROM, YEAR_TO, 10
    )


def peak_fare_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.peak_fare_bin(fare_bins_capped(spark, tables_dir))


def peak_tip_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.peak_tip_hour(tip_by_hour(spark, tables_dir))


def payment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.payment_labels(trips(spark, tables_dir))


def overview_kpis(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Headline of the trailing ``days`` of data: range, KPIs and cash and card shares.

    The range comes from the first and last clean pickup (the dates of the
    hourly mart's first and last hours) with one aggregation that needs no
    shuffle of rows. The range and the two shares are fetched as scalars, so
    the KPI query filters with literals and no join puts the pieces together.
    """
    clean = cleaning.clean_trips(trips(spark, tables_dir))
    bounds = clean.agg(
        F.to_date(F.min(PICKUP)).alias("min_date"), F.to_date(F.max(PICKUP)).alias("max_date")
    ).first()
    if bounds["max_date"] is None:
        date_from = date_to = None
        kpis = reports.trip_summary(hourly_mart(spark, tables_dir).limit(0), "1970-01-01", "1970-01-01")
        shares = {"cash": 0.0, "credit_card": 0.0}
    else:
        date_to = bounds["max_date"]
        date_from = max(bounds["min_date"], date_to - dt.timedelta(days=days - 1))
        clean = cleaning.clean_trips(trips(spark, tables_dir), start=date_from, end=date_to + dt.timedelta(days=1))
        hourly = marts.hourly_zone_demand(clean, cleaned=True)
        daily = marts.daily_summary(clean, cleaned=True)
        kpis = reports.trip_summary(hourly, date_from, date_to)
        share_rows = insights.payment_share(reports.payment_breakdown(daily, date_from, date_to))
        shares = {r["payment_type"]: r["pct"] for r in share_rows.collect()}
    return kpis.select(
        F.lit(date_from).cast("date").alias("date_from"),
        F.lit(date_to).cast("date").alias("date_to"),
        "*",
        F.lit(shares["cash"]).cast("double").alias("cash_pct"),
        F.lit(shares["credit_card"]).cast("double").alias("credit_pct"),
    )


def zone_analytics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone page for 2024: hour profile, peak hours and heatmap."""
    return pages.as_page(
        pages.zone_analytics_page(
            hourly_mart(spark, tables_dir), zones(spark, tables_dir), YEAR_FROM, YEAR_TO
        )
    )


def fare_insights_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fare page for 2024: histogram, bins, peak bin, tips by hour and peak tip hour."""
    return pages.as_page(pages.fare_insights_page(hourly_mart(spark, tables_dir), YEAR_FROM, YEAR_TO))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV text files as lines, for the text jobs run on exported files."""
    return read_text_lines(prepare_session(spark), path)



# Text statistics and data quality ---------------------------------------------


def count_bad_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_bad_text_rows(trip_lines(spark, tables_dir))


def event_key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_event_keys(read_table(spark, tables_dir, "trip_events"))


def validate_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report of the listed monthly files (the job form raises on failures)."""
    return quality.validate_trip_files(
        read_table(spark, tables_dir, "trip_files"), trips(spark, tables_dir)
    )


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_constraints(
        zones(spark, tables_dir), hourly_mart(spark, tables_dir), daily_mart(spark, tables_dir)
    )


def load_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the zone dimension from the zone source and returns it read back."""
    snap = zone_source.load_zones(
        prepare_session(spark), table_path(tables_dir, "zones"), dataset_path(spark, "zones")
    )
    return read_snapshot(spark, snap)


def zone_fare_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.zone_fare_quantiles(trips(spark, tables_dir))


def zone_fare_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile fare per zone, with the range approximate ones must keep."""
    return quantiles.zone_fare_quantiles_exact(trips(spark, tables_dir))


def export_trips_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports all trip rows as headed CSV (at most four files) and reads them back."""
    snap = export.export_csv(trips(spark, tables_dir), dataset_path(spark, "trips_csv"), files=4)
    return export.read_exported(spark, snap.path)


# Trip events and the live stream ----------------------------------------------


def trip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_events")


def publish_trip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every trip as a keyed JSON event, publishes them and reads them back.

    Without a message broker the topic is a snapshot folder of ``key, value``
    messages; with one, ``tripyard.streaming.publish.publish_to_kafka`` writes to it.
    """
    snap = publish_events.publish_events(trips(spark, tables_dir), dataset_path(spark, "trip_topic"))
    return read_snapshot(spark, snap).select("key", "value")


def decode_trip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.decode_events(trip_events(spark, tables_dir))


def sliding_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.sliding_zone_demand(decode_trip_events(spark, tables_dir))


def zone_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone, the stretches of trip events without a pause of more than 15 minutes."""
    return sessions.zone_activity_sessions(decode_trip_events(spark, tables_dir))


def streaming_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, how many trip events some watermark delays would miss."""
    raw = trip_events(spark, tables_dir)
    return lateness.lateness_by_partition(events.decode_events(raw, keep=("partition", "offset", "timestamp")))


def event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored messages as a stream. The pattern matches the table alone, be it one file or a folder of files."""
    return live.read_event_stream(spark, table_path(tables_dir, "trip_events")[:-1] + "[t]", fmt="parquet")


def land_trip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table after a stream landed all messages, each event once."""
    base = dataset_path(prepare_session(spark), f"landed_events/run={new_run_id()}")
    stream = event_stream(spark, tables_dir)
    trip_table.land_trip_events(stream, f"{base}/table", f"{base}/checkpoint", spark.sparkContext.defaultParallelism).awaitTermination()
    return trip_table.read_trip_table(spark, f"{base}/table")


def _run_live(spark: SparkSession, tables_dir: str, mode: str, feed: bool = False) -> str:
    """Runs the live stream over the raw messages until they are consumed.

    Each call uses a fresh checkpoint and table, so the whole topic arrives as
    one micro-batch. With ``feed`` the live feed is written after each batch.
    Returns the folder that holds the live ``table`` and the ``feed``.
    """
    prepare_session(spark)
    run = new_run_id()
    base = dataset_path(spark, f"live_{mode}/run={run}")
    q = live.run_live_demand(
        event_stream(spark, tables_dir),
        f"{base}/table",
        f"{base}/checkpoint",
        mode=mode,
        available_now=True,
        state_partitions=spark.sparkContext.defaultParallelism,
        feed_target=f"{base}/feed" if feed else None,
        zones=zones(spark, tables_dir) if feed else None,
    )
    q.awaitTermination()
    return base


def live_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live table (upsert mode) after the stream consumed all messages."""
    return live.read_live_table(spark, _run_live(spark, tables_dir, "upsert") + "/table", "upsert")


def live_zone_demand_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live table in replace mode: only the last micro-batch's changed windows."""
    return live.read_live_table(spark, _run_live(spark, tables_dir, "replace") + "/table", "replace")


def live_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.live_demand(live_zone_demand(spark, tables_dir), zones(spark, tables_dir))


def live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest feed that the stream wrote while it consumed all messages."""
    return live.read_feed(spark, _run_live(spark, tables_dir, "upsert", feed=True) + "/feed")


def _replay(spark: SparkSession, tables_dir: str, feed: bool = False) -> str:
    """Replays the topic one partition per micro-batch; returns the folder with the live ``table`` and the ``feed``."""
    base = dataset_path(prepare_session(spark), f"live_partitions/run={new_run_id()}")
    options = {"feed_target": f"{base}/feed", "zones": zones(spark, tables_dir)} if feed else {}
    replay.replay_live_demand(trip_events(spark, tables_dir), F.col("partition"), base, **options)
    return base


def live_zone_demand_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live table after the topic arrived one partition at a time, late events left out."""
    return live.read_live_table(spark, _replay(spark, tables_dir) + "/table")


def live_feed_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor feed as it stood after each partition of the topic."""
    return live.read_feeds(spark, _replay(spark, tables_dir, feed=True) + "/feed")


def reconcile_live_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone and window that a stream delivered day by day counts, and those it misses."""
    base = dataset_path(prepare_session(spark), f"live_reconciled/run={new_run_id()}")
    return replay.reconcile_live_demand(trip_events(spark, tables_dir), base)


# Landing, ingest and refresh ---------------------------------------------------


def land_monthly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands all trip rows partitioned by file-name type, year and month; reads them back."""
    snap = landing.land_monthly(trips(spark, tables_dir), dataset_path(spark, "landed_monthly"))
    return landing.read_landed_run(spark, snap.path)


def _landing_area(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """A fresh landing area whose manifest starts as the given landing log."""
    base = dataset_path(spark, f"landing/run={new_run_id()}")
    manifest = f"{base}/_manifest"
    read_table(spark, tables_dir, "landing_log").select(
        "file_name", "size_bytes", "landed_at", "target_path"
    ).write.mode("append").parquet(manifest)
    return f"{base}/raw", manifest


def land_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One idempotent landing run against the landing log; the action per listed file."""
    root, manifest = _landing_area(spark, tables_dir)
    return landing.land_incremental(
        spark, read_table(spark, tables_dir, "trip_files"), trips(spark, tables_dir), root, manifest
    )


def ingest_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate-then-land status per listed file (rejections are reported, not raised)."""
    root, manifest = _landing_area(spark, tables_dir)
    return ingest.ingest_validated(
        spark,
        read_table(spark, tables_dir, "trip_files"),
        trips(spark, tables_dir),
        root,
        manifest,
        fail_on_reject=False,
    )


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds and checks the three marts; returns the check rows."""
    out = ingest.MartLocations(
        dataset_path(spark, "zone_hour_stats_typed"),
        dataset_path(spark, "hourly_zone_demand"),
        dataset_path(spark, "daily_summary"),
    )
    return ingest.refresh_marts(trips(spark, tables_dir), out)


def update_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the daily mart of the files landed earlier, then adds the new and changed ones; the dates they change."""
    target = dataset_path(prepare_session(spark), f"daily_by_file/run={new_run_id()}")
    actions = materialize(landing.landing_actions(read_table(spark, tables_dir, "trip_files"), read_table(spark, tables_dir, "landing_log")))
    rows = trips(spark, tables_dir)
    daily.update_daily_mart(rows, actions.where(F.col("action") == "skip"), target)
    return daily.update_daily_mart(rows, actions.where(F.col("action").isin("new", "replace")), target)


def monthly_revenue_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's trips and revenue by pickup zone, by borough and in total."""
    return marts.monthly_revenue_statement(trips(spark, tables_dir), zones(spark, tables_dir))


def curate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits all trips into curated and quarantined ones; how many of each file went where."""
    target = dataset_path(prepare_session(spark), "curated_trips")
    curation.curate_trips(trips(spark, tables_dir), target)
    return curation.tally_outcomes(spark, target)


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips per zone in the first week of December 2024, forecast from the trips before it."""
    return forecast.forecast_zone_demand(materialize(hourly_mart(spark, tables_dir)), "2024-12-01")


# Fare model ----------------------------------------------------------------------


def fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on feature rows before December 2024 and predicts the December rows."""
    features = materialize(fare_features(trips(spark, tables_dir)))
    train, test = model.split_by_time(features, "2024-12-01", "2025-01-01")
    fitted = model.train_fare_model(train)
    return model.predict_fares(fitted, test)
