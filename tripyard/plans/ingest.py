"""Ingest and refresh jobs: validate and land source files, rebuild checked marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import marts, quality
from tripyard.sources import landing, listing
from tripyard.sources.store import publish


def validate_files(listing: DataFrame, trips: DataFrame, fail: bool = True) -> DataFrame:
    """The validation report of the listed files.

    With ``fail``, the run fails when no file is listed or any file fails.
    """
    report = quality.validate_trip_files(listing, trips)
    if fail:
        quality.require_all_passed(report)
    return report


def ingest_validated(
    spark: SparkSession,
    listing: DataFrame,
    trips: DataFrame,
    root: str,
    manifest_path: str,
    fail_on_reject: bool = True,
) -> DataFrame:
    """Validates the listed files and lands only those that pass.

    Returns ``file_name, status, reason`` per listed file: ``ignored`` for names
    not ending in ``.parquet``, ``rejected`` (with the first failed check as the
    reason) for files failing validation, otherwise the landing action. Passing
    files are landed first; then, with ``fail_on_reject``, any rejection fails
    the run.
    """
    report = quality.validate_trip_files(listing, trips)
    checked = report.select("file_name", "passed", quality.rejection_reason(report).alias("reason"))
    actions = landing.landing_actions(listing, landing.read_manifest(spark, manifest_path))
    status = landing.record_decisions(
        spark,
        actions.join(checked, "file_name", "left").select(
            "file_name",
            "size_bytes",
            F.when(F.col("action") == "ignored", "ignored")
            .when(~F.col("passed"), "rejected")
            .otherwise(F.col("action"))
            .alias("status"),
            F.when(~F.col("passed"), F.col("reason")).alias("reason"),
        ),
        root,
    )
    landing.land_files(
        spark, status.where(F.col("status").isin("new", "replace")), trips, root, manifest_path
    )
    result = status.select("file_name", "status", "reason")
    if fail_on_reject:
        rejected = result.where(F.col("status") == "rejected").count()
        if rejected:
            raise quality.QualityError(f"{rejected} trip files were rejected")
    return result


@dataclass(frozen=True)
class MartLocations:
    zone_hour_stats: str
    hourly: str
    daily: str


def refresh_marts(trips: DataFrame, out: MartLocations, fail_on_check: bool = True) -> DataFrame:
    """Rebuilds the zone-hour statistics, hourly and daily marts, then checks them.

    The trips are scanned once per mart, each mart is published as a new
    snapshot, and the checks read the published marts back, so they only run
    once all three are written. Returns ``check, table_name, value, passed``.
    """
    spark = trips.sparkSession
    publish(marts.zone_hour_stats(trips), out.zone_hour_stats)
    hourly = publish(marts.hourly_zone_demand(trips), out.hourly)
    daily = publish(marts.daily_summary(trips), out.daily)
    checks = quality.mart_checks(spark.read.parquet(hourly.path), spark.read.parquet(daily.path))
    if fail_on_check:
        quality.require_checks_passed(checks)
    return checks


def ingest_folder(
    spark: SparkSession, folder: str, root: str, manifest_path: str, fail_on_reject: bool = True
) -> DataFrame:
    """Validates and lands the monthly files found in ``folder``.

    The listing (sizes and footer schemas) is built on the executors and
    written under ``<root>/_listings`` for the run, so every step of the run
    sees the same listing even if the folder changes meanwhile; trip rows are
    read per footer schema and cast to the contract.
    """
    listed = publish(listing.list_trip_files(spark, folder), f"{root.rstrip('/')}/_listings")
    listing_df = spark.read.parquet(listed.path)
    trips = listing.read_trip_files(spark, listing_df)
    return ingest_validated(spark, listing_df, trips, root, manifest_path, fail_on_reject)
