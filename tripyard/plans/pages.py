"""Dashboard pages: several report queries computed in one run.

The mart slice a page reads is materialised once (checkpointed in the shared
checkpoint folder when one is set) and every section is derived from it. A page comes back as one DataFrame of ``section, row_no, data`` where
``data`` is the section row as JSON, in the section's display order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators import insights, reports
from tripyard.operators.joins import materialize


def _section(name: str, df: DataFrame, order: list[str]) -> DataFrame:
    """One section in page form; the row number follows the display order.

    Sections are bounded report outputs (at most zones x 24 rows), so numbering
    them with one ordered window is cheap.
    """
    keys = [F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in order]
    rn = F.row_number().over(Window.orderBy(*keys))
    return df.select(
        F.lit(name).alias("section"),
        rn.alias("row_no"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("data"),
    )


def zone_analytics_page(
    hourly: DataFrame, zones: DataFrame, date_from, date_to, peak_n: int = 5, heat_n: int = 20
) -> dict[str, DataFrame]:
    """Hour profile, peak hours of the top zones and the demand heatmap for a range."""
    profile = materialize(reports.zone_hour_profile(hourly, zones, date_from, date_to))
    return {
        "profile": profile,
        "peak_hours": insights.zone_peak_hours(profile, peak_n),
        "heatmap": insights.demand_heatmap(profile, heat_n),
    }


def fare_insights_page(hourly: DataFrame, date_from, date_to, bucket_size: int = 5) -> dict[str, DataFrame]:
    """Fare histogram, capped bins, peak bin, tips by hour, above-average flags, peak tip hour."""
    rows = materialize(
        hourly.where(reports.within_dates("hour_start", date_from, date_to)).select(
            "hour_start", "trip_count", "avg_fare", "avg_tip_percentage"
        ),
    )
    dist = reports.fare_distribution(rows, date_from, date_to, bucket_size)
    bins = insights.fare_bins_capped(dist)
    tips = reports.tip_by_hour(rows, date_from, date_to)
    return {
        "fare_distribution": dist,
        "fare_bins": bins,
        "peak_fare_bin": insights.peak_fare_bin(bins),
        "tip_by_hour": tips,
        "tip_vs_average": insights.tip_vs_average(tips),
        "peak_tip_hour": insights.peak_tip_hour(tips),
    }


# Display order of each section's rows; a leading "-" sorts descending.
SECTION_ORDER = {
    "profile": ["zone_id", "hour"],
    "peak_hours": ["-peak_value", "zone_id"],
    "heatmap": ["zone_id", "hour"],
    "fare_distribution": ["fare_bucket"],
    "fare_bins": ["bin"],
    "peak_fare_bin": ["bin"],
    "tip_by_hour": ["hour"],
    "tip_vs_average": ["hour"],
    "peak_tip_hour": ["hour"],
}


def as_page(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections of a page as one ``section, row_no, data`` DataFrame."""
    parts = [_section(name, df, SECTION_ORDER[name]) for name, df in sections.items()]
    page = parts[0]
    for p in parts[1:]:
        page = page.unionByName(p)
    return page
