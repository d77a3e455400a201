"""JDBC writer options (no database is available to write to)."""

from tripyard.sources.jdbc import jdbc_options


def test_batch_marts_recreate_and_the_stream_truncates():
    assert jdbc_options("jdbc:x://h/db", "hourly_zone_demand")["truncate"] == "false"
    live = jdbc_options("jdbc:x://h/db", "realtime_zone_demand", truncate=True)
    assert live["truncate"] == "true" and live["dbtable"] == "realtime_zone_demand"
