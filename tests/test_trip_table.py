"""The trip table fed by the event topic, sessions, and the other reports on time order. All rows are made up for the tests."""

import json
import math

from helpers import trip, ts
from tripyard.operators.profile import profile_columns
from tripyard.schema import RAW_EVENT_SCHEMA
from tripyard.streaming import live, sessions, trip_table
from tripyard.streaming.events import decode_events


def message(offset: int, at: str | None, fare: float | None = 5, zone: int | None = 1, raw: bytes | None = None) -> tuple:
    value = raw if raw is not None else json.dumps({"tpep_pickup_datetime": at, "PULocationID": zone, "fare_amount": fare}).encode()
    return b"1", value, "trips", 0, offset, ts("2024-06-01 12:00:00"), 0


def land(spark, folder, rows: list[tuple]) -> None:
    """One more delivery to the topic, taken up by a stream that restarts from its checkpoint."""
    spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
    stream = live.read_event_stream(spark, f"{folder}/topic", fmt="parquet")
    trip_table.land_trip_events(stream, f"{folder}/table", f"{folder}/checkpoint", state_partitions=2).awaitTermination()


def test_events_land_once_across_restarts(spark, tmp_path):
    land(spark, tmp_path, [message(0, "2024-06-01 08:00:00"), message(1, "2024-06-01 08:00:00"), message(2, None), message(3, "x", fare=0)])
    land(spark, tmp_path, [message(4, "2024-06-01 08:00:00"), message(5, "2024-06-01 08:00:00", fare=6), message(6, None), message(7, "", raw=b"{} x"), message(8, "", raw=b"")])
    landed = trip_table.read_trip_table(spark, f"{tmp_path}/table").orderBy("fare_amount").collect()
    assert [(r["event_time"], r["fare_amount"]) for r in landed] == [(ts("2024-06-01 08:00:00"), 5), (ts("2024-06-01 08:00:00"), 6)]
    aside = trip_table.read_set_aside(spark, f"{tmp_path}/table").orderBy("offset").collect()
    assert [(r["offset"], r["reason"]) for r in aside] == [(2, "event_time"), (3, "fare"), (6, "event_time"), (7, "keys"), (8, "keys")]


def test_a_session_ends_after_a_longer_pause(spark):
    times = ["2024-06-01 23:40:00", "2024-06-01 23:55:00", "2024-06-02 00:10:00", "2024-06-02 00:25:01", "2024-06-02 00:25:01"]
    raw = spark.createDataFrame([*[message(i, at, fare=i + 1) for i, at in enumerate(times)], message(9, times[0], zone=None)], RAW_EVENT_SCHEMA)
    found = sessions.zone_activity_sessions(decode_events(raw)).orderBy("zone_id", "session_start").collect()
    assert [tuple(r) for r in found] == [
        (None, ts(times[0]), ts(times[0]), 1, 5.0),
        (1, ts(times[0]), ts(times[2]), 3, 2.0),
        (1, ts(times[3]), ts(times[3]), 2, 4.5),
    ]


def test_profile_of_odd_columns(spark):
    rows = spark.createDataFrame(
        [("a", 1.0, 2, "x", ts("2024-01-01")), ("a", math.nan, 2, None, None), ("a", None, None, "", None), ("a ", None, 2**60, "x", None)],
        "source_file string, real double, whole long, text string, at timestamp",
    )
    found = {(r["source_file"], r["column_name"]): tuple(r)[2:] for r in profile_columns(rows).collect()}
    assert len(found) == 8
    assert found["a", "real"] == (3, 1, 1, 1, 1.0, 1.0, 1.0, None, None)
    assert found["a", "whole"] == (3, 1, 0, 1, 2.0, 2.0, 2.0, None, None)
    assert found["a", "text"] == (3, 1, 0, 2, None, None, None, None, None)
    assert found["a", "at"] == (3, 2, 0, 1, None, None, None, ts("2024-01-01"), ts("2024-01-01"))
    assert found["a ", "real"] == (1, 1, 0, 0, None, None, None, None, None)


def test_profile_of_times_keeps_seconds_and_fractions_apart(spark):
    times = ["1969-12-31 23:59:59.5", "1969-12-31 23:59:59", "1969-12-31 23:59:00", "2024-01-01 08:00:59", "2024-01-01 08:00:59.000001", "2024-01-01 08:00:59", None]
    rows = spark.createDataFrame([("a", at and ts(at)) for at in times], "source_file string, at timestamp")
    assert tuple(profile_columns(rows).first()) == ("a", "at", 7, 1, 0, 5, None, None, None, ts(times[2]), ts(times[4]))
    assert tuple(profile_columns(rows.where("at is null")).first()) == ("a", "at", 1, 1, 0, 0, None, None, None, None, None)
    assert profile_columns(rows.limit(0)).count() == 0


def test_profile_holds_a_row_per_minute_for_times(spark):
    rows = spark.range(0, 7200, numPartitions=2).selectExpr("'a' source_file", "timestamp_seconds(1704067200 + id) at")
    found = profile_columns(rows)
    assert found.select("distinct_count", "max_time").first() == (7200, ts("2024-01-01 01:59:59"))
    found.collect()
    assert max(written_rows(found)) == 120


def written_rows(df) -> list[int]:
    """Rows that each shuffle of a collected table took in."""
    steps, counts = [df._jdf.queryExecution().executedPlan().executedPlan()], []
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            counts.append(step.metrics().apply("shuffleRecordsWritten").value())
        steps += [step.plan()] if kind.endswith("QueryStageExec") else [step.children().apply(i) for i in range(step.children().size())]
    return counts
