"""The live demand stream: late data, table modes, restart and the feed."""

import datetime as dt
import json
import os
import tempfile

from helpers import rows
from tripyard.schema import RAW_EVENT_SCHEMA
from tripyard.streaming import events, live

# Made-up trip events for the test: (zone, pickup time on 2024-06-03, fare), one list per file.
BATCHES = [
    [(1, "08:02:00", 10.0), (1, "08:07:00", 20.0)],
    [(2, "08:31:00", 30.0)],
    [(2, "08:32:00", 50.0)],
    [(1, "08:03:00", 99.0), (1, "08:12:00", 40.0)],
]


def message(zone, clock, fare, offset):
    pickup = clock if "-" in clock else f"2024-06-03 {clock}"
    value = {
        "VendorID": 1, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": None,
        "passenger_count": 1, "trip_distance": 1.0, "PULocationID": zone, "DOLocationID": 5,
        "payment_type": 1, "fare_amount": fare, "tip_amount": 0.0, "total_amount": fare,
    }
    return (str(zone).encode(), json.dumps(value).encode(), "trips", 0, offset,
            dt.datetime(2024, 6, 3, 9, 0), 0)


def write_batches(spark, folder, batches, first_offset=0):
    """One Parquet file per micro-batch, with increasing modification times."""
    offset = first_offset
    for i, batch in enumerate(batches):
        msgs = []
        for z, c, f in batch:
            msgs.append(message(z, c, f, offset))
            offset += 1
        part = os.path.join(folder, f"_tmp{i}_{first_offset}")
        spark.createDataFrame(msgs, RAW_EVENT_SCHEMA).coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, f"batch-{first_offset + i:04d}.parquet")
        os.rename(os.path.join(part, src), dst)
        t = 1_700_000_000 + 100 * (first_offset + i)
        os.utime(dst, (t, t))
    return offset


def run(spark, source, table, checkpoint, mode="upsert", rocksdb=False):
    raw = live.read_event_stream(spark, source, fmt="parquet", options={"maxFilesPerTrigger": "1", "pathGlobFilter": "*.parquet"})
    q = live.run_live_demand(raw, table, checkpoint, mode=mode, available_now=True, rocksdb_state=rocksdb)
    q.awaitTermination()


def table_rows(spark, table, mode, compacted=False):
    out = rows(live.read_live_table(spark, table, mode, compacted))
    return sorted((r["zone_id"], r["window_start"].strftime("%H:%M"), r["trip_count"], r["avg_fare"]) for r in out)


EXPECTED_UPSERT = [
    (1, "07:50", 1, 10.0), (1, "07:55", 2, 15.0), (1, "08:00", 2, 15.0), (1, "08:05", 1, 20.0), (1, "08:10", 1, 40.0),
    (2, "08:20", 2, 40.0), (2, "08:25", 2, 40.0), (2, "08:30", 2, 40.0),
]


def test_late_events_reach_only_open_windows(spark):
    base = tempfile.mkdtemp(prefix="live-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    write_batches(spark, src, BATCHES)
    run(spark, src, os.path.join(base, "table"), os.path.join(base, "ckpt"))
    assert table_rows(spark, os.path.join(base, "table"), "upsert") == EXPECTED_UPSERT
    assert table_rows(spark, os.path.join(base, "table"), "replace") == [(1, "08:10", 1, 40.0)]


def test_rocksdb_state_gives_the_same_table(spark):
    base = tempfile.mkdtemp(prefix="live-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    write_batches(spark, src, BATCHES)
    run(spark, src, os.path.join(base, "table"), os.path.join(base, "ckpt"), rocksdb=True)
    assert table_rows(spark, os.path.join(base, "table"), "upsert") == EXPECTED_UPSERT
    assert spark.conf.get(live.STATE_STORE_PROVIDER, None) != live.ROCKSDB_PROVIDER


def test_restart_resumes_without_double_counting(spark):
    base = tempfile.mkdtemp(prefix="live-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    nxt = write_batches(spark, src, BATCHES[:2])
    run(spark, src, table, ckpt)
    run(spark, src, table, ckpt)  # nothing new: no change
    write_batches(spark, src, BATCHES[2:], first_offset=nxt)
    run(spark, src, table, ckpt)
    assert table_rows(spark, table, "upsert") == EXPECTED_UPSERT


def test_replayed_batch_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="live-")
    table = os.path.join(base, "table")
    writer = live.live_batch_writer(table)
    batch = spark.createDataFrame(
        [(1, dt.datetime(2024, 6, 3, 8, 0), dt.datetime(2024, 6, 3, 8, 15), 2, 15.0),
         (None, dt.datetime(2024, 6, 3, 8, 0), dt.datetime(2024, 6, 3, 8, 15), 1, 5.0)],
        live.LIVE_SCHEMA,
    )
    writer(batch, 0)
    writer(batch, 0)
    writer(batch.limit(0), 1)  # empty batches write nothing
    assert table_rows(spark, table, "upsert") == [(1, "08:00", 2, 15.0)]
    assert table_rows(spark, table, "replace") == [(1, "08:00", 2, 15.0)]


def test_feed_is_ordered_and_empty_when_no_rows(spark):
    zones = spark.createDataFrame([(1, "B", "Alpha", "Core Zone")], "location_id int, borough string, zone_name string, service_zone string")
    lv = spark.createDataFrame(
        [(1, dt.datetime(2024, 6, 3, 8, 0), dt.datetime(2024, 6, 3, 8, 15), 2, 15.0),
         (7, dt.datetime(2024, 6, 3, 8, 10), dt.datetime(2024, 6, 3, 8, 25), 1, None),
         (1, dt.datetime(2024, 6, 3, 8, 10), dt.datetime(2024, 6, 3, 8, 25), 1, 9.0),
         (1, dt.datetime(2024, 6, 3, 7, 50), dt.datetime(2024, 6, 3, 8, 5), 1, 9.0)],
        live.LIVE_SCHEMA,
    )
    r = rows(live.live_feed(lv, zones))[0]
    feed = json.loads(r["feed"])
    assert r["entries"] == 3
    assert [(x["zone_id"], x["window_start"]) for x in feed] == [
        (1, "2024-06-03T08:10:00"), (7, "2024-06-03T08:10:00"), (1, "2024-06-03T08:00:00")]
    assert feed[1]["zone_name"] is None and feed[1]["avg_fare"] is None and "borough" in feed[1]
    empty = rows(live.live_feed(lv.limit(0), zones))[0]
    assert (empty["feed"], empty["entries"]) == ("[]", 0)


def test_encoded_events_round_trip(spark):
    from helpers import trip, trips_df
    nan = float("nan")
    t = trips_df(spark, [
        trip("2024-06-03 08:00:00", None, PULocationID=None, trip_distance=nan, VendorID=None, payment_type=None, tip_amount=None),
        trip("2024-06-03 09:00:00", "2024-06-03 09:10:00"),
    ])
    out = rows(events.encode_events(t))
    first = json.loads(out[0]["value"])
    assert out[0]["key"] == "0"
    assert set(first) == {"VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                          "PULocationID", "DOLocationID", "payment_type", "fare_amount", "tip_amount", "total_amount"}
    assert first["VendorID"] is None and first["payment_type"] is None and first["tpep_dropoff_datetime"] is None
    assert first["trip_distance"] == 0 and first["PULocationID"] == 0 and first["tip_amount"] == 0
    assert first["tpep_pickup_datetime"] == "2024-06-03 08:00:00"
    raw = spark.createDataFrame([(o["key"].encode(), o["value"].encode(), "t", 0, i, dt.datetime(2024, 6, 3), 0) for i, o in enumerate(out)], RAW_EVENT_SCHEMA)
    back = sorted(rows(events.decode_events(raw)), key=lambda r: r["offset"])
    assert back[1]["event_time"] == dt.datetime(2024, 6, 3, 9, 0) and back[1]["fare_amount"] == 10.0


def test_feed_is_recomputed_after_each_batch(spark):
    base = tempfile.mkdtemp(prefix="live-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    write_batches(spark, src, BATCHES)
    zones = spark.createDataFrame([(1, "B", "Alpha", "Core Zone")], "location_id int, borough string, zone_name string, service_zone string")
    raw = live.read_event_stream(spark, src, fmt="parquet", options={"maxFilesPerTrigger": "1", "pathGlobFilter": "*.parquet"})
    feed_dir = os.path.join(base, "feed")
    q = live.run_live_demand(raw, os.path.join(base, "table"), os.path.join(base, "ckpt"), available_now=True,
                             feed_target=feed_dir, zones=zones)
    q.awaitTermination()
    feeds = sorted(rows(spark.read.parquet(feed_dir)), key=lambda r: r["batch_id"])
    assert [r["batch_id"] for r in feeds] == [0, 1, 2, 3]
    last = json.loads(feeds[-1]["feed"])
    assert [(x["zone_id"], x["window_start"][11:16]) for x in last] == [(2, "08:30"), (2, "08:25"), (2, "08:20")]


def test_capped_publish_takes_the_earliest_pickups(spark):
    from helpers import trip, trips_df
    from tripyard.streaming.publish import publish_events
    t = trips_df(spark, [trip(f"2024-06-0{d} 08:00:00", None, PULocationID=d) for d in (5, 3, 4, 1, 2)])
    snap = publish_events(t, tempfile.mkdtemp(prefix="topic-"), max_events=2)
    keys = sorted(r["key"] for r in spark.read.parquet(snap.path).collect())
    assert keys == ["1", "2"]


def test_compaction_keeps_the_view(spark):
    base = tempfile.mkdtemp(prefix="live-")
    table = os.path.join(base, "table")
    writer = live.live_batch_writer(table)

    def batch(rows):
        return spark.createDataFrame(
            [(z, dt.datetime(2024, 6, 3, 8, m), dt.datetime(2024, 6, 3, 8, m + 15), n, f) for z, m, n, f in rows],
            live.LIVE_SCHEMA,
        )

    writer(batch([(1, 0, 1, 10.0), (2, 0, 1, 20.0)]), 0)
    writer(batch([(1, 0, 2, 15.0)]), 1)
    live.compact_live_table(spark, table, upto_batch=1)
    writer(batch([(2, 0, 2, 25.0), (3, 5, 1, 5.0)]), 2)
    expected = [(1, "08:00", 2, 15.0), (2, "08:00", 2, 25.0), (3, "08:05", 1, 5.0)]
    assert table_rows(spark, table, "upsert", compacted=True) == expected
    live.compact_live_table(spark, table, upto_batch=2)
    assert table_rows(spark, table, "upsert", compacted=True) == expected
    assert table_rows(spark, table, "upsert") == expected
    assert table_rows(spark, table, "replace") == [(2, "08:00", 2, 25.0), (3, "08:05", 1, 5.0)]


def test_time_bounds_keep_a_far_future_event_out(spark):
    # The middle event carries a far-future pickup, as a bad clock would send.
    # Spark drops late rows with the previous batch's watermark, so the event
    # that shows the damage arrives two batches after the far-future one.
    far = [[(1, "08:02:00", 10.0)], [(9, "2031-06-03 08:03:00", 10.0)], [(7, "08:01:00", 1.0)], [(1, "08:04:00", 20.0)]]
    src = os.path.join(tempfile.mkdtemp(prefix="live-"), "src")
    os.makedirs(src)
    write_batches(spark, src, far)

    def run_bounded(bounds):
        raw = live.read_event_stream(spark, src, fmt="parquet", options={"maxFilesPerTrigger": "1", "pathGlobFilter": "*.parquet"})
        table = os.path.join(tempfile.mkdtemp(prefix="live-"), "table")
        q = (live.live_windows(raw, time_bounds=bounds).writeStream.outputMode("update")
             .option("checkpointLocation", table + "-ckpt").foreachBatch(live.live_batch_writer(table))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return {(z, m): n for z, m, n, _ in table_rows(spark, table, "upsert")}

    unbounded = run_bounded((None, None))
    bounded = run_bounded(("2024-01-01 00:00:00", "2030-01-01 00:00:00"))
    assert unbounded[(1, "08:00")] == 1  # the 08:04 event was dropped as late
    assert bounded[(1, "08:00")] == 2 and all(z != 9 for z, _ in bounded)
