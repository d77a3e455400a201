"""The live stream fed step by step, against a plain replay of the same messages. All events are made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tripyard.schema import RAW_EVENT_SCHEMA
from tripyard.sources.store import read_latest
from tripyard.streaming import live, replay

START = dt.datetime(2024, 6, 3, 8)
SLIDE, SIZE, DELAY = dt.timedelta(minutes=5), dt.timedelta(minutes=15), dt.timedelta(minutes=10)


def made_up_events(count: int = 160) -> list[dict]:
    own = random.Random(4)
    events = []
    for offset in range(count):
        day = own.randrange(4)
        at = START + dt.timedelta(days=day, minutes=own.randrange(90), seconds=own.randrange(60))
        late = dt.timedelta(days=own.choice([0, 0, 0, 1]), minutes=own.randrange(1, 30))
        events.append({"partition": own.choice([0, 2, 3]), "offset": offset, "zone": own.choice([1, 2, None]), "at": at, "sent": at + late, "fare": own.randrange(5, 50)})
    events.append({"partition": 2, "offset": count, "zone": 1, "at": START + dt.timedelta(days=900), "sent": START, "fare": 9})
    events.append({"partition": 3, "offset": count + 1, "zone": 1, "at": None, "sent": START, "fare": 9})
    return events


def messages(spark, events: list[dict]):
    rows = []
    for e in events:
        value = {"tpep_pickup_datetime": str(e["at"]) if e["at"] else None, "PULocationID": e["zone"], "fare_amount": e["fare"]}
        rows.append((b"1", json.dumps(value).encode(), "trips", e["partition"], e["offset"], e["sent"], 0))
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def counted(events: list[dict], step) -> tuple[dict, dict]:
    """Trips per (zone, window start) that a stream counts when ``step`` values arrive in order, and all trips."""
    steps, watermark, on_time, every = defaultdict(list), None, defaultdict(int), defaultdict(int)
    for e in events:
        if e["at"]:
            steps[step(e)].append(e)
    for value in sorted(steps):
        for e in steps[value]:
            first = e["at"] - (e["at"] - START) % SLIDE
            for start in (first, first - SLIDE, first - 2 * SLIDE):
                if e["zone"]:
                    every[e["zone"], start] += 1
                    on_time[e["zone"], start] += watermark is None or start + SIZE > watermark
        newest = max(e["at"] for e in steps[value]) - DELAY
        watermark = max(watermark, newest) if watermark else newest
    return {k: n for k, n in on_time.items() if n}, dict(every)


def test_partitions_in_order_and_one_feed_each(spark, tmp_path):
    events = made_up_events()
    zones = spark.createDataFrame([(1, "North", "Harbour", "Core Zone")], "location_id int, borough string, zone_name string, service_zone string")
    replay.replay_live_demand(messages(spark, events), F.col("partition"), str(tmp_path), feed_target=f"{tmp_path}/feed", zones=zones)
    found = {(r["zone_id"], r["window_start"]): r["trip_count"] for r in live.read_live_table(spark, f"{tmp_path}/table").collect()}
    assert found == counted(events, lambda e: e["partition"])[0]
    assert len(found) < len(counted(events, lambda e: 0)[0])

    feeds = live.read_feeds(spark, f"{tmp_path}/feed")
    assert [r["batch_id"] for r in feeds.orderBy("batch_id").collect()] == [0, 1, 2]
    feeds.where("batch_id = 2").write.mode("append").parquet(f"{tmp_path}/feed")  # what a replayed batch does
    last = live.read_feeds(spark, f"{tmp_path}/feed").orderBy("batch_id").collect()
    now = live.live_feed(live.read_live_table(spark, f"{tmp_path}/table"), zones).first()
    assert len(last) == 3 and json.loads(last[2]["feed"]) == json.loads(now["feed"]) and last[2]["entries"] == now["entries"] > 0


def test_days_in_order_without_impossible_events(spark, tmp_path):
    events = made_up_events()
    found = replay.reconcile_live_demand(messages(spark, events), str(tmp_path)).collect()
    possible = [e for e in events if not e["at"] or e["at"] <= e["sent"]]
    on_time, every = counted(possible, lambda e: e["sent"].date())
    assert {(r["zone_id"], r["window_start"]): (r["live_trips"], r["all_trips"], r["missed_trips"]) for r in found} == {
        k: (on_time.get(k, 0), n, n - on_time.get(k, 0)) for k, n in every.items()
    }
    assert sum(r["missed_trips"] for r in found) > 0
    assert [(r["partition"], r["offset"]) for r in read_latest(spark, f"{tmp_path}/impossible").collect()] == [(2, 160)]


def test_no_feeds_yet(spark, tmp_path):
    assert live.read_feeds(spark, str(tmp_path / "none")).collect() == []


def test_an_empty_topic(spark, tmp_path):
    assert replay.reconcile_live_demand(messages(spark, []), str(tmp_path)).collect() == []
