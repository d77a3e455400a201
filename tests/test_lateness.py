"""Lateness of events against a plain-Python replay, over blocks much smaller than a partition."""

import datetime as dt
import random

from tripyard.streaming.lateness import lateness_by_partition

SCHEMA = "partition int, offset long, timestamp timestamp, event_time timestamp"


def test_lateness_equals_a_replay(spark):
    own, start, rows = random.Random(3), dt.datetime(2024, 6, 3), []
    for partition in (0, 1):
        for offset in range(5, 60):
            sent = start + dt.timedelta(minutes=3 * offset)
            # Some made-up events have no time, and some happen after their message.
            age = own.choice([None, -500, 0, 1, 12, 45])
            rows.append((partition, offset, sent, None if age is None else sent - dt.timedelta(minutes=age)))
    late = {0: [], 1: []}
    latest = {0: start, 1: start}
    for partition, _, sent, happened in rows:
        if happened and happened <= sent:
            latest[partition] = max(latest[partition], happened)
            late[partition].append((latest[partition] - happened).total_seconds())
    expected = {
        (partition, delay): (len(all_), sum(s > 60 * delay for s in all_), sum(s > 60 * delay for s in all_) / len(all_), max(all_))
        for partition, all_ in late.items()
        for delay in (0, 10, 40)
    }
    own.shuffle(rows)
    found = lateness_by_partition(spark.createDataFrame(rows, SCHEMA), delays=(0, 10, 40), block_offsets=7).collect()
    assert {tuple(row[:2]): tuple(row[2:]) for row in found} == expected
    assert len(found) == len(expected)
    assert lateness_by_partition(spark.createDataFrame([], SCHEMA)).count() == 0
