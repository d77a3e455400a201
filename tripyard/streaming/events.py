"""Trip events: encoding trips as keyed JSON messages and decoding them back.

The same decoding and windowing expressions serve a batch DataFrame of raw
messages and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.dates import parse_event_time
from tripyard.functions.numeric import cents, is_finite, mean_of_cents
from tripyard.schema import (
    DISTANCE,
    DROPOFF,
    DROPOFF_ZONE,
    EVENT_SCHEMA,
    FARE,
    PASSENGERS,
    PAYMENT,
    PICKUP,
    PICKUP_ZONE,
    TIP,
    TOTAL,
    VENDOR,
)

# Window shape of the live demand view.
WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
LATENESS = "10 minutes"

# What identifies a message in its topic, and when it was sent.
MESSAGE_COLUMNS = ("partition", "offset", "timestamp")

# Only what the JSON standard allows: no NaN or infinite numbers, no single quotes.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _zero_if_missing(c: str) -> Column:
    """Null or NaN become 0, as the event format has no missing numbers."""
    return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def _event_time_text(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")


def encode_events(trips: DataFrame) -> DataFrame:
    """One keyed JSON message per trip row, repeats kept.

    ``key`` is the pickup zone as decimal text (``0`` when missing). ``value``
    holds exactly the event fields under their source names. Vendor, passenger
    count and payment code keep JSON null; a missing or NaN distance, zone or
    amount is sent as 0; times are ``YYYY-MM-DD HH:MM:SS`` UTC text or null.
    """
    zone = F.coalesce(F.col(PICKUP_ZONE), F.lit(0))
    body = F.struct(
        F.col(VENDOR).alias(VENDOR),
        _event_time_text(PICKUP).alias(PICKUP),
        _event_time_text(DROPOFF).alias(DROPOFF),
        F.col(PASSENGERS).alias(PASSENGERS),
        _zero_if_missing(DISTANCE).alias(DISTANCE),
        zone.alias(PICKUP_ZONE),
        F.coalesce(F.col(DROPOFF_ZONE), F.lit(0)).alias(DROPOFF_ZONE),
        F.col(PAYMENT).alias(PAYMENT),
        _zero_if_missing(FARE).alias(FARE),
        _zero_if_missing(TIP).alias(TIP),
        _zero_if_missing(TOTAL).alias(TOTAL),
    )
    return trips.select(
        zone.cast("string").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def _text_or_null(field: Column, value: Column, name: str) -> Column:
    """``field``, or null if ``value`` holds another JSON type there, which the parser turned into text.

    Only text that could be such a value (a number, a flag, an object or a list)
    is looked up again.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), f"$.{name}", "variant"))
    return F.when(~field.rlike(r"^(-?[0-9][0-9.eE+-]*|true|false|[\[{].*)$") | (kind == "STRING"), field)


def parse_events(raw: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Every message with its fields and ``event_time``, unusable ones with nulls; see ``decode_events``."""
    text = F.col("value").cast("string")
    parsed = F.from_json(text, EVENT_SCHEMA, JSON_OPTIONS)

    def only_text(event: Column) -> Column:
        for name in (PICKUP, DROPOFF):
            event = event.withField(name, _text_or_null(event[name], text, name))
        return event

    flat = raw.select(*keep, F.inline(F.transform(F.array(parsed), only_text)))
    return flat.withColumn("event_time", parse_event_time(PICKUP))


def decode_events(
    raw: DataFrame,
    keep: tuple[str, ...] = ("partition", "offset"),
    time_from: str | None = None,
    time_to: str | None = None,
) -> DataFrame:
    """Typed trip events with an ``event_time``, keeping positive fares.

    The value is read as UTF-8 JSON. A value that is not a JSON object gives all
    nulls and a field of the wrong JSON type is null on its own; extra keys are
    ignored. ``event_time`` is the pickup text read as UTC; ``None`` and other
    text give null. Rows with a null or non-positive fare are dropped.

    The parsed fields come out of a generator (one row per message), so the fare
    filter cannot be pushed below the parse and each message is parsed once.

    ``time_from`` and ``time_to`` (timestamps as text, UTC) optionally drop
    events outside [time_from, time_to): one far-future pickup would otherwise
    move a stream's watermark past every real window and close them all.
    """
    out = parse_events(raw, keep).where((F.col(FARE) > 0) & is_finite(FARE))
    if time_from is not None:
        out = out.where(F.col("event_time") >= F.lit(time_from).cast("timestamp"))
    if time_to is not None:
        out = out.where(F.col("event_time") < F.lit(time_to).cast("timestamp"))
    return out


def is_impossible() -> Column:
    """Whether an event happened after its own message was sent; an event without a time did not."""
    return F.coalesce(F.col("event_time") > F.col("timestamp"), F.lit(False))


def bound_lateness(events: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Event-time watermark ``delay`` behind the latest event seen.

    A late event still updates those of its windows that are open; windows whose
    end has passed the watermark ignore it and release their state.
    """
    return events.withWatermark("event_time", delay)


def sliding_zone_demand(events: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Trips and mean fare per pickup zone over sliding event-time windows.

    Windows are half-open, aligned to the epoch, and every event falls in
    ``size / slide`` of them; events without a time fall in none. A null zone
    forms its own group. Partial aggregates are built before the shuffle, so a
    busy zone does not concentrate rows in one task.
    """
    w = F.window("event_time", size, slide)
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.col(PICKUP_ZONE).alias("zone_id"), w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            mean_of_cents(cents(FARE), 2).alias("avg_fare"),
        )
        .select(
            "zone_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "trip_count",
            "avg_fare",
        )
    )
