"""Tolerant positional parsing of exported trip CSV text.

Lines are split on every comma without quoting, fields are addressed by their
0-based position in the trip column order and trimmed. A short or non-numeric
line never fails the job: it is marked as a parse failure instead, so the
statistics jobs can drop it and the quality job can count it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.numeric import is_finite
from tripyard.sources.trips import read_file_name

# Field positions in an exported trip line.
PICKUP_FIELD = 1
DISTANCE_FIELD = 4
ZONE_FIELD = 7
PAYMENT_FIELD = 9
FARE_FIELD = 10
TIP_FIELD = 13

# A finite decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Exact type for parsed numbers: six decimals and up to 18 digits before the
# point, which leaves a mean enough places to be rounded exactly.
TEXT_NUMBER_TYPE = "decimal(24,6)"


# Characters trimmed around lines and fields: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, carriage returns and tabs included."""
    return F.btrim(c, F.lit(WHITESPACE))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of CSV files as ``file_name, line``."""
    return spark.read.text(path).select(
        read_file_name().alias("file_name"), F.col("value").alias("line")
    )


# The fields the text jobs read.
USED_FIELDS = (PICKUP_FIELD, DISTANCE_FIELD, ZONE_FIELD, PAYMENT_FIELD, FARE_FIELD, TIP_FIELD)


def split_lines(lines: DataFrame) -> DataFrame:
    """Trim lines, drop blank and header lines, and split the rest into fields.

    Keeps the other input columns and adds one trimmed column per field the
    text jobs read (null when the line is too short). Rows kept are the lines a
    text job considers.

    Consumers should not filter on the parsed fields before aggregating: the
    optimizer pushes such a filter below this projection and inlines the split
    into each predicate, splitting every line once per reference. Aggregate with
    conditions instead (see ``operators.marts``).
    """
    t = strip_ws(F.col("line"))
    kept = lines.withColumn("_text", t).where(
        (F.col("_text") != "")
        & ~F.col("_text").startswith("VendorID")
        & ~F.col("_text").startswith("vendorid")
    )
    # Split off only the leading fields that are read; the rest of a long line
    # stays in the last piece.
    parts = F.split(F.col("_text"), ",", max(USED_FIELDS) + 2)
    return kept.select(*lines.columns, *[strip_ws(F.get(parts, i)).alias(f"_f{i}") for i in USED_FIELDS])


def field(i: int) -> Column:
    """Trimmed field ``i`` of a split line; null when the line is too short."""
    return F.col(f"_f{i}")


def number_or_fail(c: Column) -> tuple[Column, Column, Column]:
    """(value, double, ok) for a field that must be a finite decimal number; ``value`` is null from 1e18 up."""
    number = F.when(c.rlike(NUMBER_PATTERN), c)
    double = number.try_cast("double")
    return number.try_cast(TEXT_NUMBER_TYPE), double, number.isNotNull() & is_finite(double)


def is_positive(c: Column) -> Column:
    """Whether a number field is above zero, however small or large it is."""
    return F.coalesce(F.when(c.rlike(NUMBER_PATTERN), c).try_cast("double") > 0, F.lit(False))


def key_or_fail(c: Column, type_: str) -> tuple[Column, Column]:
    """(value, ok) for a key that must be empty (a null group) or an integer."""
    ok = c.isNotNull() & ((c == "") | c.rlike(INTEGER_PATTERN))
    val = F.when(c.rlike(INTEGER_PATTERN), c).try_cast(type_)
    return val, ok & ((c == "") | val.isNotNull())


def zone_hour_columns() -> dict[str, Column]:
    """Expressions of the zone-hour profile over ``fields``.

    ``zone_id``, ``hour`` (pickup text with spaces turned to ``T``, first 13
    characters), ``fare``, ``distance``, both again as doubles, ``positive`` (both above zero) and ``parsed`` (all required fields are
    present and well formed).
    """
    pickup = F.regexp_replace(field(PICKUP_FIELD), " ", "T")
    hour_ok = pickup.isNotNull() & (F.length(pickup) >= 13)
    fare, fare_double, fare_ok = number_or_fail(field(FARE_FIELD))
    dist, dist_double, dist_ok = number_or_fail(field(DISTANCE_FIELD))
    zone, zone_ok = key_or_fail(field(ZONE_FIELD), "int")
    return {
        "zone_id": zone,
        "hour": F.substring(pickup, 1, 13),
        "fare": fare,
        "distance": dist,
        "fare_double": fare_double,
        "distance_double": dist_double,
        "positive": is_positive(field(FARE_FIELD)) & is_positive(field(DISTANCE_FIELD)),
        "parsed": F.coalesce(hour_ok & fare_ok & dist_ok & zone_ok, F.lit(False)),
    }


def payment_columns() -> dict[str, Column]:
    """Expressions of the payment profile over ``fields``: ``payment_type, fare, tip``, the last two again as doubles, ``positive, parsed``."""
    fare, fare_double, fare_ok = number_or_fail(field(FARE_FIELD))
    tip, tip_double, tip_ok = number_or_fail(field(TIP_FIELD))
    pay, pay_ok = key_or_fail(field(PAYMENT_FIELD), "bigint")
    return {
        "payment_type": pay,
        "fare": fare,
        "tip": tip,
        "fare_double": fare_double,
        "tip_double": tip_double,
        "positive": is_positive(field(FARE_FIELD)),
        "parsed": F.coalesce(fare_ok & tip_ok & pay_ok, F.lit(False)),
    }


def _with(split: DataFrame, cols: dict[str, Column]) -> DataFrame:
    keep = [c for c in split.columns if not c.startswith("_f")]
    return split.select(*keep, *[v.alias(k) for k, v in cols.items()])


def parse_zone_hour_fields(split: DataFrame) -> DataFrame:
    """Split lines with the zone-hour profile's fields."""
    return _with(split, zone_hour_columns())


def parse_payment_fields(split: DataFrame) -> DataFrame:
    """Split lines with the payment profile's fields."""
    return _with(split, payment_columns())
