"""Column statistics of trip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One row per file and other column: rows, nulls, NaN values, exact number of different values, and their range and mean.

    Nulls and NaN are left out of the last four. Numbers fill ``min_value``,
    ``max_value`` and ``mean_value``, timestamps ``min_time`` and ``max_time``;
    other types have neither.

    Equal values are counted before anything else, so a column with few values
    costs a few rows per task, and one with many is spread over all tasks.
    Almost every trip has times of its own, so times are counted by the minute,
    with one bit for each second that occurs. Seconds with different fractions
    stay apart.
    """

    def cell(field: T.StructField) -> Column:
        c, kind = F.col(field.name), field.dataType
        is_real, is_time = isinstance(kind, (T.DoubleType, T.FloatType)), isinstance(kind, T.TimestampType)
        is_whole = isinstance(kind, T.IntegralType)
        none = F.lit(None)
        second = F.pmod(F.unix_seconds(c), F.lit(60)) if is_time else none
        minute = F.unix_micros(c) - second * 1_000_000 if is_time else none
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (c if is_real else none).cast("double").alias("real"),
            (c if is_whole else minute).cast("bigint").alias("whole"),
            (none if is_real or is_whole or is_time else c).cast("string").alias("text"),
            second.cast("int").alias("second"),
        )

    cells = rows.select(file_col, F.inline(F.array(*[cell(f) for f in rows.schema.fields if f.name != file_col])))
    second_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("second"))
    values = cells.groupBy(file_col, "column_name", "real", "whole", "text").agg(F.count(F.lit(1)).alias("n"), F.bit_or(second_bit).alias("seconds"))
    seconds = F.col("seconds")
    first_second = F.bit_count(seconds.bitwiseAND(-seconds) - 1)
    last_second = F.length(F.bin(seconds)) - 1
    time_at = lambda second: F.when(seconds.isNotNull(), F.timestamp_micros(F.col("whole") + second * F.lit(1_000_000).cast("bigint")))
    is_nan = F.coalesce(F.isnan("real"), F.lit(False)) & F.col("real").isNotNull()
    is_null = F.col("real").isNull() & F.col("whole").isNull() & F.col("text").isNull()
    number = F.when(~is_nan & seconds.isNull(), F.coalesce("real", F.col("whole").cast("double")))
    count = lambda condition, n: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    return values.groupBy(file_col, "column_name").agg(
        F.sum("n").alias("row_count"),
        count(is_null, F.col("n")).alias("null_count"),
        count(is_nan, F.col("n")).alias("nan_count"),
        count(~is_null & ~is_nan, F.coalesce(F.bit_count(seconds), F.lit(1))).alias("distinct_count"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.try_divide(F.sum(number * F.col("n")), F.sum(F.when(number.isNotNull(), F.col("n")))).alias("mean_value"),
        F.min(time_at(first_second)).alias("min_time"),
        F.max(time_at(last_second)).alias("max_time"),
    )
