"""Listing a folder of monthly trip files and reading them under the contract.

The listing has one row per file: name, size, modification time, and the
column names and physical types its Parquet footer declares (null when the
file is not valid Parquet). Footers are read on the executors, a batch of files per
task, so listing a large folder does not funnel through the driver.

Monthly files drift: some spell a column differently (``Airport_fee``) or store
counts as doubles. Reading them together under one schema would fail on the
first mismatch, so each group of files sharing a footer schema is read on its
own and cast to the contract, and the groups are unioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import SOURCE_FILE, TRIP_SCHEMA
from tripyard.sources.trips import read_file_name

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("column_types", T.ArrayType(T.StringType())),
        T.StructField("path", T.StringType()),
    ]
)


def library_uri(uri: str) -> str:
    """``uri`` under the scheme that the file library knows: Hadoop names S3 ``s3a`` or ``s3n``."""
    scheme, mark, rest = uri.partition("://")
    return f"s3{mark}{rest}" if scheme in ("s3a", "s3n") else uri


def read_footer(uri: str) -> pa.Schema | None:
    """The schema in a Parquet file's footer; None for a file that is not valid Parquet.

    The file is opened through the file system its path names. Any other
    failure, such as an unreachable store, is raised: it says nothing about the
    file.
    """
    if uri.startswith("file:") or "://" not in uri:
        filesystem, path = fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    else:
        filesystem, path = fs.FileSystem.from_uri(quote(library_uri(uri), safe=":/"))
        path = unquote(path)
    with filesystem.open_input_file(path) as file:
        try:
            return pq.read_schema(file)
        except pa.ArrowInvalid:
            return None


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        schemas = [read_footer(uri) for uri in b["path"]]
        names = [None if s is None else s.names for s in schemas]
        types = [None if s is None else [str(t) for t in s.types] for s in schemas]
        yield pd.DataFrame(
            {
                "file_name": b["file_name"],
                "size_bytes": b["size_bytes"],
                "modified_at": b["modified_at"],
                "column_names": names,
                "column_types": types,
                "path": b["path"],
            }
        )


def list_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """One listing row per file directly in ``folder``.

    File contents are not read: the binary file source skips the content column
    when it is not selected, and only footers are opened.
    """
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
            "path",
        )
    )
    return files.mapInPandas(_read_footers, LISTING_SCHEMA)


def _contract_column(available: list[str], field: T.StructField):
    by_lower = {c.lower(): c for c in available}
    src = by_lower.get(field.name.lower())
    if src is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    return F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)


def read_trip_files(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Trip rows of the listed, readable files, cast to the 19-column contract.

    Column names match case-insensitively; missing columns read as null;
    ``source_file`` is the file's name. The listing is small (one row per file)
    and is fetched to group files by footer schema.
    """
    groups: dict[tuple, list[str]] = {}
    for r in listing.where(F.col("column_names").isNotNull()).select("path", "column_names", "column_types").collect():
        groups.setdefault((tuple(r["column_names"]), tuple(r["column_types"])), []).append(r["path"])
    parts = []
    for (names, _types), paths in groups.items():
        df = spark.read.parquet(*paths)
        parts.append(
            df.select(
                *[_contract_column(list(names), f) for f in TRIP_SCHEMA.fields],
                read_file_name().alias(SOURCE_FILE),
            )
        )
    if not parts:
        return spark.createDataFrame([], T.StructType(TRIP_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
