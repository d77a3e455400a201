"""Whitening of embeddings: uncorrelated components of variance one, from exact integer cross-products.

Entries become fixed-point integers. Each dimension, shifted to start at zero,
is cut into bit planes, and 64 rows of a plane are packed into one word. The
number of rows where two planes both hold a one is the popcount of their words
joined by AND; weighted by the planes' powers of two, these counts add up to the
exact cross-product of two dimensions. The sums over all rows are centred while
still integers, so the covariance doesn't depend on how rows were spread over
tasks and loses nothing to large means.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.lineage import written

#: Rows whose bit planes are held at once.
PACKED_ROWS = 1 << 16
#: Largest scaled entry: a double still tells neighbouring integers apart.
LARGEST = float(1 << 52)
#: Components with less than this share of the largest variance are rounding noise and can't be scaled to one.
SMALLEST_SHARE = 1e-10

OUTPUT = "component int, n long, deviation decimal(38,0), whitened double, explained double"


class Dimensions(NamedTuple):
    """Number of vectors, and per dimension the exact sum, least and greatest fixed-point value."""

    n: int
    sums: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def fixed_points(vectors: pa.Array, scale: int, offset: int) -> np.ndarray:
    """floor(scale * entry) + offset of all ``vectors``, one row each."""
    entries = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.floor(entries * scale).astype(np.int64) + offset


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id_, vector_) of the rows whose vector has only finite entries and the most frequent length (of equally frequent ones the smallest)."""
    within = F.forall(F.col("vector_"), lambda c: F.coalesce(F.abs(c * scale) < LARGEST, F.lit(False)))
    named = rows.select(F.col(id_col).alias("id_"), F.col(vector_col).cast("array<double>").alias("vector_"))
    whole = written(named.where((F.size("vector_") > 0) & within))
    usual = whole.groupBy(F.size("vector_").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("vector_") == (usual["size"] if usual else 0))


def measure(vectors: DataFrame, scale: int, offset: int) -> Dimensions:
    def ranges(batches):
        for batch in batches:
            if batch.num_rows:
                x = fixed_points(batch.column(0), scale, offset)
                totals = x.astype(np.int64 if np.abs(x).max() * len(x) < LARGEST else object).sum(axis=0)
                columns = [range(x.shape[1]), [len(x)] * x.shape[1], totals, x.min(axis=0), x.max(axis=0)]
                kinds = [pa.int32(), pa.int64(), pa.decimal128(38, 0), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(map(int, c), k) for c, k in zip(columns, kinds, strict=True)], names=["at", "n", "total", "low", "high"])

    parts = vectors.select("vector_").mapInArrow(ranges, "at int, n long, total decimal(38,0), low long, high long")
    found = parts.groupBy("at").agg(F.sum("n"), F.sum("total"), F.min("low"), F.max("high")).orderBy("at").collect()
    columns = [np.array([int(row[i]) for row in found], object) for i in range(1, 5)]
    return Dimensions(found[0][1] if found else 0, *columns[1:])


def bit_planes(x: np.ndarray, lows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The planes of all dimensions, lowest bit first, as rows of 64-bit words that hold one bit a row of ``x``."""
    shifted = (x - lows).T
    planes = np.concatenate([shifted[d] >> np.arange(count)[:, None] & 1 for d, count in enumerate(bits)])
    packed = np.packbits(planes.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def cross_products(vectors: DataFrame, size: Dimensions, scale: int, offset: int) -> np.ndarray:
    """Exact sums over all vectors of the products of any two dimensions, each shifted by its least value."""
    lows = size.lows.astype(np.int64)
    bits = np.array([max(1, int(high - low).bit_length()) for low, high in zip(size.lows, size.highs, strict=True)])
    firsts = np.cumsum(bits) - bits
    weights = np.array([1 << i for count in bits for i in range(count)], object)

    def scatter(batches):
        counts = np.zeros((len(weights), len(weights)), np.int64)
        held, rows = [], 0

        def add():
            planes = bit_planes(np.concatenate(held), lows, bits)
            for i, plane in enumerate(planes):
                counts[i, i:] += np.bitwise_count(plane & planes[i:]).sum(axis=1, dtype=np.int64)

        for batch in batches:
            if batch.num_rows:
                held.append(fixed_points(batch.column(0), scale, offset))
                rows += batch.num_rows
            if rows >= PACKED_ROWS:
                add()
                held, rows = [], 0
        if held:
            add()
        both = counts + np.triu(counts, 1).T
        products = np.add.reduceat(np.add.reduceat(both * weights * weights[:, None], firsts, axis=0), firsts, axis=1)
        a, b = np.triu_indices(len(bits))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(products[a, b].tolist(), pa.decimal128(38, 0))], names=["a", "b", "product"])

    total = np.zeros((len(bits), len(bits)), object)
    for a, b, product in vectors.select("vector_").mapInArrow(scatter, "a int, b int, product decimal(38,0)").groupBy("a", "b").agg(F.sum("product")).collect():
        total[a, b] = total[b, a] = int(product)
    return total


def whiten(rows: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    Entries are first rounded down to floor(scale * entry) + offset. ``component``
    counts from 1 by falling variance; ``whitened`` is the centred vector's
    coordinate on it, over its standard deviation; ``explained`` its share of the
    total variance. ``n`` is the number of vectors, ``deviation`` the vector's
    exact squared distance from the mean times n squared, and
    ``identity_error`` how far the covariance of all results is from the identity.

    Left out are vectors that are null or empty, hold null, non-finite or immense
    entries (from 2^52 / scale), or have another length than most. So are
    components without variance: equal vectors give no rows. Repeated rows count
    each time. Other columns don't matter.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows, id_col, vector_col, scale)
    size = measure(vectors, scale, offset)
    id_type = vectors.schema["id_"].dataType.simpleString()
    if not size.n:
        return spark.createDataFrame([], f"id_ {id_type}, {OUTPUT}, identity_error double").withColumnRenamed("id_", id_col)
    n, sums = size.n, size.sums
    shifted = sums - n * size.lows
    scatter = n * cross_products(vectors, size, scale, offset) - np.outer(shifted, shifted)
    variances, axes = np.linalg.eigh((scatter / n**2).astype(float))
    total = float(sum(scatter.diagonal()) / n**2)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > SMALLEST_SHARE * variances.max()]
    axes, explained = axes[:, kept] / np.sqrt(variances[kept]), variances[kept] / total
    farthest = max(max(abs(n * high - s), abs(n * low - s)) for high, low, s in zip(size.highs, size.lows, sums, strict=True))
    exact = np.int64 if len(sums) * farthest**2 < 1 << 63 else object

    def centred(batch: pa.RecordBatch, column: int) -> np.ndarray:
        return fixed_points(batch.column(column), scale, offset).astype(exact) * n - sums.astype(exact)

    def products(batches):
        found = np.zeros((len(kept), len(kept)))
        for batch in batches:
            if batch.num_rows:
                result = (centred(batch, 0) / n).astype(float) @ axes
                found += result.T @ result
        a, b = np.indices(found.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel(), pa.int32()), pa.array(b.ravel(), pa.int32()), pa.array(found.ravel())], names=["a", "b", "product"])

    def results(batches):
        for batch in batches:
            if batch.num_rows and kept:
                far = centred(batch, 1)
                each = np.repeat(np.arange(len(far)), len(kept))
                deviation = pa.array((far * far).sum(axis=1).tolist(), pa.decimal128(38, 0))
                columns = [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, len(kept) + 1), len(far)), pa.int32()),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array(((far / n).astype(float) @ axes).ravel()),
                    pa.array(np.tile(explained, len(far))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id_", "component", "n", "deviation", "whitened", "explained"])

    errors = vectors.select("vector_").mapInArrow(products, "a int, b int, product double").groupBy("a", "b").agg(F.sum("product").alias("product"))
    error = errors.agg(F.max(F.abs(F.col("product") / n - (F.col("a") == F.col("b")).cast("double")))).first()[0]
    done = vectors.select("id_", "vector_").mapInArrow(results, f"id_ {id_type}, {OUTPUT}")
    return done.withColumn("identity_error", F.lit(error).cast("double")).withColumnRenamed("id_", id_col)


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    done = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return done.withColumn("deviation", F.col("deviation").cast("long"))
