"""Whitened embeddings against plain numpy, on small made-up vectors."""

import math

import numpy as np
import pytest

from tripyard.llm.whitening import whiten, whitening_report

SCHEMA = "vec_id long, embedding array<float>, n string, component string, id_ string"


def vectors(count: int, dims: int, seed: int = 0) -> list[list[float]]:
    own = np.random.default_rng(seed)
    return (own.normal(size=(count, dims)) @ own.normal(size=(dims, dims))).astype(np.float32).tolist()


def table(spark, rows: list):
    return spark.createDataFrame([(i, row, "a", "b", "c") for i, row in enumerate(rows)], SCHEMA)


def assert_whitened(found: list, good: dict[int, list], components: int) -> None:
    x = np.floor(np.array(list(good.values()), float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    wanted = centred @ axes[:, order] / np.sqrt(values[order])
    rows = {(r["vec_id"], r["component"]): r for r in found}
    assert rows.keys() == {(i, c) for i in good for c in range(1, len(order) + 1)}
    result = np.array([[rows[i, c + 1]["whitened"] for c in range(len(order))] for i in good])
    signs = np.sign((result * wanted).sum(axis=0))
    assert np.allclose(result * signs, wanted, atol=1e-6)
    for k, i in enumerate(good):
        assert rows[i, 1]["n"] == n and int(rows[i, 1]["deviation"]) == sum(int(v) ** 2 for v in n * x[k] - sums)
    assert np.allclose([rows[next(iter(good)), c + 1]["explained"] for c in range(len(order))], values[order] / values.sum())
    assert max(r["identity_error"] for r in found) < 1e-9


def test_whitening_equals_numpy_and_leaves_out_unusable_vectors(spark):
    rows = vectors(150, 9)
    rows[3], rows[10], rows[20], rows[30], rows[40], rows[50] = None, [None, *rows[0][1:]], [math.nan, *rows[0][1:]], [math.inf, *rows[0][1:]], [], [1.0, 2.0]
    rows[60] = rows[61]
    good = {i: row for i, row in enumerate(rows) if i not in (3, 10, 20, 30, 40, 50)}
    assert_whitened(whiten(table(spark, rows), 5).collect(), good, 5)


def test_entries_of_very_different_size_stay_exact(spark):
    rows = [[a * 1e9, b, c * 1e-3] for a, b, c in vectors(70, 3, 1)]
    rows = np.array(rows, np.float32).tolist()
    found = whiten(table(spark, rows), 1).collect()
    assert_whitened(found, dict(enumerate(rows)), 1)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten_gives_no_rows(spark, rows):
    found = whiten(table(spark, rows))
    assert found.collect() == [] and found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_report_gives_32_components_or_all(spark, tmp_path):
    rows = vectors(80, 40, 2)
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    report = whitening_report(spark, str(tmp_path))
    assert dict(report.dtypes)["deviation"] == "bigint"
    assert_whitened(report.collect(), dict(enumerate(rows)), 32)
