"""Removal of lines that many documents share, against a count in plain Python. All texts are made up for the tests."""

import hashlib
from collections import Counter

from odd_rows import ODD_TEXTS, documents, odd_documents

from tripyard.llm import common_lines
from tripyard.llm.common_lines import common_line_report, drop_common_lines

BLANKS = b" \t\n\v\f\r"


def expected(texts: list, min_docs: int) -> list[tuple]:
    """(lines, dropped lines, text left) of every text."""
    keys = [[line.strip(BLANKS).lower() for line in (text or "").encode().split(b"\n")] for text in texts]
    held = Counter(key for own in keys for key in set(own) if key)
    rows = []
    for text, own in zip(texts, keys, strict=True):
        kept = [line for line, key in zip((text or "").encode().split(b"\n"), own, strict=True) if held[key] < min_docs]
        rows.append((len(own), len(own) - len(kept), b"\n".join(kept).decode()))
    return rows


def test_common_lines_equal_a_plain_count(spark):
    texts = [f"own line {i}\n  Shared FOOTER {i % 3}\r\n\nÉTAT {i}\nshared footer {i % 3}\n{'odd one' if i < 3 else ''}" for i in range(14)]
    texts += ["shared footer 0\n" * 30, "\n\n", "", None, " shared footer 0", *ODD_TEXTS]
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in drop_common_lines(documents(spark, texts), 5).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts, 5)


def test_a_line_in_nearly_every_document_is_counted_across_batches_and_tasks(spark):
    texts = [f"everywhere\nonly {i // 3}\npair {i // 2}" for i in range(600)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in drop_common_lines(documents(spark, texts), 3).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [found[i] for i in range(len(texts))] == expected(texts, 3)
    assert {row[1] for row in found.values()} == {2}


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    odd = odd_documents(spark)
    twice = odd.unionByName(odd)
    found = [(r["n_lines"], r["n_dropped"], r["kept"]) for r in drop_common_lines(twice, 2).collect()]
    assert sorted(found) == sorted(expected(ODD_TEXTS * 2, 2))
    assert drop_common_lines(documents(spark, [])).count() == 0


def test_long_texts_leave_in_several_batches(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "EMITTED_LINES", 10)
    texts = ["\n".join(f"line {i % 40}" for i in range(100)), "\n".join(f"line {i}" for i in range(20, 60)), "line 25"]
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in drop_common_lines(documents(spark, texts), 2).collect()}
    assert [found[i] for i in range(3)] == expected(texts, 2)


def test_report_columns(spark, tmp_path):
    texts = [f"note {i}\nall rights reserved" for i in range(12)] + [None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {tuple(r) for r in common_line_report(spark, str(tmp_path)).collect()}
    assert found == {(i, lines, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (lines, gone, kept) in enumerate(expected(texts, 10))}
