"""Aligned tokens of two vocabularies against a merge in plain Python. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
from odd_rows import ODD_TEXTS, documents, odd_documents
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripyard.llm import token_alignment
from tripyard.llm.token_alignment import align_tokens, alignment_report, byte_level_tokens

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

TEXTS = [
    "The harbour office opened at nine, and nobody noticed.",
    "unbelievable   spaces\n\n\tand tabs",
    "<s>[INST] <|endoftext|> </s>",
    "a low ▁ line changes into a space",
    "Größenordnungen 日本語 \U0001f600\U0001f600",
    "x",
    "The harbour office opened at nine, and nobody noticed.",
    *ODD_TEXTS,
]


def expected(texts: list) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every text, by overlapping byte ranges."""
    import json

    first, second = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    first.encode_special_tokens = True
    with open(A_FILE, "rb") as file:
        spelt = {number: token for token, number in byte_level_tokens(json.load(file)).items()}
    rows = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [spelt[i] for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != f" {text}".encode():
            rows.append(([], [], [], ""))
            continue
        owner = [i for i, token in enumerate(b_bytes) for _ in token]
        links, groups, at, a_end, b_end, b_done = [], [], 0, 0, 0, 0
        ends, total = set(), 0
        for token in b_bytes:
            total += len(token)
            ends.add(total)
        for i, token in enumerate(a_bytes):
            links += [(a[i], b[j]) for j in sorted(set(owner[at : at + len(token)]))]
            at += len(token)
            if at in ends:
                b_end = owner[at - 1] + 1
                groups.append(",".join(map(str, a[a_end : i + 1])) + "|" + ",".join(map(str, b[b_done:b_end])))
                a_end, b_done = i + 1, b_end
        rows.append((a, b, links, ";".join(groups)))
    counts = Counter(link for row in rows for link in row[2])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), groups.count("|"), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups) for a, b, links, groups in rows]


@pytest.mark.parametrize(("frequent", "stretch", "block"), [(1 << 20, 256, 1 << 19), (16, 3, 10)])
def test_alignment_equals_a_plain_merge(spark, monkeypatch, frequent, stretch, block):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "STRETCH", stretch)
    monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", block)
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(documents(spark, TEXTS), A_FILE, B_FILE).collect()}
    wanted = expected(TEXTS)
    assert [found[i] for i in range(len(TEXTS))] == wanted
    assert wanted[3] == (0, 0, 0, 0, 0, 0, "")


def test_odd_and_empty_tables(spark):
    assert align_tokens(odd_documents(spark), A_FILE, B_FILE).count() == len(ODD_TEXTS)
    assert align_tokens(documents(spark, []), A_FILE, B_FILE).count() == 0


def test_report_has_digests_and_none_without_tokens(spark, tmp_path):
    texts = TEXTS[:6] + [None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["groups_sha256"] for r in alignment_report(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "" for i, row in enumerate(expected(texts))}
