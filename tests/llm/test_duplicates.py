"""Repeated passages, near duplicates, components and benchmark leaks against brute force on small made-up texts."""

import random
import re
from itertools import combinations
from pathlib import Path

from odd_rows import ODD_TEXTS, documents, odd_documents

from tripyard.llm import decontamination, lineage
from tripyard.llm.components import connected_components
from tripyard.llm.decontamination import find_leaks
from tripyard.llm.lineage import checkpoint_dir
from tripyard.llm.repeats import remove_repeats
from tripyard.llm.shingle_join import link_documents


def prose(count: int, seed: int) -> list[str]:
    own = random.Random(seed)
    return ["".join(own.choices("abcdefghijklm", k=own.randint(2, 7))) for _ in range(count)]


def test_repeats_equal_brute_force(spark):
    passage = " ".join(prose(30, 0))
    texts = [f"{' '.join(prose(20, i))} {passage[i:]} {' '.join(prose(20, 50 + i))}" for i in range(6)]
    texts += ["-" * 300, "ab" * 45, texts[0], texts[0][5:140] + "é" + texts[0][5:140], None, "", "short"]
    length, bodies = 100, [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for body in bodies:
        for i in range(len(body) - length + 1):
            seen[body[i : i + length]] = seen.get(body[i : i + length], 0) + 1
    found = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts), length).collect()}
    for i, body in enumerate(bodies):
        gone = {j for s in range(len(body) - length + 1) if seen[body[s : s + length]] > 1 for j in range(s, s + length)}
        assert bytes(found[i]["kept"]) == bytes(b for j, b in enumerate(body) if j not in gone), i
        assert sum(s["end"] - s["start"] for s in found[i]["removed"]) == len(gone)


def test_repeats_leave_no_copies_of_texts(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("step-*"))
    passage = " ".join(prose(40, 0))
    found = remove_repeats(documents(spark, [f"{passage} {' '.join(prose(20, i))}" for i in range(1, 5)]), 100).collect()
    left = [spark.read.parquet(str(step)).columns for step in set(folder.glob("step-*")) - before]
    assert all(row["removed"] for row in found)
    assert left and not any("body" in columns for columns in left)


def test_links_equal_brute_force(spark):
    base, texts = prose(120, 1), [None, "", "two words", "Two Words", "two  words other"]
    for i in range(40):
        own, words = random.Random(i), list(base)
        for _ in range(own.randint(0, 6)):
            words[own.randrange(len(words))] = f"edit{own.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(prose(60, 100 + i) + base[:40]) for i in range(10)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(documents(spark, texts), 85, 4).collect()}
    assert found == {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def test_texts_that_share_an_id_keep_their_own_links(spark):
    first, second = prose(60, 20), prose(60, 21)
    rows = [(5, first), (5, second), (1, [*first, "more"]), (7, [*second, "more"]), (None, [*second, "other"])]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in link_documents(table).collect()}
    assert found == {(5, 56, 1), (5, 56, 5), (1, 57, 1), (7, 57, 5), (None, 57, 5)}


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 120)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_leaks_survive_changed_words(spark):
    items = [prose(40, 10), prose(30, 11)]
    benchmark = spark.createDataFrame([(0, " ".join(items[0])), (1, " ".join(items[1])), (2, None), (3, "")], "item_id long, text string")
    changed = [f"other{i}" if i % 6 == 2 else word for i, word in enumerate(items[1])]
    texts = [f"{' '.join(prose(50, 12))} {' '.join(items[0]).upper()}.", " ".join(prose(9, 13) + changed), " ".join(prose(200, 14)), " ".join(items[0][:5] + prose(30, 15)), None]
    found = {(r["doc_id"], r["item_id"]): r["first_word"] for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0): 50, (1, 1): 9}
    assert find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_whichever_fifth_of_their_words_changes(spark):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in range(1, 16)}
    benchmark = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string")
    texts, expected = [], set()
    for size, words in items.items():
        for changed in combinations(range(size), size // 5):
            expected.add((len(texts), size, 3))
            texts.append(" ".join(["before"] * 3 + ["other" if i in changed else word for i, word in enumerate(words)] + ["after"] * 9))
    found = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == expected


def test_large_benchmarks_are_joined_by_shuffle(spark, monkeypatch):
    for module in (decontamination, lineage):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    test_leaks_survive_changed_words(spark)


def test_only_places_that_begin_like_an_item_get_seeds(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(decontamination, "written", lambda frame: steps.append(frame) or lineage.written(frame))
    item = prose(20, 16)
    find_leaks(documents(spark, [" ".join(prose(100, 17) + item)]), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    steps[-1].collect()
    plan = steps[-1]._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    kinds = re.findall(r"(\*\(\d+\) )?(Generate (?:pos)?explode|BroadcastHashJoin .*LeftSemi)", plan)
    assert [kind.split()[0] for _, kind in kinds] == ["Generate", "BroadcastHashJoin", "Generate"]
    assert all(compiled for compiled, _ in kinds)


def test_odd_and_empty_tables(spark):
    odd, none = odd_documents(spark), documents(spark, [])
    assert remove_repeats(odd).count() == link_documents(odd).count() == len(ODD_TEXTS)
    assert remove_repeats(none).count() == link_documents(none).count() == 0
    assert find_leaks(odd, spark.createDataFrame([(1, "same text here " * 5)], "item_id long, text string")).count() == 2


def test_copies_without_an_id_are_reported(spark):
    item = "which river runs past the old mill and under the stone bridge before it meets the sea"
    docs = spark.createDataFrame([(None, f"asked again: {item}"), (None, "nothing of the kind"), (3, item)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(None, 7, 2), (3, 7, 0)}
