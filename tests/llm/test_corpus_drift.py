"""Two small made-up deliveries of documents, compared with plain Python."""

import random
import re
from collections import Counter

from tripyard.llm.corpus_drift import compare_deliveries

SCHEMA = "doc_id long, text string, lang string, quality int, earlier string"


def delivery(seed: int, drift: int) -> list[tuple]:
    """Made-up texts: edited copies of common ones, a chain whose ends differ, and odd rows."""
    own, common = random.Random(seed), random.Random(5)
    bases = [[f"w{common.randrange(10**6)}" for _ in range(40)] for _ in range(4)]
    texts = [None, "", " \n", "Two words", "two WORDS" if drift else "two others", "ÄRGER über alles", "a\x0bb c", "a b c", "ab c"]
    for i in range(30):
        words = list(bases[i % 4])
        for _ in range(own.randint(0, 3)):
            words[own.randrange(40)] = f"edit{own.randrange(10**6)}"
        texts.append(" ".join(words).upper() if i % 3 else "\t".join(words))
    chain = [f"c{i}" for i in range(60)]
    texts += [" ".join(chain[i : i + 40]) for i in range(3 * drift, 15, 6)]
    return [(i, text, own.choice(["en", "EN", "de", None]), own.choice([0, 3, None]), "clashes") for i, text in enumerate(texts)]


def shingles(text: str | None) -> frozenset:
    words = [word for word in re.split(r"[ \t\r\n]+", (text or "").lower()) if word]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def has_double(own: frozenset, others: list[frozenset]) -> bool:
    return bool(own) and any(100 * len(own & other) >= 80 * len(own | other) for other in others)


def expected(earlier: list[tuple], later: list[tuple]) -> dict:
    sides, found = (earlier, later), {}
    for measure, column in (("language", 2), ("quality", 3)):
        counts = [Counter(row[column] for row in side) for side in sides]
        for value in counts[0] | counts[1]:
            found[measure, None if value is None else str(value)] = (counts[0][value], counts[1][value])
    sets = [[shingles(row[1]) for row in side] for side in sides]
    found["near_duplicate", "same_delivery"] = tuple(sum(has_double(own, side[:i] + side[i + 1 :]) for i, own in enumerate(side)) for side in sets)
    found["near_duplicate", "earlier_delivery"] = (None, sum(has_double(own, sets[0]) for own in sets[1]))
    share = lambda count, side: count / len(side) if side and count is not None else None
    return {key: (*counts, *map(share, counts, sides)) for key, counts in found.items()}


def test_deliveries_equal_plain_python(spark):
    earlier, later = delivery(1, 0), delivery(2, 1)
    for sides in ((earlier, later), (earlier, []), ([], later)):
        rows = compare_deliveries(*(spark.createDataFrame(side, SCHEMA) for side in sides)).collect()
        assert len({row[:2] for row in rows}) == len(rows)
        assert {tuple(row[:2]): tuple(row[2:]) for row in rows} == expected(*sides)
