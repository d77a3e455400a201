"""Language, toxicity and quality models on held-out texts, and text statistics against plain Python."""

import random
import re

from odd_rows import ODD_TEXTS, documents, odd_documents

from tripyard.llm.importance import select_quality
from tripyard.llm.language import identify_languages, learn_languages
from tripyard.llm.quality_rules import filter_quality, text_statistics
from tripyard.llm.toxicity import learn_toxicity, score_toxicity


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each has syllables of its own.
    syllables = {"aa": ["ka", "lo", "mi", "te"], "bb": ["sch", "er", "ung", "ö"], "cc": ["ção", "inh", "qu", "es"]}
    own = random.Random(3)
    rows = [(lang, " ".join("".join(own.choices(parts, k=3)) for _ in range(15))) for lang, parts in syllables.items() for _ in range(60)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    model = learn_languages(table.where("doc_id % 3 <> 0"))
    found = identify_languages(table.where("doc_id % 3 = 0"), model).join(table, "doc_id")
    assert found.where("lang_pred <> lang").count() == 0
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(odd_documents(spark), model).collect()}
    assert len(odd) == len(ODD_TEXTS) and odd[0] == odd[1] == odd[2] == ("und", 0.0)
    unlearnt = identify_languages(table, learn_languages(table.limit(0)))
    assert unlearnt.where("lang_pred = 'und' and score = 0").count() == table.count()


def corpus(spark, mark):
    """400 made-up texts; every fourth one went through ``mark`` and is labelled so."""
    own, rows = random.Random(5), []
    words = ["".join(own.choices("aeioulnrst", k=4)) for _ in range(300)]
    for i in range(400):
        lines = [" ".join(own.choices(words, k=12)) + "." for _ in range(6)]
        rows.append((i, "\n".join(mark(lines, own) if i % 4 == 0 else lines), int(i % 4 == 0), int(i % 4 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")


def test_toxic_sentences_are_found(spark):
    def insult(lines, own):
        lines[3] = f"you {own.choice(['badword', 'worseword', 'worstword'])} there."
        return lines

    docs, labels = corpus(spark, insult)
    model = learn_toxicity(docs, labels.where("doc_id % 3 <> 1"))
    found = score_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 3 = 1").join(docs, "doc_id").collect()
    assert all((r["score"] >= 0.7) == (r["toxic"] == 1) for r in found)
    for r in found:
        if r["toxic"]:
            assert [r["text"][s["start"] : s["end"]].strip()[:4] for s in r["offending"]] == ["you "]
    unlearnt = score_toxicity(docs, learn_toxicity(docs, labels.limit(0)))
    assert unlearnt.where("score < 0.01 and size(offending) = 0").count() == docs.count()
    odd = score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] < 0.7 for r in odd)


def test_toxicity_scores_do_not_rise_when_clean_labels_are_thinned(spark):
    # Made-up texts: "blunt" stands in all 50 toxic ones and in 150 of the 950 clean ones.
    own = random.Random(8)
    rows = [(i, " ".join(own.choices(["one", "two", "three", "four"], k=8)) + (" blunt." if i < 200 else "."), int(i < 50)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    score = lambda per_class: score_toxicity(documents(spark, ["one blunt."]), learn_toxicity(docs, labels, per_class=per_class)).first()["score"]
    whole, thinned = score(4000), score(300)
    assert 0.2 < whole < 0.3 and abs(whole - thinned) < 0.1


def test_noisy_texts_are_rejected(spark):
    docs, labels = corpus(spark, lambda lines, own: [line.replace(" ", "### ") for line in lines])
    judged = filter_quality(docs, labels.where("doc_id % 3 <> 1")).join(labels, "doc_id")
    assert judged.where("kept <> (quality = 1)").count() == 0
    drawn = select_quality(docs, labels.where("doc_id % 3 <> 1")).join(labels, "doc_id")
    assert drawn.count() > 280 and drawn.where("quality = 0").count() <= 5
    odd = odd_documents(spark)
    assert filter_quality(odd, labels.limit(0)).count() == len(ODD_TEXTS)
    assert select_quality(odd, labels.limit(0)).count() <= len(ODD_TEXTS)
    assert filter_quality(docs.limit(0), labels).count() == select_quality(docs.limit(0), labels).count() == 0


def test_statistics_equal_plain_python(spark):
    texts = [*ODD_TEXTS, "a b c d e f a b c d e g\n\na | #1\na | #1\n  \nA B!", "a b c d e " * 3]
    found = {r["doc_id"]: r for r in text_statistics(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs: dict[tuple, list] = {}
        for at in range(len(words) - 4):
            runs.setdefault(tuple(words[at : at + 5]), []).append(at)
        repeated = {at + k for places in runs.values() if len(places) > 1 for at in places for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][1:6]) == expected, i
