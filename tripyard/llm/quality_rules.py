"""Quality filtering by a learned decision list over text statistics.

The statistics and the resulting rules are plain column expressions. Rules are
learnt by sequential covering: each rule grows one threshold at a time to single
out low-quality labelled texts, is pruned on texts it was not grown on, and the
texts it covers are set aside before the next rule. Every step is one grouped
count over binned statistics, so the learner sees counts and no texts.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.lineage import written

SPACES = r"[\x20\x09-\x0D]+"

#: Statistics that rules may test: each is a share or a mean, so text length does not matter.
FEATURES = {
    "symbol_share": lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "upper_share": lambda: F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
    "digit_share": lambda: F.col("n_digits") / F.greatest("word_chars", F.lit(1)),
    "mark_share": lambda: F.col("n_marks") / F.greatest("word_chars", F.lit(1)),
    "word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "dup_lines_per_word": lambda: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
    "repeat_share": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
}


class Condition(NamedTuple):
    """A threshold on one statistic: at least ``value`` if ``above``, else less."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.value if self.above else F.col(self.feature) < self.value


def let(value: Column, use) -> Column:
    """``use`` applied to ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = 5) -> Column:
    """Number of words inside runs of ``window`` words that occur more than once in ``words``."""

    def covered(runs: Column) -> Column:
        by_run = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        twice = lambda s: F.filter(s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["run"] == x["run"])) | F.coalesce(F.get(s, i + 1)["run"] == x["run"], F.lit(False)))
        places = let(by_run, lambda s: F.array_sort(F.transform(twice(s), lambda x: x["at"])))
        step = lambda state, at: F.struct((state["n"] + F.least(F.lit(window), at - state["last"])).alias("n"), at.alias("last"))
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")), step, lambda state: state["n"])

    run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)])
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - window), run)
    counted = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
    return F.when(F.size(words) > window, counted).otherwise(0)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per row of ``docs``: words, their characters, symbols, repeated lines and words, capitals, digits, marks.

    A null or blank text has 0 everywhere. Repeated rows are counted each on its
    own, and other columns of ``docs`` don't matter.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda kept: F.length(F.regexp_replace("text_", f"[^{kept}]+", "")).cast("long")
    lines = F.filter(F.split("text_", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(id_col), text.alias("text_")).withColumn("words_", F.array_remove(F.split("text_", SPACES), ""))
    return split.select(
        id_col,
        F.size("words_").cast("long").alias("n_words"),
        F.length(F.array_join("words_", "")).cast("long").alias("word_chars"),
        count(r"#*$%&|<>").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words_")).cast("long").alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_upper"),
        count("0-9").alias("n_digits"),
        count("!?").alias("n_marks"),
    )


def base_failed() -> Column:
    """Texts too short or too repetitive for any rule to save."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn_rules(rows: DataFrame, max_rules: int = 8, max_conditions: int = 3, bins: int = 32, min_cover: int = 5, precision: float = 0.9) -> list[list[Condition]]:
    """Rules for rows with ``bad`` = 1, in the order learnt; each is a conjunction of thresholds.

    ``rows`` holds the FEATURES, ``bad`` (0 or 1) and ``prune`` (whether a row is
    kept for pruning). Thresholds are quantiles over all rows. A rule stays only
    if it covers ``min_cover`` bad rows and is right for ``precision`` of those
    it covers, among rows for growing and for pruning alike.
    """
    names = list(FEATURES)
    marks = rows.agg(*[F.percentile_approx(name, [i / bins for i in range(1, bins)], 1000).alias(name) for name in names]).first()
    if marks[0] is None:
        return []
    cuts = {name: sorted(set(marks[name])) for name in names}
    bin_of = lambda name: F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts[name]]), lambda c: F.col(name) >= c))
    rows = written(rows.select("*", *[bin_of(name).alias(f"{name}_bin") for name in names]))
    bins_of = [F.col(f"{name}_bin") for name in names]

    both = lambda conditions: reduce(lambda a, b: a & b, [c.column() for c in conditions], F.lit(True))
    left, rules = rows, []
    while len(rules) < max_rules:
        rule: list[Condition] = []
        best = (0.0, 0)
        while len(rule) < max_conditions:
            open_ = left.where(~F.col("prune") & both(rule))
            counts = open_.groupingSets([[own] for own in bins_of], *bins_of).agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
            found = max(_splits(counts, cuts, min_cover), default=None)
            if found is None or found[0] <= best[0]:
                break
            best, rule = found[:2], [*rule, Condition(*found[2:])]
        if not rule:
            break
        heads = [both(rule[: i + 1]) for i in range(len(rule))]
        sums = left.where("prune").agg(*[F.coalesce(F.sum(F.when(h, x)), F.lit(0)) for h in heads for x in (F.col("bad"), F.lit(1))]).first()
        worth = [((2 * sums[2 * i] - sums[2 * i + 1]) / (sums[2 * i + 1] + 1), -i) for i in range(len(rule))]
        size = 1 - max(worth)[1]
        rule = rule[:size]
        bad, n = left.where(both(rule)).agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
        if bad < min_cover or bad < precision * n:
            break
        rules.append(rule)
        left = left.where(~both(rule))
    return rules


def _splits(counts: list, cuts: dict, min_cover: int):
    """Every threshold with its precision (smoothed), cover and direction, from the counts per bin."""
    for feature, values in cuts.items():
        own = {row[f"{feature}_bin"]: (row["bad"], row["n"]) for row in counts if row[f"{feature}_bin"] is not None}
        total = [sum(pair[i] for pair in own.values()) for i in (0, 1)]
        bad = n = 0
        for i, value in enumerate(values):
            bad, n = bad + own.get(i, (0, 0))[0], n + own.get(i, (0, 0))[1]
            for above, b, m in ((False, bad, n), (True, total[0] - bad, total[1] - n)):
                if b >= min_cover:
                    yield round(b / (m + 2), 6), b, feature, above, float(value)


def rejected(rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression: the number of the first rule that holds, null if none does."""
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        verdict = F.when(reduce(lambda a, b: a & b, [c.column() for c in rule]), i + 1).otherwise(verdict)
    return verdict


def filter_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Statistics, ``base_failed``, ``rule`` (the rejecting rule, null if none) and ``kept`` of every row of ``docs``."""
    stats = written(text_statistics(docs, id_col, text_col).withColumn("base_failed", base_failed()))
    stats = stats.select("*", *[column().alias(name) for name, column in FEATURES.items()])
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), (1 - F.col(label_col)).alias("bad"))
    rows = stats.where("not base_failed").join(known, id_col).select(*FEATURES, "bad", (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("prune"))
    rules = learn_rules(rows)
    judged = stats.withColumn("rule", rejected(rules)).drop(*FEATURES)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    return filter_quality(docs, labels).select(*names)
