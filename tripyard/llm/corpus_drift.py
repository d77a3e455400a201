"""What changed between two deliveries of documents: languages, quality scores and near-duplicates.

A delivery that suddenly holds other languages, worse scores or texts that were
delivered before should be looked at before it is trained on.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.lineage import written
from tripyard.llm.shingle_join import link_documents, set_column

WIDTH, PERCENT = 5, 80


def comparable(text: Column) -> Column:
    """``text`` in lower case, with vertical tabs and form feeds as ordinary characters, since they separate no words here."""
    return F.translate(F.lower(text), "\x0b\x0c", "␋␌")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The later sets of those distinct pairs (later, earlier) that are PERCENT similar."""
    sides = pairs.join(sets.select(F.col("id").alias("later"), F.col("set").alias("a")), "later")
    sides = sides.join(sets.select(F.col("id").alias("earlier"), F.col("set").alias("b")), "earlier")
    common = F.size(F.array_intersect("a", "b"))
    return sides.where(100 * common >= PERCENT * (F.size("a") + F.size("b") - common)).select(F.col("later").alias("id")).distinct()


def delivered_before(docs: DataFrame) -> DataFrame:
    """(before), one row: how many later documents of ``docs`` (id, earlier, text) have a near-duplicate among the earlier ones.

    Such documents share a near-duplicate class with an earlier one, but so do
    the ends of a chain. So within each class that has both, equal sets of
    shingles are one, and each later set is compared with one earlier set per
    shared shingle. Only those that match none of them meet the others.
    """
    linked = link_documents(docs, PERCENT, WIDTH, "id", "text").where("n_shingles > 0").select("id", F.col("component_id").alias("class"))
    placed = docs.select("id", "earlier").join(linked, "id")
    mixed = placed.groupBy("class").agg(F.bool_or("earlier").alias("old"), F.bool_and("earlier").alias("only_old")).where("old AND NOT only_old")
    members = placed.join(mixed.select("class"), "class").join(docs.select("id", "text"), "id")
    members = members.select("id", "earlier", "class", set_column(F.col("text"), WIDTH).alias("set"))
    sets = written(members.groupBy("class", "set").agg(F.min("id").alias("id"), F.bool_or("earlier").alias("earlier"), F.count_if(~F.col("earlier")).alias("copies")))

    # Similar sets share one of their smallest members.
    first = F.slice("set", 1, (F.size("set") - F.ceil(F.size("set") * PERCENT / 100) + 1).cast("int"))
    postings = written(sets.select("class", "id", "earlier", F.explode(first).alias("shingle")))
    old = postings.where("earlier").select("class", "shingle", F.col("id").alias("earlier"))
    new = postings.where("NOT earlier").select("class", "shingle", F.col("id").alias("later"))
    tried = written(new.join(old.groupBy("class", "shingle").agg(F.min("earlier").alias("earlier")), ["class", "shingle"]).select("later", "earlier").distinct())
    matched = written(similar_pairs(tried, sets))
    rest = new.join(matched.withColumnRenamed("id", "later"), "later", "left_anti").join(old, ["class", "shingle"]).select("later", "earlier").distinct()
    matched = matched.unionByName(similar_pairs(rest.join(tried, ["later", "earlier"], "left_anti"), sets))
    found = sets.where("earlier").select("copies").unionByName(sets.join(matched, "id", "left_semi").select("copies"))
    return found.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("before"))


def with_a_double(docs: DataFrame) -> DataFrame:
    """(doubles), one row: how many documents of ``docs`` (id, text) have a near-duplicate among the others."""
    sizes = link_documents(docs, PERCENT, WIDTH, "id", "text").where("n_shingles > 0").groupBy("component_id").count()
    return sizes.where("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("doubles"))


def compare_deliveries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(measure, item, earlier_docs, later_docs, earlier_share, later_share) for two tables with text, lang and quality.

    ``language`` and ``quality`` have one row per value in either table; nulls
    are a value. ``near_duplicate`` has the rows ``same_delivery``, documents with
    a near-duplicate among the other documents of their table, and
    ``earlier_delivery``, later documents with one in the earlier table (the
    earlier columns are null). Near-duplicates share 80 percent of their runs of
    five words. Null texts and texts without words have none; repeated rows are
    duplicates of each other. Shares of an empty table are null. Other columns
    don't matter.
    """
    side = lambda docs, is_earlier: docs.select(F.lit(is_earlier).alias("earlier"), comparable(F.col("text")).alias("text"), "lang", "quality")
    docs = written(side(earlier, True).unionByName(side(later, False)).withColumn("id", F.monotonically_increasing_id()))

    counts = [F.count_if("earlier").alias("earlier_docs"), F.count_if(~F.col("earlier")).alias("later_docs")]
    rows = [
        docs.groupBy(F.col(name).cast("string").alias("item")).agg(*counts).select(F.lit(measure).alias("measure"), "item", "earlier_docs", "later_docs")
        for measure, name in (("language", "lang"), ("quality", "quality"))
    ]
    doubles = [written(with_a_double(docs.where(part))).first()["doubles"] for part in ("earlier", "NOT earlier")]
    before = written(delivered_before(docs)).first()["before"]
    near = [("near_duplicate", "same_delivery", *doubles), ("near_duplicate", "earlier_delivery", None, before)]
    rows.append(docs.sparkSession.createDataFrame(near, "measure string, item string, earlier_docs long, later_docs long"))

    total = docs.agg(*counts).first()
    share = lambda name: (F.col(name) / F.lit(total[name] or None).cast("long")).alias(name.replace("docs", "share"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).select("*", share("earlier_docs"), share("later_docs"))


def corpus_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier delivery of documents against the later one."""
    return compare_deliveries(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("docs_earlier", "docs_later")))
