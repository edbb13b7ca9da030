"""The papers most related to each paper by the keywords they share, rare keywords counting more.

Papers that share a certain combination of keywords are equally good as far as that combination goes, so
a few of them stand for all.  Each distinct keyword list looks up the few that stand for each combination of its
keywords; the best of these are the best there are.  No two papers are paired because of a common
keyword alone, however many papers have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# All combinations are formed of so many of a list's rarest keywords; others are looked up one by one.
COMBINED = 8


def _combinations(words: Column) -> Column:
    """Keys of the combinations of the keywords in ``words``, rarest first."""
    rare = F.slice(words, 1, COMBINED)
    chosen = F.transform(F.sequence(F.lit(1), F.pow(F.lit(2), F.size(rare)).cast("int") - 1),
                         lambda n: F.filter(rare, lambda w, k: F.getbit(n, k) == 1))
    others = F.transform(F.slice(words, COMBINED + 1, F.greatest(F.size(words) - COMBINED, F.lit(0))), lambda w: F.array(w))
    return F.transform(F.concat(chosen, others), lambda part: F.xxhash64(part))


def _few(rows: DataFrame, per: str, count: int) -> DataFrame:
    """At most ``count`` rows for each value of ``per``, of different papers as far as possible."""
    versions = Window.partitionBy(per, "base").orderBy("id")
    first = Window.partitionBy(per).orderBy("version", F.xxhash64("id"), "id")
    return (rows.withColumn("version", F.row_number().over(versions)).withColumn("n", F.row_number().over(first))
            .where(F.col("n") <= count).drop("version", "n"))


def related(papers: DataFrame, top: int = 10) -> DataFrame:
    """(id, related_id, similarity) of the ``top`` papers most related to each of ``papers`` (id, base, keywords).

    The similarity is the sum of ln(1 + papers / papers with the keyword) over the shared keywords.  Papers of one
    ``base`` are versions of each other and not related.  Among equal similarities any are taken.  The
    result is exact for papers with up to COMBINED keywords and few versions, and else close to it.
    """
    words = F.array_sort(F.array_distinct(F.filter("keywords", lambda w: w.isNotNull())))
    listed = papers.select("id", "base", words.alias("words")).where(F.size("words") > 0).withColumn("list", F.sha2(F.to_json("words"), 256))
    total = papers.count()
    held = listed.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + F.lit(total) / F.col("n"))
    # A list is no longer than the keywords of one paper.
    lists = (listed.select("list", "words").distinct().select("list", F.explode("words").alias("word")).join(held, "word")
             .groupBy("list").agg(F.sort_array(F.collect_list(F.struct(weight.alias("weight"), "word")), asc=False).alias("weighed"))
             .withColumn("key", F.explode(_combinations(F.col("weighed.word")))))
    spare = 2 * top
    standing = _few(_few(listed, "list", spare).join(lists.select("list", "key"), "list"), "key", spare)
    shared = F.filter("weighed", lambda w: F.array_contains("words", w["word"]))
    similarity = F.aggregate(shared, F.lit(0.0), lambda total, w: total + w["weight"])
    found = (lists.join(standing.select("key", F.col("id").alias("related_id"), F.col("base").alias("related_base"), "words"), "key")
             .select("list", "related_id", "related_base", similarity.alias("similarity")).where("similarity > 0").distinct())
    best = Window.partitionBy("list").orderBy(F.desc("similarity"), "related_id")
    kept = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= 2 * spare).drop("n")
    own = Window.partitionBy("id").orderBy(F.desc("similarity"), "related_id")
    return (listed.select("id", "base", "list").distinct().join(kept, "list").where(~F.col("base").eqNullSafe(F.col("related_base")))
            .withColumn("n", F.row_number().over(own)).where(F.col("n") <= top).select("id", "related_id", "similarity"))
