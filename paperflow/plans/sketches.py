"""Approximate reports: distinct authors, page-count quantiles, top keywords.

Distinct authors use a mergeable HLL sketch per label, so daily sketches can be
stored and unioned instead of rescanning history.  Quantiles use Spark's
percentile_approx with a fine accuracy, exact for small groups.  Top keywords are
counted exactly in two aggregation steps and cut to the fifty largest with a
distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.plans.common import ENRICHED_ENTRIES_CTE, enriched_entries
from paperflow.plans.entry_reports import _author_rows, _distinct_keys

LABEL = "human_readable_main_category"

# HLL sketch size: 2^14 registers, about 0.8% relative standard error; groups with few
# distinct values stay in the sketch's exact list mode.
HLL_LG_K = 14

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct normalised author names per label, with exact distinct papers."""
    a = _author_rows(spark, folder, with_label=True)
    sketches = a.groupBy(LABEL).agg(F.hll_sketch_agg("author", HLL_LG_K).alias("sketch"))
    estimates = sketches.select(LABEL, F.hll_sketch_estimate("sketch").cast("double").alias("authors_estimate"))
    papers = _distinct_keys(enriched_entries(spark, folder, only=["key", LABEL]), [LABEL])
    return estimates.join(papers, LABEL, "full_outer").select(
        LABEL, F.coalesce("authors_estimate", F.lit(0.0)).alias("authors_estimate"),
        F.coalesce("papers", F.lit(0)).cast("bigint").alias("papers"))


def approx_page_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of positive page counts per label."""
    p = (enriched_entries(spark, folder, only=["key", LABEL, "page_num"]).where(F.col("page_num") > 0)
         .select("key", LABEL, "page_num").distinct())
    q = p.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("page_num", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return q.select(LABEL, "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"))


def approx_top_keywords(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` keywords held by most distinct papers, with their paper counts."""
    p = enriched_entries(spark, folder, only=["key", "keywords"]).select("key", F.explode("keywords").alias("keyword"))
    counts = _distinct_keys(p, ["keyword"])
    return (counts.orderBy(F.desc("papers"), F.asc("keyword")).limit(k)
            .select("keyword", F.col("papers").cast("bigint").alias("estimate")))


# DuckDB check of approx_top_keywords: the answer is exact, so SQL states it fully.
APPROX_TOP_KEYWORDS_SQL = f"""
WITH {ENRICHED_ENTRIES_CTE},
k AS (SELECT DISTINCT key, unnest(keywords) AS keyword FROM papers)
SELECT keyword, count(*) AS estimate FROM k GROUP BY keyword
ORDER BY estimate DESC, keyword LIMIT 50
"""
