"""Shared loading for the query plans, and SQL fragments for their reference queries.

The reference queries are DuckDB SQL over the landed tables registered as views under
their table names.  They restate each query's definition independently of the Spark
plan and serve as its test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperflow.operators.enrich import StopWords, Taxonomy, enrich
from paperflow.sources import tables

# Entry columns the enrichment reads.
ENTRY_FIELDS = ["id", "title", "summary", "published", "updated", "authors", "comment", "tags"]


def load_entries(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return tables.entries(spark, folder, columns)


def load_taxonomy(spark: SparkSession, folder: str) -> Taxonomy:
    return Taxonomy(tables.taxonomy(spark, folder))


def load_stop_words(spark: SparkSession, folder: str) -> StopWords:
    return StopWords(tables.stop_words(spark, folder))


def enriched_entries(spark: SparkSession, folder: str, extra: list[str] | None = None,
                     only: list[str] | None = None) -> DataFrame:
    """Every entries row enriched into its paper record (or the fields ``only`` names), plus
    ``extra`` entry columns."""
    extra = list(extra or [])
    cols = list(dict.fromkeys(ENTRY_FIELDS + extra))
    return enrich(tables.spread(load_entries(spark, folder, cols)), load_taxonomy(spark, folder),
                  load_stop_words(spark, folder), extra, only)


# --- DuckDB fragments -----------------------------------------------------------------

# Token white space (see paperflow.functions.text.UNICODE_SPACE) in RE2 syntax.
SQL_SPACE = (r"[ \t\n\v\f\r\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
             r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
SQL_ASCII_SPACE = r"[ \t\n\v\f\r]"
SQL_PAGE_RE = rf"^{SQL_ASCII_SPACE}*([+-]?[0-9]+){SQL_ASCII_SPACE}*(pages|$)"


def sql_tokens(expr: str) -> str:
    """DuckDB expression: tokens of a text split on runs of white space."""
    return (f"list_filter(regexp_split_to_array(coalesce({expr}, ''), '{SQL_SPACE}+'), "
            f"lambda x: x <> '')")


# Enriched entries as DuckDB CTEs ending in ``papers``: the 14 record fields plus the
# entry columns id, feed, fetched_at, published, updated, authors, comment, tags.
ENRICHED_ENTRIES_CTE = f"""
tax AS (SELECT map(list(code), list(label)) AS m FROM taxonomy),
stops AS (SELECT list(word) AS sw FROM stop_words),
e1 AS (
  SELECT *,
    list_filter(list_transform(coalesce(tags, []), lambda t: t.term),
                lambda x: x IS NOT NULL AND x <> '') AS cats,
    split_part(published, 'T', 1) AS dtext,
    {sql_tokens('title')} AS ttoks,
    {sql_tokens('summary')} AS stoks
  FROM entries),
e2 AS (
  SELECT *,
    regexp_full_match(dtext, '[0-9]+-[0-9]+-[0-9]+') AS dok,
    TRY_CAST(split_part(dtext, '-', 1) AS INTEGER) AS y,
    TRY_CAST(split_part(dtext, '-', 2) AS INTEGER) AS mo,
    TRY_CAST(split_part(dtext, '-', 3) AS INTEGER) AS dd,
    coalesce(split_part(cats[1], '.', 1), 'Other') AS maincat
  FROM e1),
papers AS (
  SELECT
    string_split(id, '/abs/')[-1] AS key,
    title,
    updated = published AS isVersionOne,
    CASE WHEN dok AND y IS NOT NULL AND mo IS NOT NULL AND dd IS NOT NULL THEN y END AS published_year,
    CASE WHEN dok AND y IS NOT NULL AND mo IS NOT NULL AND dd IS NOT NULL THEN mo END AS published_month,
    CASE WHEN dok AND y IS NOT NULL AND mo IS NOT NULL AND dd IS NOT NULL THEN dd END AS published_day,
    authors[1] AS first_author,
    coalesce(TRY_CAST(nullif(regexp_extract(comment, '{SQL_PAGE_RE}', 1), '') AS INTEGER), -1) AS page_num,
    maincat AS main_category,
    cats AS categories,
    coalesce(tax.m[maincat], 'Other') AS human_readable_main_category,
    list_filter(list_transform(list_filter(cats, lambda c: NOT regexp_matches(c, '^[0-9]')),
                               lambda c: tax.m[c]), lambda x: x IS NOT NULL) AS human_readable_categories,
    summary AS abstract,
    list_sort(list_filter(list_intersect(ttoks, stoks), lambda w: NOT list_contains(stops.sw, w))) AS keywords,
    id, feed, fetched_at, published, updated, authors, comment, tags
  FROM e2, tax, stops)
"""

PAPER_SELECT = ("key, title, isVersionOne, published_year, published_month, published_day, "
                "first_author, page_num, main_category, categories, human_readable_main_category, "
                "human_readable_categories, abstract, keywords")
