"""Per-entry fields: one output row per entries row, repeats included.

Each query is a projection over the entries table (plus the inlined taxonomy or stop
words), so it runs as a single map-only stage that scans only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperflow.functions import fields, text
from paperflow.sources import tables
from paperflow.operators.enrich import with_categories, with_main_label
from paperflow.plans.common import (ENRICHED_ENTRIES_CTE, PAPER_SELECT, SQL_ASCII_SPACE, SQL_PAGE_RE,
                                    enriched_entries, load_entries, load_stop_words, load_taxonomy)


def paper_id(spark: SparkSession, folder: str) -> DataFrame:
    """Paper id of every entry: the text after the last '/abs/', version suffix kept."""
    return load_entries(spark, folder, ["id"]).select("id", fields.paper_key("id").alias("key"))


PAPER_ID_SQL = "SELECT id, string_split(id, '/abs/')[-1] AS key FROM entries"


def first_version(spark: SparkSession, folder: str) -> DataFrame:
    """Flag entries whose updated text equals their published text."""
    return load_entries(spark, folder, ["id", "published", "updated"]).select(
        "id", "published", "updated", fields.first_version("updated", "published").alias("isVersionOne"))


FIRST_VERSION_SQL = "SELECT id, published, updated, updated = published AS isVersionOne FROM entries"


def published_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of publication as written, without time-zone conversion."""
    year, month, day = fields.published_parts("published")
    return load_entries(spark, folder, ["id", "published"]).select(
        "id", "published", year.alias("published_year"), month.alias("published_month"),
        day.alias("published_day"))


PUBLISHED_PARTS_SQL = f"""
WITH {ENRICHED_ENTRIES_CTE}
SELECT id, published, published_year, published_month, published_day FROM papers
"""


def first_author(spark: SparkSession, folder: str) -> DataFrame:
    """The first listed author of every entry."""
    return load_entries(spark, folder, ["id", "authors"]).select(
        "id", fields.first_author("authors").alias("first_author"))


FIRST_AUTHOR_SQL = "SELECT id, authors[1] AS first_author FROM entries"


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Page count parsed from the author comment, or -1."""
    return load_entries(spark, folder, ["id", "comment"]).select(
        "id", "comment", fields.page_count("comment").alias("page_num"))


PAGE_COUNT_SQL = f"""
SELECT id, comment,
       coalesce(TRY_CAST(nullif(regexp_extract(comment, '{SQL_PAGE_RE}', 1), '') AS INTEGER), -1) AS page_num
FROM entries
"""


def figure_count(spark: SparkSession, folder: str) -> DataFrame:
    """Figure count written between 'pages,' and 'figure' in the comment, else null."""
    return load_entries(spark, folder, ["id", "comment"]).select(
        "id", "comment", fields.figure_count("comment").alias("figure_num"))


FIGURE_COUNT_SQL = f"""
SELECT id, comment,
  TRY_CAST(nullif(regexp_extract(regexp_extract(comment, '(?s)pages,(.*?)figure', 1),
    '^{SQL_ASCII_SPACE}*([+-]?[0-9]+){SQL_ASCII_SPACE}*$', 1), '') AS INTEGER) AS figure_num
FROM entries
"""


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes of every entry in feed order."""
    return load_entries(spark, folder, ["id", "tags"]).select(
        "id", fields.category_codes("tags").alias("categories"))


CATEGORY_CODES_SQL = f"""
WITH {ENRICHED_ENTRIES_CTE}
SELECT id, categories FROM papers
"""


def main_category(spark: SparkSession, folder: str) -> DataFrame:
    """Main category: first code up to its first dot, or 'Other'."""
    return with_categories(load_entries(spark, folder, ["id", "tags"])).select("id", "main_category")


MAIN_CATEGORY_SQL = f"""
WITH {ENRICHED_ENTRIES_CTE}
SELECT id, main_category FROM papers
"""


def main_category_label(spark: SparkSession, folder: str) -> DataFrame:
    """Human-readable label of the main category, or 'Other'."""
    taxonomy = load_taxonomy(spark, folder)
    staged = with_categories(load_entries(spark, folder, ["id", "tags"]))
    return with_main_label(staged, taxonomy).select("id", "main_category", "human_readable_main_category")


MAIN_CATEGORY_LABEL_SQL = f"""
WITH {ENRICHED_ENTRIES_CTE}
SELECT id, main_category, human_readable_main_category FROM papers
"""


def category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of all category codes in order, skipping unknown and digit-led codes."""
    return enriched_entries(spark, folder, ["id"], only=["human_readable_categories"])


CATEGORY_LABELS_SQL = f"""
WITH {ENRICHED_ENTRIES_CTE}
SELECT id, human_readable_categories FROM papers
"""


def keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words of both title and abstract, minus stop words, sorted."""
    stops = load_stop_words(spark, folder)
    entries = tables.spread(load_entries(spark, folder, ["id", "title", "summary"]))
    if stops.inlined:
        return entries.select("id", text.keywords("title", "summary", stops.words).alias("keywords"))
    return enriched_entries(spark, folder, ["id"]).select("id", "keywords")


KEYWORDS_SQL = f"""
WITH {ENRICHED_ENTRIES_CTE}
SELECT id, keywords FROM papers
"""


def enrich_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed entry enriched into the 14-field paper record."""
    return enriched_entries(spark, folder)


ENRICH_ENTRIES_SQL = f"""
WITH {ENRICHED_ENTRIES_CTE}
SELECT {PAPER_SELECT} FROM papers
"""
