"""Enrichment: one 14-field paper record per feed entry.

Each field depends only on its own row and the two reference tables, so the whole
enrichment is a projection: no shuffle, no Python, and the same plan for batch and
streaming input.  When a reference table is too large to inline, labels and stop
words are applied with joins keyed by a row id instead (``_labels_by_join`` and
``_keywords_by_join``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperflow.functions import fields, text
from paperflow.functions.lookups import MAX_INLINE_ROWS, inline_array, inline_map, lookup
from paperflow.schemas import PAPER_COLUMNS


class Taxonomy:
    """Subject codes and labels, inlined as a map when small enough."""

    def __init__(self, table: DataFrame, limit: int = MAX_INLINE_ROWS):
        self.table = table.select("code", "label")
        self.mapping = inline_map(self.table, "code", "label", limit)

    @property
    def inlined(self) -> bool:
        return self.mapping is not None

    def main_label(self, code: Column) -> Column:
        """Label of the main category, 'Other' for an unknown or null code."""
        return F.coalesce(lookup(self.mapping, code), F.lit("Other"))

    def labels(self, codes: Column) -> Column:
        """Labels of all codes in order; digit-led and unknown codes give nothing."""
        kept = F.filter(codes, lambda c: c.isNotNull() & ~fields.starts_with_digit(c))
        return F.array_compact(F.transform(kept, lambda c: lookup(self.mapping, c)))


class StopWords:
    """Stop-word list, inlined as an array literal when small enough."""

    def __init__(self, table: DataFrame, limit: int = MAX_INLINE_ROWS):
        self.table = table.select(F.col("word"))
        self.words = inline_array(self.table, "word", limit)

    @property
    def inlined(self) -> bool:
        return self.words is not None


def with_categories(entries: DataFrame) -> DataFrame:
    """Add ``categories`` (tag terms) and ``main_category`` to entries."""
    return (entries
            .withColumn("categories", fields.category_codes("tags"))
            .withColumn("main_category", fields.main_category("categories")))


def with_main_label(entries: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``human_readable_main_category`` to entries that carry ``main_category``."""
    if taxonomy.inlined:
        return entries.withColumn("human_readable_main_category",
                                  taxonomy.main_label(F.col("main_category")))
    codes = taxonomy.table.select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    return (entries.join(codes, entries["main_category"] == codes["_code"], "left")
            .withColumn("human_readable_main_category", F.coalesce("_label", F.lit("Other")))
            .drop("_code", "_label"))


def enrich(entries: DataFrame, taxonomy: Taxonomy, stop_words: StopWords,
           extra: list[str] | None = None, only: list[str] | None = None) -> DataFrame:
    """The paper record of every entry, row count kept.

    ``only`` names the record fields to build; the columns that others need are not read.
    ``extra`` names entry columns carried along after the 14 record fields
    (for example ``fetched_at`` or ``feed``).
    """
    extra, built = list(extra or []), list(only or PAPER_COLUMNS)
    year, month, day = fields.published_parts("published")
    staged = with_categories(entries).select(
        fields.paper_key("id").alias("key"),
        F.col("title"),
        fields.first_version("updated", "published").alias("isVersionOne"),
        year.alias("published_year"),
        month.alias("published_month"),
        day.alias("published_day"),
        fields.first_author("authors").alias("first_author"),
        fields.page_count("comment").alias("page_num"),
        F.col("main_category"),
        F.col("categories"),
        F.col("summary").alias("abstract"),
        *extra,
    )
    if taxonomy.inlined:
        labelled = (staged
                    .withColumn("human_readable_main_category", taxonomy.main_label(F.col("main_category")))
                    .withColumn("human_readable_categories", taxonomy.labels(F.col("categories"))))
    else:
        labelled = with_main_label(staged, taxonomy)
        if "human_readable_categories" in built:
            labelled = _labels_by_join(labelled, taxonomy)
    if "keywords" not in built:
        done = labelled
    elif stop_words.inlined:
        done = labelled.withColumn("keywords", text.keywords("title", "abstract", stop_words.words))
    else:
        done = _keywords_by_join(labelled, stop_words)
    # The record leaves through a one-row generator: filters that callers put on its
    # fields (page_num > 0, a label, non-empty keywords) then stay above it instead
    # of being pushed into the scan with a second copy of the field expressions.
    return done.select(F.inline(F.array(F.struct(*built, *extra))))


def _labels_by_join(papers: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Category labels through a join with the taxonomy, for taxonomies too big to inline.

    Labels depend only on the category list, so each distinct list is labelled once,
    keyed by its digest, and the labels are joined back on that digest: no row ids,
    and the same answer however often a stage is recomputed.
    """
    digest = F.sha2(F.to_json(F.struct("categories")), 256)
    rows = papers.withColumn("_cats_key", digest)
    lists = rows.select("_cats_key", "categories").dropDuplicates(["_cats_key"])
    codes = (lists.select("_cats_key", F.posexplode("categories").alias("_pos", "_code"))
             .where(~fields.starts_with_digit(F.col("_code"))))
    tax = taxonomy.table.select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    labels = (codes.join(tax, "_code")
              .groupBy("_cats_key")
              .agg(F.array_sort(F.collect_list(F.struct("_pos", "_label"))).alias("_pairs"))
              .select("_cats_key", F.transform("_pairs", lambda p: p["_label"]).alias("_labels")))
    return (rows.join(labels, "_cats_key", "left")
            .withColumn("human_readable_categories", F.coalesce("_labels", F.array().cast("array<string>")))
            .drop("_cats_key", "_labels"))


def _keywords_by_join(papers: DataFrame, stop_words: StopWords) -> DataFrame:
    """Keywords through an anti-join with the stop words, for lists too big to inline.

    Keywords depend only on title and abstract, so each distinct pair is handled once,
    keyed by its digest, and joined back on that digest.
    """
    digest = F.sha2(F.to_json(F.struct("title", "abstract")), 256)
    rows = papers.withColumn("_text_key", digest)
    texts = rows.select("_text_key", "title", "abstract").dropDuplicates(["_text_key"])
    shared = texts.select("_text_key", F.explode(text.common_tokens("title", "abstract")).alias("word"))
    kept = (shared.join(stop_words.table, "word", "left_anti")
            .groupBy("_text_key").agg(F.array_sort(F.collect_set("word")).alias("_kw")))
    return (rows.join(kept, "_text_key", "left")
            .withColumn("keywords", F.coalesce("_kw", F.array().cast("array<string>")))
            .drop("_text_key", "_kw"))
