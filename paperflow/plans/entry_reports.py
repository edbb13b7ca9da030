"""Reports over the enriched entries: subject usage, page counts, versions, authors, keywords.

Counts of distinct papers are taken in two steps -- first one row per (group, key),
then a count per group -- so a hot subject or author is reduced on the map side
before each shuffle.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperflow.functions import fields, text
from paperflow.functions.digest import row_digest
from paperflow.functions.lookups import lookup
from paperflow.operators.enrich import with_categories, with_main_label
from paperflow.operators.topk import top_k
from paperflow.plans.common import (ENRICHED_ENTRIES_CTE, SQL_SPACE, enriched_entries, load_entries,
                                    load_taxonomy, sql_tokens)
from paperflow.operators.upsert import upsert_snapshot
from paperflow.schemas import PAPER_COLUMNS
from paperflow.session import run_folder
from paperflow.sources import tables

LABEL = "human_readable_main_category"


def _distinct_keys(df: DataFrame, group: list[str], flags: dict | None = None) -> DataFrame:
    """Per group: ``papers`` (distinct keys) and, for each flag, distinct keys where it holds."""
    flags = flags or {}
    if not flags:
        return df.select(*group, "key").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("papers"))
    per_key = df.groupBy(*group, "key").agg(*[F.max(c.cast("int")).alias(n) for n, c in flags.items()])
    return per_key.groupBy(*group).agg(F.count(F.lit(1)).alias("papers"),
                                       *[F.sum(n).cast("bigint").alias(n) for n in flags])


# --- subjects --------------------------------------------------------------------------

def _code_usage(spark: SparkSession, folder: str) -> DataFrame:
    e = with_categories(load_entries(spark, folder, ["id", "tags"]))
    return e.select(fields.paper_key("id").alias("key"), F.posexplode("categories").alias("pos", "code"))


def unknown_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes the taxonomy does not know, with papers using them at all and first."""
    taxonomy = load_taxonomy(spark, folder)
    usage = _code_usage(spark, folder)
    if taxonomy.inlined:
        unknown = usage.where(lookup(taxonomy.mapping, F.col("code")).isNull())
    else:
        unknown = usage.join(taxonomy.table.select("code"), "code", "left_anti")
    counted = _distinct_keys(unknown, ["code"], {"as_main": F.col("pos") == 0})
    return counted.select("code", "papers", "as_main",
                          fields.starts_with_digit(F.col("code")).alias("digit_start"))


def taxonomy_usage(spark: SparkSession, folder: str) -> DataFrame:
    """For every taxonomy code: papers listing it, and papers listing it first."""
    taxonomy = load_taxonomy(spark, folder)
    usage = _code_usage(spark, folder)
    if taxonomy.inlined:
        usage = usage.where(lookup(taxonomy.mapping, F.col("code")).isNotNull())
    counted = _distinct_keys(usage, ["code"], {"primary": F.col("pos") == 0})
    return (taxonomy.table.join(counted, "code", "left")
            .select("code", "label", F.coalesce("papers", F.lit(0)).cast("bigint").alias("papers"),
                    F.coalesce("primary", F.lit(0)).cast("bigint").alias("primary")))


def first_version_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct paper keys per label that are first versions."""
    p = enriched_entries(spark, folder, only=["key", LABEL, "isVersionOne"])
    c = _distinct_keys(p, [LABEL], {"first_versions": F.coalesce(F.col("isVersionOne"), F.lit(False))})
    return c.select(LABEL, "papers", "first_versions", (F.col("first_versions") / F.col("papers")).alias("share"))


def cross_listing_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of papers per label listed under two or more distinct category codes."""
    p = enriched_entries(spark, folder, only=["key", LABEL, "categories"])
    c = _distinct_keys(p, [LABEL], {"cross_listed": F.size(F.array_distinct("categories")) >= 2})
    return c.select(LABEL, "papers", "cross_listed", (F.col("cross_listed") / F.col("papers")).alias("share"))


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Papers carrying each unordered pair of distinct subject labels together."""
    p = enriched_entries(spark, folder, only=["key", "human_readable_categories"])
    labels = F.array_sort(F.array_distinct("human_readable_categories"))
    staged = p.select("key", labels.alias("l"))
    n = F.size("l")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1))),
        lambda i: F.transform(F.slice("l", i + 2, F.greatest(n - i - 1, F.lit(1))),
                              lambda b: F.struct(F.get("l", i).alias("a"), b.alias("b")))))
    exploded = (staged.where(n >= 2).select("key", F.explode(pairs).alias("p"))
                .select("key", F.col("p.a").alias("label_a"), F.col("p.b").alias("label_b")))
    return _distinct_keys(exploded, ["label_a", "label_b"])


def papers_per_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct papers per label and publication year and month."""
    p = enriched_entries(spark, folder, only=["key", LABEL, "published_year", "published_month"])
    return _distinct_keys(p, [LABEL, "published_year", "published_month"])


# --- page counts -----------------------------------------------------------------------

def page_bucket(page_num) -> F.Column:
    return (F.when(page_num <= 0, "unknown").when(page_num <= 4, "1-4").when(page_num <= 9, "5-9")
            .when(page_num <= 19, "10-19").when(page_num <= 49, "20-49").otherwise("50+"))


def page_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct papers per label and page-count bucket, unknown counts included."""
    p = enriched_entries(spark, folder, only=["key", LABEL, "page_num"]).withColumn("bucket", page_bucket(F.col("page_num")))
    return _distinct_keys(p, [LABEL, "bucket"])


def page_count_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, rows with a comment, and rows whose comment yields a page count."""
    e = load_entries(spark, folder, ["feed", "comment"])
    parsed = fields.page_count("comment") != -1
    c = e.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"),
                              F.count("comment").alias("with_comment"),
                              F.count(F.when(parsed, 1)).alias("parsed"))
    share = F.when(F.col("with_comment") > 0, F.col("parsed") / F.col("with_comment"))
    return c.select("feed", "rows", "with_comment", "parsed", share.alias("share"))


def avg_pages_per_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and greatest positive page count per label and publication year."""
    p = (enriched_entries(spark, folder, only=["key", LABEL, "published_year", "page_num"]).where(F.col("page_num") > 0)
         .select("key", LABEL, "published_year", "page_num").distinct())
    return p.groupBy(LABEL, "published_year").agg(
        F.count(F.lit(1)).alias("papers"), F.avg("page_num").alias("avg_pages"), F.max("page_num").alias("max_pages"))


# --- entries as landed -----------------------------------------------------------------

def entry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Entry ids landed more than once: rows, distinct rows, fetches and feeds."""
    e = load_entries(spark, folder)
    narrow = e.select("id", "fetched_at", "feed", row_digest(e).alias("digest"))
    per_row = narrow.groupBy("id", "digest").agg(F.count(F.lit(1)).alias("n"),
                                                  F.first("fetched_at").alias("fetched_at"),
                                                  F.first("feed").alias("feed"))
    per_id = per_row.groupBy("id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("fetched_at").alias("fetches"), F.count_distinct("feed").alias("feeds"))
    return per_id.where(F.col("rows") > 1).select("id", F.col("rows").cast("bigint"), "distinct_rows",
                                                  "fetches", "feeds")


PROBLEMS = ["no_title", "no_summary", "no_authors", "bad_published", "no_tags", "empty_tag"]


def entry_problems(entries: DataFrame) -> F.Column:
    """Names of the problems of an entry row, in a fixed order; empty when it is clean."""
    year, _, _ = fields.published_parts("published")
    checks = {
        "no_title": text.is_blank("title"),
        "no_summary": F.col("summary").isNull() | (F.col("summary") == ""),
        "no_authors": F.coalesce(F.size("authors") <= 0, F.lit(True)),
        "bad_published": year.isNull(),
        "no_tags": F.size(fields.category_codes("tags")) == 0,
        "empty_tag": F.coalesce(F.exists("tags", lambda t: t.isNull() | t["term"].isNull() | (t["term"] == "")),
                                F.lit(False)),
    }
    flagged = F.array(*[F.when(checks[name], F.lit(name)) for name in PROBLEMS])
    return F.array_compact(flagged)


def invalid_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry row with missing or malformed fields, and the problems found."""
    e = load_entries(spark, folder, ["id", "title", "summary", "published", "authors", "tags", "fetched_at"])
    return (e.select("id", "fetched_at", entry_problems(e).alias("problems"))
            .where(F.size("problems") > 0))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from an entry's last update to its fetch, per feed and label."""
    taxonomy = load_taxonomy(spark, folder)
    landed = load_entries(spark, folder)
    # Distinct rows, compared by digest; only the columns the report reads travel.
    e = (landed.select("feed", "fetched_at", "updated", "tags", row_digest(landed).alias("digest"))
         .dropDuplicates(["digest"]))
    lag = (F.unix_micros("fetched_at") - F.unix_micros(fields.iso_instant("updated"))) / 3.6e9
    staged = with_main_label(with_categories(e), taxonomy).select("feed", LABEL, lag.alias("lag"))
    return (staged.where(F.col("lag").isNotNull()).groupBy("feed", LABEL)
            .agg(F.count(F.lit(1)).alias("rows"), F.min("lag").alias("min_lag_hours"),
                 F.avg("lag").alias("mean_lag_hours"), F.max("lag").alias("max_lag_hours")))


def abstract_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Abstract length in words per label: papers, empty abstracts, mean and maximum."""
    p = enriched_entries(spark, folder, only=["key", LABEL, "abstract"])
    # Distinct (key, label, abstract) by a digest of the abstract, carrying its length.
    staged = p.select("key", LABEL, F.sha2("abstract", 256).alias("digest"),
                      text.word_count("abstract").alias("words"))
    combos = staged.groupBy("key", LABEL, "digest").agg(F.first("words").alias("words"))
    return combos.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("papers"), F.count(F.when(F.col("words") == 0, 1)).alias("empty"),
        F.avg("words").alias("mean_words"), F.max("words").cast("bigint").alias("max_words"))


def fetch_rate_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids and first-seen ids per feed and UTC hour of fetch."""
    e = load_entries(spark, folder, ["id", "feed", "fetched_at"])
    per = (e.groupBy("id", "feed", fields.epoch_floor("fetched_at", 3600).alias("hour"))
           .agg(F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("first")))
    first_ever = F.min("first").over(Window.partitionBy("id"))
    flagged = per.withColumn("is_new", (F.col("first") == first_ever).cast("int"))
    return flagged.groupBy("feed", "hour").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("is_new").cast("bigint").alias("new_ids"))


# --- versions --------------------------------------------------------------------------

def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per paper without its version suffix: versions seen, newest version and its key."""
    e = load_entries(spark, folder, ["id", "fetched_at"])
    k = e.select(fields.paper_key("id").alias("key"), "fetched_at")
    staged = k.select("key", "fetched_at", fields.base_id("key").alias("base_id"),
                      fields.version_number("key").alias("version"))
    per_key = staged.groupBy("base_id", "key").agg(F.first("version").alias("version"),
                                                  F.count_distinct("fetched_at").alias("fetches"))
    return per_key.groupBy("base_id").agg(
        F.count_distinct("version").alias("versions"),
        F.max("version").alias("latest_version"),
        F.max_by("key", F.when(F.col("version").isNotNull(), F.struct("version", "key"))).alias("latest_key"),
        F.sum("fetches").cast("bigint").alias("fetches"))


def revision_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between first submission and a later version, per label."""
    p = enriched_entries(spark, folder, ["published", "updated"], only=["key", LABEL])
    staged = (p.where(fields.version_number("key") >= 2)
              .select("key", LABEL, "published", "updated").distinct()
              .select(LABEL, fields.iso_instant("published").alias("pub"), fields.iso_instant("updated").alias("upd"))
              .where(F.col("pub").isNotNull() & F.col("upd").isNotNull()))
    lag = (F.unix_micros("upd") - F.unix_micros("pub")) / 8.64e10
    return staged.groupBy(LABEL).agg(F.count(F.lit(1)).alias("revisions"),
                                     F.avg(lag).alias("mean_lag_days"), F.max(lag).alias("max_lag_days"))


# --- authors and keywords --------------------------------------------------------------

def _author_rows(spark: SparkSession, folder: str, with_label: bool = False) -> DataFrame:
    """(key, [label], name, pos) for every normalised, non-empty author name."""
    cols = ["id", "authors"] + (["tags"] if with_label else [])
    e = tables.spread(load_entries(spark, folder, cols))
    if with_label:
        e = with_main_label(with_categories(e), load_taxonomy(spark, folder))
    keep = [LABEL] if with_label else []
    exploded = e.select(fields.paper_key("id").alias("key"), *keep,
                        F.posexplode(F.coalesce("authors", F.array().cast("array<string>"))).alias("pos", "raw"))
    return (exploded.select("key", *keep, "pos", text.normalise_name("raw").alias("author"))
            .where(F.col("author").isNotNull()))


def author_paper_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct papers per author name, and how many list the author first."""
    a = _author_rows(spark, folder)
    c = _distinct_keys(a, ["author"], {"first_author_papers": F.col("pos") == 0})
    return c.select("author", "papers", "first_author_papers")


def top_authors_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten authors with most distinct papers in each label."""
    a = _author_rows(spark, folder, with_label=True)
    c = _distinct_keys(a, [LABEL, "author"])
    return top_k(c, [LABEL], [F.desc("papers"), F.asc("author")], 10).select(
        LABEL, F.col("rank").cast("int"), "author", "papers")


def _keyword_rows(spark: SparkSession, folder: str, extra: list[str]) -> DataFrame:
    p = enriched_entries(spark, folder, only=["key", *extra, "keywords"])
    return p.select("key", *extra, F.explode("keywords").alias("keyword"))


def top_keywords_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent keywords of each label, counted in distinct papers."""
    c = _distinct_keys(_keyword_rows(spark, folder, [LABEL]), [LABEL, "keyword"])
    return top_k(c, [LABEL], [F.desc("papers"), F.asc("keyword")], 20).select(
        LABEL, F.col("rank").cast("int"), "keyword", "papers")


def keyword_trends_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct papers per keyword and publication year."""
    return _distinct_keys(_keyword_rows(spark, folder, ["published_year"]), ["keyword", "published_year"])


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Author names written in several ways that differ only in white space or case."""
    e = tables.spread(load_entries(spark, folder, ["authors"])).where(F.col("authors").isNotNull())
    named = F.filter("authors", lambda a: a.isNotNull())
    canon = F.transform(named, lambda a: F.lower(F.regexp_replace(
        F.regexp_replace(a, f"^{text.UNICODE_SPACE}+|{text.UNICODE_SPACE}+$", ""), text.UNICODE_SPACE + "+", " ")))
    staged = e.select(named.alias("names"), canon.alias("canons"))
    exploded = staged.select(F.posexplode(F.arrays_zip("names", "canons")).alias("pos", "z"), "canons")
    # Count each row once per canonical form: only at the form's first position in the row.
    rows = exploded.select(F.col("z.names").alias("variant"), F.col("z.canons").alias("canonical"),
                           (F.array_position("canons", F.col("z.canons")) == F.col("pos") + 1).cast("int").alias("first"))
    agg = rows.groupBy("canonical").agg(F.array_sort(F.collect_set("variant")).alias("variants"),
                                        F.sum("first").cast("bigint").alias("rows"))
    return agg.where(F.size("variants") >= 2)


# --- paper table from entries ----------------------------------------------------------

def latest_fetch_per_key(papers: DataFrame) -> DataFrame:
    """One record per key: the one fetched last; ties broken by the greatest record."""
    record = [c for c in PAPER_COLUMNS[1:]]
    best = papers.groupBy("key").agg(F.max(F.struct("fetched_at", *record)).alias("best"))
    return best.select(F.col("key").alias("_id"), *[F.col(f"best.{c}").alias(c) for c in record])


def entries_to_paper_store(spark: SparkSession, folder: str) -> DataFrame:
    """The paper table built from the entries: one row per key, latest fetch winning.

    Runs the upsert job into a fresh table below the checkpoint folder and returns
    the table it wrote.
    """
    return run_entries_to_paper_store(spark, folder, run_folder(spark, "entries_to_paper_store"))


def run_entries_to_paper_store(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Upsert the enriched entries into the paper table at ``table``, keyed by ``_id``.

    The table keeps each row's fetch time, so a later load only replaces a paper with a
    newer fetch; loading the same entries again leaves the rows unchanged.
    """
    papers = enriched_entries(spark, folder, ["fetched_at"])
    record = PAPER_COLUMNS[1:]
    updates = papers.select(F.col("key").alias("_id"), "fetched_at", *record)
    return upsert_snapshot(spark, updates, table).select("_id", *record)


def run_entry_validation(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Write every entry row with problems to the quarantine table; entries stay as landed."""
    invalid_entries(spark, folder).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def entry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Entry rows with problems, written to a quarantine table and read back from it."""
    return run_entry_validation(spark, folder, run_folder(spark, "entry_validation") + "/quarantine")


# --- DuckDB reference queries ----------------------------------------------------------

_E = f"WITH {ENRICHED_ENTRIES_CTE}"

UNKNOWN_CATEGORY_CODES_SQL = f"""{_E},
usage AS (SELECT key, unnest(categories) AS code, generate_subscripts(categories, 1) AS pos FROM papers)
SELECT code, count(DISTINCT key) AS papers, count(DISTINCT key) FILTER (WHERE pos = 1) AS as_main,
       regexp_matches(code, '^[0-9]') AS digit_start
FROM usage WHERE code NOT IN (SELECT code FROM taxonomy) GROUP BY code
"""

TAXONOMY_USAGE_SQL = f"""{_E},
usage AS (SELECT key, unnest(categories) AS code, generate_subscripts(categories, 1) AS pos FROM papers),
c AS (SELECT code, count(DISTINCT key) AS papers, count(DISTINCT key) FILTER (WHERE pos = 1) AS "primary"
      FROM usage GROUP BY code)
SELECT t.code, t.label, coalesce(c.papers, 0) AS papers, coalesce(c."primary", 0) AS "primary"
FROM taxonomy t LEFT JOIN c USING (code)
"""

FIRST_VERSION_SHARE_SQL = f"""{_E}
SELECT human_readable_main_category, count(DISTINCT key) AS papers,
       count(DISTINCT key) FILTER (WHERE isVersionOne) AS first_versions,
       count(DISTINCT key) FILTER (WHERE isVersionOne) / count(DISTINCT key) AS share
FROM papers GROUP BY 1
"""

CROSS_LISTING_SHARE_SQL = f"""{_E}
SELECT human_readable_main_category, count(DISTINCT key) AS papers,
       count(DISTINCT key) FILTER (WHERE len(list_distinct(categories)) >= 2) AS cross_listed,
       count(DISTINCT key) FILTER (WHERE len(list_distinct(categories)) >= 2) / count(DISTINCT key) AS share
FROM papers GROUP BY 1
"""

CATEGORY_COOCCURRENCE_SQL = f"""{_E},
r AS (SELECT row_number() OVER () AS rid, key, human_readable_categories FROM papers),
l AS (SELECT rid, key, unnest(list_distinct(human_readable_categories)) AS label FROM r),
pairs AS (SELECT a.key, a.label AS label_a, b.label AS label_b FROM l a JOIN l b
          ON a.rid = b.rid AND a.label < b.label)
SELECT label_a, label_b, count(DISTINCT key) AS papers FROM pairs GROUP BY ALL
"""

PAPERS_PER_CATEGORY_MONTH_SQL = f"""{_E}
SELECT human_readable_main_category, published_year, published_month, count(DISTINCT key) AS papers
FROM papers GROUP BY ALL
"""

PAGE_COUNT_HISTOGRAM_SQL = f"""{_E}
SELECT human_readable_main_category,
       CASE WHEN page_num <= 0 THEN 'unknown' WHEN page_num <= 4 THEN '1-4' WHEN page_num <= 9 THEN '5-9'
            WHEN page_num <= 19 THEN '10-19' WHEN page_num <= 49 THEN '20-49' ELSE '50+' END AS bucket,
       count(DISTINCT key) AS papers
FROM papers GROUP BY ALL
"""

PAGE_COUNT_COVERAGE_SQL = f"""{_E}
SELECT feed, count(*) AS rows, count(comment) AS with_comment,
       count(*) FILTER (WHERE page_num <> -1) AS parsed,
       CASE WHEN count(comment) > 0 THEN (count(*) FILTER (WHERE page_num <> -1)) / count(comment) END AS share
FROM papers GROUP BY feed
"""

AVG_PAGES_PER_CATEGORY_YEAR_SQL = f"""{_E},
d AS (SELECT DISTINCT key, human_readable_main_category, published_year, page_num FROM papers WHERE page_num > 0)
SELECT human_readable_main_category, published_year, count(*) AS papers, avg(page_num) AS avg_pages,
       max(page_num) AS max_pages
FROM d GROUP BY ALL
"""

ENTRY_DUPLICATES_SQL = """
SELECT id, count(*) AS rows,
       count(DISTINCT (id, title, summary, published, updated, authors, comment, tags, feed, fetched_at)) AS distinct_rows,
       count(DISTINCT fetched_at) AS fetches, count(DISTINCT feed) AS feeds
FROM entries GROUP BY id HAVING count(*) > 1
"""

ENTRY_VALIDATION_SQL = f"""{_E},
p AS (
  SELECT id, fetched_at, [
    CASE WHEN len({sql_tokens('title')}) = 0 THEN 'no_title' END,
    CASE WHEN abstract IS NULL OR abstract = '' THEN 'no_summary' END,
    CASE WHEN authors IS NULL OR len(authors) = 0 THEN 'no_authors' END,
    CASE WHEN published_year IS NULL THEN 'bad_published' END,
    CASE WHEN len(categories) = 0 THEN 'no_tags' END,
    CASE WHEN len(list_filter(coalesce(tags, []), lambda t: t IS NULL OR t.term IS NULL OR t.term = '')) > 0
         THEN 'empty_tag' END] AS probs
  FROM papers)
SELECT id, fetched_at, list_filter(probs, lambda x: x IS NOT NULL) AS problems FROM p
WHERE len(list_filter(probs, lambda x: x IS NOT NULL)) > 0
"""

FEED_FRESHNESS_SQL = f"""
WITH entries_distinct AS (SELECT DISTINCT * FROM entries),
{ENRICHED_ENTRIES_CTE.replace('FROM entries)', 'FROM entries_distinct)')},
l AS (SELECT feed, human_readable_main_category,
             (epoch_us(fetched_at) - epoch_us(TRY_CAST(updated AS TIMESTAMPTZ))) / 3.6e9 AS lag
      FROM papers)
SELECT feed, human_readable_main_category, count(*) AS rows, min(lag) AS min_lag_hours,
       avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours
FROM l WHERE lag IS NOT NULL GROUP BY ALL
"""

ABSTRACT_LENGTH_STATS_SQL = f"""{_E},
d AS (SELECT DISTINCT key, human_readable_main_category, abstract FROM papers),
w AS (SELECT human_readable_main_category, len({sql_tokens('abstract')}) AS words FROM d)
SELECT human_readable_main_category, count(*) AS papers, count(*) FILTER (WHERE words = 0) AS empty,
       avg(words) AS mean_words, max(words) AS max_words
FROM w GROUP BY 1
"""

FETCH_RATE_PER_HOUR_SQL = """
WITH f AS (SELECT id, min(fetched_at) AS first FROM entries GROUP BY id),
n AS (SELECT DISTINCT e.id, e.feed, date_trunc('hour', e.fetched_at) AS hour
      FROM entries e JOIN f ON e.id = f.id AND e.fetched_at = f.first),
r AS (SELECT feed, date_trunc('hour', fetched_at) AS hour, count(*) AS rows, count(DISTINCT id) AS distinct_ids
      FROM entries GROUP BY ALL)
SELECT r.feed, r.hour, r.rows, r.distinct_ids,
       (SELECT count(*) FROM n WHERE n.feed = r.feed AND n.hour = r.hour) AS new_ids
FROM r
"""

VERSION_HISTORY_SQL = """
WITH k AS (SELECT string_split(id, '/abs/')[-1] AS key, fetched_at FROM entries),
v AS (SELECT key, fetched_at,
             CASE WHEN regexp_full_match(key, '(?s)(.*)v([0-9]+)') THEN regexp_extract(key, '(?s)^(.*)v([0-9]+)$', 1)
                  ELSE key END AS base_id,
             TRY_CAST(nullif(regexp_extract(key, '(?s)^(.*)v([0-9]+)$', 2), '') AS INTEGER) AS version
      FROM k)
SELECT base_id, count(DISTINCT version) AS versions, max(version) AS latest_version,
       arg_max(key, (version, key)) FILTER (WHERE version IS NOT NULL) AS latest_key,
       count(DISTINCT (key, fetched_at)) AS fetches
FROM v GROUP BY base_id
"""

REVISION_LAG_SQL = f"""{_E},
d AS (SELECT DISTINCT key, human_readable_main_category, published, updated FROM papers
      WHERE TRY_CAST(nullif(regexp_extract(key, '(?s)^(.*)v([0-9]+)$', 2), '') AS INTEGER) >= 2),
t AS (SELECT human_readable_main_category,
             (epoch_us(TRY_CAST(updated AS TIMESTAMPTZ))
              - epoch_us(TRY_CAST(published AS TIMESTAMPTZ))) / 8.64e10 AS lag
      FROM d)
SELECT human_readable_main_category, count(*) AS revisions, avg(lag) AS mean_lag_days, max(lag) AS max_lag_days
FROM t WHERE lag IS NOT NULL GROUP BY 1
"""

_NORMALISE = (f"nullif(regexp_replace(regexp_replace(a, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g'), "
              f"'{SQL_SPACE}+', ' ', 'g'), '')")

_AUTHORS = f"""{_E},
a AS (SELECT key, human_readable_main_category, pos, {_NORMALISE} AS author
      FROM (SELECT key, human_readable_main_category, unnest(authors) AS a,
                   generate_subscripts(authors, 1) AS pos FROM papers WHERE authors IS NOT NULL))
"""

AUTHOR_PAPER_COUNTS_SQL = f"""{_AUTHORS}
SELECT author, count(DISTINCT key) AS papers, count(DISTINCT key) FILTER (WHERE pos = 1) AS first_author_papers
FROM a WHERE author IS NOT NULL GROUP BY author
"""

TOP_AUTHORS_PER_CATEGORY_SQL = f"""{_AUTHORS},
c AS (SELECT human_readable_main_category, author, count(DISTINCT key) AS papers
      FROM a WHERE author IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY human_readable_main_category ORDER BY papers DESC, author) AS rank
      FROM c)
SELECT human_readable_main_category, rank, author, papers FROM r WHERE rank <= 10
"""

TOP_KEYWORDS_PER_CATEGORY_SQL = f"""{_E},
k AS (SELECT key, human_readable_main_category, unnest(keywords) AS keyword FROM papers),
c AS (SELECT human_readable_main_category, keyword, count(DISTINCT key) AS papers FROM k GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY human_readable_main_category ORDER BY papers DESC, keyword) AS rank
      FROM c)
SELECT human_readable_main_category, rank, keyword, papers FROM r WHERE rank <= 20
"""

KEYWORD_TRENDS_BY_YEAR_SQL = f"""{_E},
k AS (SELECT key, published_year, unnest(keywords) AS keyword FROM papers)
SELECT keyword, published_year, count(DISTINCT key) AS papers FROM k GROUP BY ALL
"""

AUTHOR_NAME_VARIANTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, authors FROM entries WHERE authors IS NOT NULL),
v AS (SELECT rid, a AS variant,
             lower(regexp_replace(regexp_replace(a, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g'),
                   '{SQL_SPACE}+', ' ', 'g')) AS canonical
      FROM (SELECT rid, unnest(authors) AS a FROM r) WHERE a IS NOT NULL)
SELECT canonical, list_sort(list_distinct(list(variant))) AS variants, count(DISTINCT rid) AS rows
FROM v GROUP BY canonical HAVING count(DISTINCT variant) >= 2
"""

ENTRIES_TO_PAPER_STORE_SQL = f"""{_E},
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, title DESC NULLS LAST, isVersionOne DESC NULLS LAST, published_year DESC NULLS LAST, published_month DESC NULLS LAST, published_day DESC NULLS LAST, first_author DESC NULLS LAST, page_num DESC NULLS LAST, main_category DESC NULLS LAST, categories DESC NULLS LAST, human_readable_main_category DESC NULLS LAST, human_readable_categories DESC NULLS LAST, abstract DESC NULLS LAST, keywords DESC NULLS LAST) AS rn FROM papers)
SELECT key AS _id, title, isVersionOne, published_year, published_month, published_day, first_author, page_num, main_category, categories, human_readable_main_category, human_readable_categories, abstract, keywords FROM ranked WHERE rn = 1
"""
