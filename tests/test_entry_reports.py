"""Entry reports against their reference queries, on clean and dirty tables."""

from __future__ import annotations

import pytest

from paperflow.plans import entry_reports as q
from tests.oracle import assert_same, duck

CASES = [
    (q.unknown_category_codes, q.UNKNOWN_CATEGORY_CODES_SQL),
    (q.taxonomy_usage, q.TAXONOMY_USAGE_SQL),
    (q.first_version_share, q.FIRST_VERSION_SHARE_SQL),
    (q.cross_listing_share, q.CROSS_LISTING_SHARE_SQL),
    (q.category_cooccurrence, q.CATEGORY_COOCCURRENCE_SQL),
    (q.papers_per_category_month, q.PAPERS_PER_CATEGORY_MONTH_SQL),
    (q.page_count_histogram, q.PAGE_COUNT_HISTOGRAM_SQL),
    (q.page_count_coverage, q.PAGE_COUNT_COVERAGE_SQL),
    (q.avg_pages_per_category_year, q.AVG_PAGES_PER_CATEGORY_YEAR_SQL),
    (q.entry_duplicates, q.ENTRY_DUPLICATES_SQL),
    (q.entry_validation, q.ENTRY_VALIDATION_SQL),
    (q.feed_freshness, q.FEED_FRESHNESS_SQL),
    (q.abstract_length_stats, q.ABSTRACT_LENGTH_STATS_SQL),
    (q.fetch_rate_per_hour, q.FETCH_RATE_PER_HOUR_SQL),
    (q.version_history, q.VERSION_HISTORY_SQL),
    (q.revision_lag, q.REVISION_LAG_SQL),
    (q.author_paper_counts, q.AUTHOR_PAPER_COUNTS_SQL),
    (q.top_authors_per_category, q.TOP_AUTHORS_PER_CATEGORY_SQL),
    (q.top_keywords_per_category, q.TOP_KEYWORDS_PER_CATEGORY_SQL),
    (q.keyword_trends_by_year, q.KEYWORD_TRENDS_BY_YEAR_SQL),
    (q.author_name_variants, q.AUTHOR_NAME_VARIANTS_SQL),
    (q.entries_to_paper_store, q.ENTRIES_TO_PAPER_STORE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder), sql)


def test_paper_table_upsert_is_idempotent_and_keeps_newer_fetches(spark, sf001):
    import tempfile
    from paperflow.schemas import STORE_COLUMNS
    from tests.oracle import spark_rows
    table = tempfile.mkdtemp(prefix="paper-table-", dir="/tmp")
    first = q.run_entries_to_paper_store(spark, sf001, table)
    want = spark_rows(first, STORE_COLUMNS)
    again = q.run_entries_to_paper_store(spark, sf001, table)
    assert spark_rows(again, STORE_COLUMNS) == want
    assert_same(again, duck(sf001), q.ENTRIES_TO_PAPER_STORE_SQL)
    assert again.count() == again.select("_id").distinct().count()


def test_validation_quarantine(spark, odd):
    import tempfile
    path = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp") + "/q"
    written = q.run_entry_validation(spark, odd, path)
    assert_same(written, duck(odd), q.ENTRY_VALIDATION_SQL)


def test_row_digest_tells_microseconds_apart(spark):
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 4, 1, 2, 3, 1000)), (1, dt.datetime(2024, 3, 4, 1, 2, 3, 1001)),
                                (1, dt.datetime(2024, 3, 4, 1, 2, 3, 1001))], "a int, t timestamp")
    from paperflow.functions.digest import row_digest
    assert df.select(row_digest(df).alias("d")).distinct().count() == 2
