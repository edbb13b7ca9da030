"""Per-entry fields against their reference queries, on clean and dirty tables."""

from __future__ import annotations

import pytest

from paperflow.plans import entry_fields as q
from tests.oracle import assert_same, duck

CASES = [
    (q.paper_id, q.PAPER_ID_SQL),
    (q.first_version, q.FIRST_VERSION_SQL),
    (q.published_parts, q.PUBLISHED_PARTS_SQL),
    (q.first_author, q.FIRST_AUTHOR_SQL),
    (q.page_count, q.PAGE_COUNT_SQL),
    (q.figure_count, q.FIGURE_COUNT_SQL),
    (q.category_codes, q.CATEGORY_CODES_SQL),
    (q.main_category, q.MAIN_CATEGORY_SQL),
    (q.main_category_label, q.MAIN_CATEGORY_LABEL_SQL),
    (q.category_labels, q.CATEGORY_LABELS_SQL),
    (q.keywords, q.KEYWORDS_SQL),
    (q.enrich_entries, q.ENRICH_ENTRIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder), sql)
