"""Message decoding, rejects, metrics and the paper store against reference queries."""

from __future__ import annotations

import json

import pytest

from paperflow.plans import messages as q
from tests.oracle import assert_same, duck

CASES = [
    (q.label_rename_impact, q.LABEL_RENAME_IMPACT_SQL),
    (q.message_decode, q.MESSAGE_DECODE_SQL),
    (q.message_rejects, q.MESSAGE_REJECTS_SQL),
    (q.message_resends, q.MESSAGE_RESENDS_SQL),
    (q.topic_arrivals_per_minute, q.TOPIC_ARRIVALS_PER_MINUTE_SQL),
    (q.landed_message_repeats, q.LANDED_MESSAGE_REPEATS_SQL),
    (q.message_unknown_fields, q.MESSAGE_UNKNOWN_FIELDS_SQL),
    (q.window_counts, q.WINDOW_COUNTS_SQL),
    (q.window_avg_pages, q.WINDOW_AVG_PAGES_SQL),
    (q.metrics_union, q.METRICS_UNION_SQL),
    (q.topic_to_paper_store, q.TOPIC_TO_PAPER_STORE_SQL),
    (q.paper_store_as_of, q.PAPER_STORE_AS_OF_SQL),
    (q.store_change_summary, q.STORE_CHANGE_SUMMARY_SQL),
    (q.relabel_paper_store, q.RELABEL_PAPER_STORE_SQL),
    (q.message_key_mismatch, q.MESSAGE_KEY_MISMATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder), sql)


def test_row_ids_are_unique_uuid4_over_accepted(spark, sf001):
    ids = q.row_ids(spark, sf001).collect()
    accepted = q.message_decode(spark, sf001).where("corrupt = false and key is not null and key != ''").count()
    assert len(ids) == accepted
    assert len({r.row_id for r in ids}) == len(ids)
    assert all(len(r.row_id) == 36 and r.row_id[14] == "4" and r.row_id == r.row_id.lower() for r in ids)


def test_store_records_round_trip(spark, sf001):
    encoded = q.encode_store_records(spark, sf001)
    rows = encoded.collect()
    assert all(max(r.value.encode("utf-8")) < 128 for r in rows)
    con = duck(sf001)
    rel = con.sql("select * from paper_store")
    cols = rel.columns
    store = {x[0]: dict(zip(cols, x)) for x in rel.fetchall()}
    for r in rows:
        doc = json.loads(r.value)
        assert len(doc) == 14
        want = dict(store[r.key])
        want["key"] = want.pop("_id")
        assert doc == want
