"""Properties: the JSON codec round-trips, enrichment is one map-only stage without
Python, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paperflow.functions import codec
from paperflow.operators.enrich import enrich
from paperflow.plans.common import ENTRY_FIELDS, load_entries, load_stop_words, load_taxonomy
from paperflow.schemas import PAPER_COLUMNS, PAPER_FIELDS, PAPER_SCHEMA
from paperflow.sources import messages as msg
from tests.oracle import spark_rows

text_st = st.one_of(st.none(), st.text(max_size=30))
int_st = st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1))
array_st = st.one_of(st.none(), st.lists(text_st, max_size=4))


def record_st():
    parts = {}
    for name, dtype in PAPER_FIELDS:
        simple = dtype.simpleString()
        parts[name] = {"string": text_st, "boolean": st.one_of(st.none(), st.booleans()),
                       "int": int_st, "array<string>": array_st}[simple]
    return st.fixed_dictionaries(parts)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record_st(), min_size=20, max_size=40))
def test_encode_then_decode_is_identity(spark, records):
    rows = [tuple(r[n] for n in PAPER_COLUMNS) for r in records]
    df = spark.createDataFrame(rows, PAPER_SCHEMA)
    encoded = df.select(codec.encode([F.col(c) for c in PAPER_COLUMNS]).alias("text"))
    values = [r.text for r in encoded.collect()]
    assert all(max(v.encode("utf-8")) < 128 for v in values)
    assert [json.loads(v) for v in values] == records
    messages = spark.createDataFrame(
        [(None, v.encode("ascii"), "t", 0, i, None, 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    decoded = msg.decode(messages, ["offset"]).orderBy("offset")
    back = [tuple(r[c] for c in PAPER_COLUMNS) for r in decoded.collect()]
    assert back == rows
    assert all(not r.corrupt for r in decoded.collect())


def test_enrichment_is_one_stage_without_python(spark, sf001):
    papers = enrich(load_entries(spark, sf001, ENTRY_FIELDS), load_taxonomy(spark, sf001),
                    load_stop_words(spark, sf001))
    plan = papers._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert papers.count() == load_entries(spark, sf001).count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    entries = load_entries(spark, odd, ENTRY_FIELDS)
    taxonomy, stops = load_taxonomy(spark, odd), load_stop_words(spark, odd)
    one = enrich(entries.coalesce(1), taxonomy, stops)
    many = enrich(entries.repartition(13), taxonomy, stops)
    assert spark_rows(one, PAPER_COLUMNS) == spark_rows(many, PAPER_COLUMNS)
