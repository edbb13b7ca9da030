"""The subject dashboard against its reference query, in one batch and in many with a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from paperflow.operators import bucket_table
from paperflow.plans import dashboard as q
from paperflow.schemas import MESSAGE_SCHEMA
from paperflow.sources import tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(q.subject_dashboard(spark, folder), duck(folder), q.SUBJECT_DASHBOARD_SQL)


def test_many_batches_with_a_restart_and_a_broken_one(spark, odd, monkeypatch):
    """Messages in shuffled files, one a batch; one batch ends between the totals and the papers and is replayed."""
    landing, out = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), tempfile.mkdtemp(prefix="dashboard-", dir="/tmp")
    parts, snapshot = tables.messages(spark, odd).repartition(4, "offset"), tables.paper_store(spark, odd)
    write = bucket_table.write_buckets

    def run():
        return q.run_dashboard(tables.stream_table(spark, landing, "messages", MESSAGE_SCHEMA, max_files_per_trigger=1), snapshot, out)

    def fail_once(session, rows, key, table, version):
        if version == 3:
            monkeypatch.setattr(bucket_table, "write_buckets", write)
            raise OSError("made up for the test")
        return write(session, rows, key, table, version)

    parts.where(F.col("offset") % 2 == 1).write.parquet(f"{landing}/messages-1.parquet")
    monkeypatch.setattr(bucket_table, "write_buckets", fail_once)
    with pytest.raises(Exception, match="made up for the test"):
        run()
    run()
    parts.where(F.col("offset") % 2 == 0).write.parquet(f"{landing}/messages-2.parquet")
    assert_same(run(), duck(odd), q.SUBJECT_DASHBOARD_SQL)
    assert spark.read.parquet(f"{out}/rejects").where("reason IS NULL").isEmpty()
