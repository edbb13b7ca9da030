"""The dataset manifest against a plain Merkle tree."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from paperflow.llm import dataset_manifest as manifest
from tests.llm import plain


def test_manifest_of_odd_rows(spark):
    # Groups of 1, 16, 17 and 300 rows, one without a name; nulls, repeated rows and a changed text.
    rows = [(k, source, None if k % 7 else "en", None if k % 5 == 0 else k, None if k % 11 == 0 else f"Téxt {k}")
            for source, n in ((None, 300), ("b", 17), ("é", 16), ("a", 1)) for k in range(n)]
    rows += [(3, "b", None, 3, "Téxt 3"), (None, "b", None, None, ""), (None, "b", None, None, None)]
    received = ["changed" if k % 13 == 0 else row[4] for k, row in enumerate(rows)]
    table = spark.createDataFrame([(*r, t, 1, "x", "y") for r, t in zip(rows, received, strict=True)],
                                  "doc_id long, source string, lang string, n_chars long, text string, received_text string, low int, leaf string, path string")
    assert Counter(tuple(r) for r in manifest.verify_received(table).collect()) == plain.merkle_proofs(rows, received)
    assert manifest.verify_received(table.where("false")).count() == 0
    one = manifest.verify_received(table.where("source = 'a'")).collect()
    assert [(r.root, r.subroot, r.proof_sha256) for r in one] == [(one[0].leaf, one[0].leaf, plain.sha256())]


def test_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select(*manifest.FIELDS)
    rows = [tuple(r) for r in docs.collect()]
    got = manifest.verify_received(docs.withColumn("received_text", F.col("text"))).collect()
    assert Counter(tuple(r) for r in got) == plain.merkle_proofs(rows, [r[4] for r in rows]) and all(r.verified for r in got)
