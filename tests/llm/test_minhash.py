"""SuperMinHash near duplicates against a comparison of all sets that share a shingle."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from paperflow.llm import minhash
from tests.llm import plain


def edited(rng: random.Random, text: list[str], share: float) -> str:
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in text)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 9, 300, 120_000):
        one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        two = np.r_[one[size // 9:], rng.integers(0, 1 << 63, size // 9, dtype=np.uint64)]
        found = minhash.signatures([one, np.zeros(0, np.uint64), two])
        similarity = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
        assert abs((found[0] == found[2]).mean() - similarity) < minhash.MARGIN
        assert found[0].max() < np.iinfo(np.uint64).max == found[1].min()


@pytest.mark.parametrize("limits", [{}, {"SETS_AT_ONCE": 4, "SHINGLES_AT_ONCE": 300, "ELEMENTS_AT_ONCE": 70}])
def test_components_match_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(minhash, name, value)
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE ", "one two", "a a a a a", "long " * 30_000]
    for k in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 150))]
        texts += [edited(rng, base, rng.choice([0, 0.02, 0.05, 0.1])) for _ in range(k)]
    # Extra columns have names that the operator uses itself; ids repeat, also with other texts.
    docs = [(k if k % 9 else k // 2, t) for k, t in enumerate(texts)]
    rows = spark.createDataFrame([(*d, 1, "x", None) for d in docs], "doc_id long, text string, node int, digest string, size long")
    for size in (2, 5):
        got = Counter(tuple(r) for r in minhash.near_duplicates(rows, size).collect())
        assert got == plain.near_duplicates(docs, size)


def test_rows_without_id_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "d e f"), (2, "x y")], "doc_id long, text string")
    assert {tuple(r) for r in minhash.near_duplicates(rows, 2).collect()} == {(None, 2, 4), (4, 2, 4), (None, 2, None), (2, 1, 2)}
    assert minhash.near_duplicates(rows.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = minhash.near_duplicate_components(spark, folder).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain.near_duplicates(docs, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
