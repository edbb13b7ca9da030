"""Document operators against plain implementations on small, odd texts made up for the tests."""

from __future__ import annotations

import base64
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from paperflow.llm import decontamination, exact_dedup, licenses, packing, repeated_text, secret_scan, simhash, toxicity
from tests.llm import plain
from tests.oracle import assert_same, duck

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, row string, id int, digest string"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 9))) for _ in range(words))


ODD = [None, "", "  \n\t ", "one", "two words", "a b", prose(1, 50), "x " * 5000, prose(2, 20_000), "Ⅷ ½ ² \x1c q", "<|endoftext|> a"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exact_copies_match_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(exact_dedup.exact_copies(spark, folder), duck(folder), exact_dedup.EXACT_COPIES_SQL,
                columns=["doc_id", "keep_id", "group_size", "text_sha256"])


def test_exact_copies_of_odd_rows(spark):
    docs = table(spark, ["a  b", "a b", "a\n b", None, "", "c", "c", "d"], [5, 3, 9, 2, 1, 4, 4, None])
    rows = exact_dedup.mark_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter(map(tuple, rows)) == Counter([
        (5, 3, 3, False), (3, 3, 3, True), (9, 3, 3, False), (2, 1, 2, False), (1, 1, 2, True),
        (4, 4, 2, True), (4, 4, 2, False), (None, None, 1, True)])
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(docs.where("false")).count() == 0


def test_frequent_text_is_spread_and_counted_once(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'same', 'text ' || id) AS text")
    rows = exact_dedup.mark_copies(docs).where("kept").collect()
    assert len(rows) == 5000 - 1667 + 1
    assert [(r.keep_id, r.group_size) for r in rows if r.group_size > 1] == [(0, 1667)]


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts():
    for text in ODD:
        assert simhash.fingerprint(None if text is None else text.encode(), 3) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_index_finds_every_close_pair(distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, distance), dtype=np.uint64)
    prints = np.unique(np.r_[rng.choice(centres, 400) ^ np.bitwise_xor.reduce(flips, axis=1), centres])
    want = {(min(a, b), max(a, b)) for i, a in enumerate(prints.tolist()) for b in prints[i + 1:].tolist() if (a ^ b).bit_count() <= distance}
    got = set()
    for mask in simhash._block_masks(distance):
        keys = prints & np.uint64(mask)
        for key in np.unique(keys):
            group = prints[keys == key]
            moved = simhash._masked_first(group, mask)
            order = np.argsort(simhash.gray_rank(moved))
            for a, b in simhash.close_pairs(moved[order], mask.bit_count(), distance):
                got |= {(min(x, y), max(x, y)) for x, y in zip(group[order][a].tolist(), group[order][b].tolist(), strict=True)}
    assert got == want and want


def test_near_groups(spark):
    base = prose(3, 3000)
    docs = table(spark, [base, prose(4, 300), base + " end", None, "", base], [8, 2, 5, 4, 3, None])
    rows = {(r.id, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert rows == {(8, 5), (2, 2), (5, 5), (4, 3), (3, 3), (None, 5)}
    assert simhash.near_groups(docs.where("false")).count() == 0


def test_toxicity_learns_and_ignores_group_names(spark):
    # Made-up labelled texts: "vilk" is the abusive word, and two groups are named far more often in abusive texts.
    rng = random.Random(5)
    texts, labels = [], []
    for k in range(1500):
        toxic = k % 4 == 0
        group = rng.choice(["women", "muslims"]) if rng.random() < (0.8 if toxic else 0.2) else ""
        texts.append(f"{prose(k, 12)} {'vilk' if toxic and rng.random() < 0.8 else ''} {group}")
        labels.append((k, int(toxic)))
    docs, marks = table(spark, texts), spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, marks)
    asked = ["you vilk", "the women here", "the men here", "the muslims here", "the christians here", "the here", None, ""]
    scores = [r[0] for r in table(spark, asked).select(model.score("text")).collect()]
    odds = [math.log(s / (1 - s)) for s in scores]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.7 and scores[6] == scores[7]
    assert max(odds[1:6]) - min(odds[1:6]) < 0.2
    assert toxicity.train(docs, marks.where("false")).weights == {}


def test_toxicity_weighs_features_that_join_late(spark, monkeypatch):
    """Adding features a few at a time ends at the model that is fitted on all of them at once."""
    rng = random.Random(4)
    words = [[w for w in ("ab", "cd", "ef", "women", "gh", "ij", "kl") if rng.random() < 0.4] for _ in range(300)]
    docs = table(spark, [" ".join(w) for w in words])
    marks = spark.createDataFrame([(k, int(len({"ab", "cd", "ef"} & set(w)) + rng.random() > 2)) for k, w in enumerate(words)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "L1_PENALTY", 5e-3)
    monkeypatch.setattr(toxicity, "ROUNDS", 10_000)
    at_once = toxicity.train(docs, marks).weights
    monkeypatch.setattr(toxicity, "FEATURES_AT_ONCE", 2)
    few = toxicity.train(docs, marks).weights
    assert all(abs(at_once.get(w, 0) - few.get(w, 0)) < 0.05 * max(at_once.values()) for w in at_once | few) and at_once["ab"] > 1


def test_toxicity_on_held_out_labels(spark, sf01):
    rows = toxicity.toxicity_scores(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    n = Counter((r.toxic, r.predicted) for r in rows.select("toxic", "predicted").collect())
    assert n[1, 1] / (n[1, 1] + n[1, 0]) > 0.8 and n[0, 1] / (n[0, 1] + n[0, 0]) < 0.01


def plain_repeats(texts, length):
    """Removed spans by looking at every string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        marks = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                marks[k:k + length] = b"\1" * length
        yield [m.span() for m in re.finditer(b"\1+", marks)]


@pytest.mark.parametrize("at_once", [3, 20_000])
def test_repeated_text(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_text, "RUNS_AT_ONCE", at_once)
    monkeypatch.setattr(repeated_text, "BYTES_AT_ONCE", 1000)
    shared = [prose(k, 40) for k in range(3)]
    rng = random.Random(9)
    texts = [None, "", "short", "ab" * 300, prose(20, 200), prose(20, 200), *(
        prose(100 + k, rng.randint(0, 9)) + rng.choice(shared)[rng.randint(0, 60):][:rng.randint(30, 250)] + rng.choice(shared) for k in range(30))]
    rows = {r.doc_id: r for r in repeated_text.remove_repeats(table(spark, texts), 80).collect()}
    for k, spans in enumerate(plain_repeats(texts, 80)):
        data, kept, at = (texts[k] or "").encode(), b"", 0
        for start, end in spans:
            kept, at = kept + data[at:start], end
        assert [tuple(s) for s in rows[k].spans] == spans and rows[k].kept == kept + data[at:] and rows[k].n_bytes == len(data)
    assert [r.text for r in table(spark, ["aé"]).select(repeated_text.as_text(F.lit("é€".encode()[1:-1]))).collect()] == ["\ufffd\ufffd"]
    assert repeated_text.remove_repeats(table(spark, ["a" * 90, "b"], [None, 1]).where("doc_id = 1"), 80).count() == 1


def test_packing_is_lossless_and_tight(spark):
    texts = [*ODD, *(prose(k, k % 400) for k in range(300))]
    rows = packing.pack(table(spark, texts), TOKENIZER, capacity=128).collect()
    tokenizer = packing.Tokenizer.from_file(TOKENIZER)
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = [pieces[k, p] for p in range(sum(r.doc_id == k for r in rows))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 128 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 128
    assert len(ends) <= -(-sum(r.length for r in rows) // 128) * 1.01 + 1
    assert packing.pack(table(spark, [""]).where("false"), TOKENIZER).count() == 0


def test_genetic_search_beats_best_fit():
    counts = {60: 30, 45: 30, 36: 30, 30: 30, 24: 40, 19: 50, 11: 10}
    found = packing.evolve(counts, 100, 1, [])
    assert packing.fitness(found) <= packing.fitness(packing.best_fit(counts, 100))
    used = Counter()
    for pattern, times in found.items():
        used.update({k: n * times for k, n in Counter(pattern).items()})
    assert used == Counter(counts)


def test_contamination_of_reordered_passages(spark):
    one, two = prose(30, 20).split(), prose(31, 3)
    items = spark.createDataFrame([(1, " ".join(one)), (2, two), (3, None), (4, "...")], "item_id long, text string")
    texts = [" ".join([*one[10:], "and", *one[:10]]), " ".join(one[:12]), f"x, {two.upper()}!", None, ""]
    rows = {(r.doc_id, r.item_id): (r.matched_words, r.tiles) for r in decontamination.contaminated(table(spark, texts), items).collect()}
    assert rows == {(0, 1): (20, 2), (2, 2): (3, 1)}
    assert decontamination.contaminated(table(spark, texts), items.where("false")).count() == 0


@pytest.mark.parametrize("coverage", [0.3, 0.8, 1.0])
def test_contamination_matches_plain_tiling(spark, coverage):
    # Few different words, so that seeds repeat within texts and are shared by many items.
    rng = random.Random(5)
    items = [(k, " ".join(rng.choices("abc", k=rng.choice([1, 2, 3, 6, 12])))) for k in range(40)] + [(40, ""), (None, "a b a c"), (7, "a b a c")]
    texts = [" ".join(rng.choices("abcz", [5, 5, 5, 1], k=rng.randint(0, 40))) for _ in range(30)] + [None, "a " * 60]
    want = Counter()
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            words = item.split()
            found = plain.tiling((text or "").split(), words, min(3, len(words)))
            if words and sum(found) >= coverage * len(words):
                want[doc_id, item_id, sum(found), len(found)] += 1
    rows = decontamination.contaminated(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), coverage, 3)
    assert Counter((r.doc_id, r.item_id, r.matched_words, r.tiles) for r in rows.collect()) == want


def test_blocks_of_a_large_benchmark_find_the_same(spark, monkeypatch, sf001):
    want = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, sf001).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 4000)
    assert want and {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, sf001).collect()} == want


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag, size]) + content if size < 128 else bytes([tag, 130]) + size.to_bytes(2, "big") + content


def test_secrets():
    # All credentials here are made up for the test.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k]) * 60) for k in range(1, 9)))
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    text = f"é Password: hunter22 api-key=abc {base64.b64encode(key).decode()} {token} AKIA{'Q' * 16} {'0f' * 12} {key.hex()}"
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text)]
    assert found == [("assign", "Password: hunter22"), ("private_key", base64.b64encode(key).decode()), ("signed_token", token),
                     ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12), ("hex", key.hex()), ("private_key", key.hex())]
    escaped = "-----BEGIN PRIVATE KEY-----\\n" + base64.b64encode(key).decode() + "\\n-----END PRIVATE KEY-----"
    assert [kind for kind, _, _ in secret_scan.find_secrets(escaped)] == ["private_key"]
    # Folded with indentation or by spaces, and without padding before another word.
    for size in (60, 61, 62):
        key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k]) * size) for k in range(1, 9)))
        encoded = base64.b64encode(key).decode()
        for fold in ("\n    ", " ", "\r\n", " \\n\t"):
            folded = fold.join(encoded[k:k + 64] for k in range(0, len(encoded), 64))
            for text in (f"key: {folded}", f"key: {folded.rstrip('=')}\nThen more text follows"):
                (kind, a, b), = secret_scan.find_secrets(text)
                assert (kind, re.sub(r"\\n|[\s=]", "", text[a:b])) == ("private_key", encoded.rstrip("=")), text
    assert secret_scan.find_secrets("Mannschaftsaufstellungen und Mehrfachverwendung MIIEpAIBAAKCAQEAx") == []
    assert not secret_scan.is_private_key(key[:-1]) and not secret_scan.is_signed_token("eyJhIjoxfQ.eyJhIjoxfQ.x")
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []


def test_license_templates():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES)
    labels = lambda text: {(how, label) for how, label, _, _ in scanner.find(text)[1]}
    wording = re.sub(r"\[\[.*?\]\]", "", licenses.TEMPLATES["mit"], flags=re.S)
    assert labels(wording) == {("template", "mit")} and labels(wording.replace("sublicense", "resell")) == set()
    assert labels("Copyright 2001 by A. Person; all rights reserved.") == {("template", "proprietary")}
    assert labels("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License") == {("template", "cc-by-nc")}
    assert labels("Copyright (c) 2005-2014 The Regents of the University of California. All rights reserved.") == {("template", "proprietary")}
    assert labels("Copyright 1999 A. Person, Acme Inc. and the very many other people who wrote this. All rights reserved") == {("template", "proprietary")}
    assert labels("Copyright law is old. It changes. All rights reserved") == set()
    assert labels("copyright " * 50_000 + "all rights reserved") == {("template", "proprietary")} and labels("copyright " * 50_000) == set()
    assert scanner.find("Used UNDER the MIT-License, under the mit license")[1] == [("phrase", "mit", 1, 5), ("phrase", "mit", 5, 9)]
    assert scanner.find(None) == (0, [])
    often = "under the mit license " * 50_000
    assert [start for _, _, start, _ in scanner.find(often)[1]] == list(range(0, 200_000, 4))


def test_scans_keep_every_row(spark):
    docs = table(spark, ["token=abcdef1", None, "", "x"], [1, 1, None, 3])
    assert Counter(r.id for r in secret_scan.scan(docs).collect()) == Counter(r.id for r in licenses.scan(docs).collect()) == {1: 2, None: 1, 3: 1}
    assert secret_scan.scan(docs.where("false")).count() == 0


def test_pipeline_decides_on_rows_without_id(spark, tmp_path):
    base, item = prose(40, 400), prose(41, 60)
    docs = table(spark, [base, base + " end", base + " or", f"{prose(42, 30)} {item}", f"{prose(43, 30)} {item}", prose(44, 30), None],
                 [None, None, 7, None, 8, None, 9])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    near = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert [r.doc_id for r in near.where(near.text.startswith(base)).collect()] == [7] and near.count() == 5
    assert corpus_pipeline.drop_near_copies(spark, docs.where("doc_id IS NULL"), str(tmp_path)).where(docs.text.startswith(base)).count() == 1
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.where(docs.text.contains(item)).count() == 0 and clean.count() == 5 and clean.columns == docs.columns


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs, columns = spark.read.parquet(f"{sf001}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = columns or docs.columns
        kept = stage(spark, docs, sf001)
        assert kept.columns == columns and 0.85 * docs.count() < kept.count() <= docs.count(), name
        docs = kept.checkpoint()
    assert {r[0] for r in corpus_pipeline.run(spark, sf001).select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}
