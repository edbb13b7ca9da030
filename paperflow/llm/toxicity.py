"""Toxicity scores from a counterfactual-regularised linear classifier.

A logistic model over the words and word beginnings of a text is trained on labelled texts.  Where a labelled
text names a group of people, the term is also swapped for another of its kind and for a neutral
word, and every change of the score that a swap causes is penalised.  A neutral mention of a group thus
cannot raise the score by itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.session import ensure_reliable_checkpoints
from paperflow.sources.tables import read_table, spread

# Identity terms that stand in for each other, by kind and language.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "lesbian", "bisexual", "straight"),
    ("transgender", "cisgender"), ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("juden", "christen", "muslime"), ("femmes", "hommes"), ("juifs", "chrétiens", "musulmans"),
    ("mujeres", "hombres"), ("judíos", "cristianos", "musulmanes"),
)
# The model is fitted on at most about this many labelled texts.
MAX_TRAINING_TEXTS = 20_000
# Texts whose features, and features whose sums, a task holds at once; they only bound memory.
TEXTS_AT_ONCE = 100
SUMS_AT_ONCE = 100_000
STEM_LETTERS = 4
# Numbers of different words with one beginning that the model tells apart.
STEM_WORDS = (1, 2, 3, 5)
# Strengths of the penalties on score changes after a swap, on large weights and on the number of features.
SWAP_PENALTY, L2_PENALTY, L1_PENALTY = 5.0, 2e-5, 5e-5
# Rounds of descent, and features that join the model at once while it is fitted.
ROUNDS, FEATURES_AT_ONCE = 500, 300
# A weight stays zero unless the loss pulls it harder than the penalty on weights, by this factor.
SLACK = 1.1
TOXIC_SCORE = 0.7

_word = re.compile(r"[^\W\d_]+")
_ROW_TYPES = (pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()))


def text_words(text: str | None) -> set[str]:
    """The lower-case words of a text; null counts as empty."""
    return set(_word.findall((text or "").lower()))


def features(words: set[str]) -> set[str]:
    """What the model sees of a text: its words, and the beginnings of longer words with the number
    of different words that share them at least (``stem*1``, ``stem*2`` ...).
    Beginnings let the model know inflected and compound forms."""
    stems = Counter(w[:STEM_LETTERS] for w in words if len(w) > STEM_LETTERS)
    return words.union(f"{s}*{least}" for s, n in stems.items() for least in STEM_WORDS if n >= least)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that matter."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that the whole text is toxic."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def run(texts: pd.Series) -> pd.Series:
            known = weights.keys()
            total = texts.map(lambda t: bias + sum(weights[f] for f in known & features(text_words(t))))
            return 1 / (1 + np.exp(-total.astype(float)))

        return run(text)


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def swapped_words(words: set[str]) -> list[set[str]]:
    """The words of a text after every identity term became the next of its kind, and after each
    became a neutral word that the model does not know; nothing if the text has no such term."""
    other = {term: kind[(k + 1) % len(kind)] for kind in IDENTITY_TERMS for k, term in enumerate(kind) if term in words}
    return [words - other.keys() | set(other.values()), words - other.keys()] if other else []


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, gained, lost): the features of each text, then for each of its swaps those gained and lost."""
    for whole in batches:
        for k in range(0, len(whole), TEXTS_AT_ONCE):
            rows = []
            for toxic, text in zip(*whole.slice(k, TEXTS_AT_ONCE).columns, strict=True):
                words = text_words(text.as_py())
                own = features(words)
                rows.append((toxic.as_py(), list(own), None))
                rows += [(None, list(new - own), list(own - new)) for new in map(features, swapped_words(words))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ROW_TYPES, strict=True)], ["toxic", "gained", "lost"])


def descend(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Accelerated proximal gradient descent from ``w`` on the penalised logistic loss.  The last weight is the bias."""
    pull = 2 * SWAP_PENALTY / max(1, len(swaps))
    together = swaps.T @ swaps * pull
    step = 1 / (0.25 * np.linalg.norm(x.T @ x / len(x), 2) + np.linalg.norm(together, 2) + L2_PENALTY)
    ahead, momentum = w, 1.0
    for _ in range(ROUNDS):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y
        new = ahead - step * (x.T @ error / len(x) + together @ ahead + L2_PENALTY * ahead)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * L1_PENALTY, 0)
        following = (1 + math.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        w, momentum = new, following
    return w


def _slopes(rows: DataFrame, weights: dict[str, float], bias: float, texts: int, swaps: int) -> DataFrame:
    """(feature, slope): how the penalised loss changes with the weight of every feature not in ``weights``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, float] = {}
        for batch in batches:
            for toxic, gained, lost in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = sum(weights[f] for f in weights.keys() & gained) - sum(weights[f] for f in weights.keys() & (lost or ()))
                pull = total * 2 * SWAP_PENALTY / swaps if toxic is None else (1 / (1 + math.exp(-max(-30, min(30, total + bias)))) - toxic) / texts
                for f in gained:
                    sums[f] = sums.get(f, 0) + pull
                for f in lost or ():
                    sums[f] = sums.get(f, 0) - pull
            if len(sums) > SUMS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.string()), pa.array(sums.values(), pa.float64())], ["feature", "slope"])
                sums = {}
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.string()), pa.array(sums.values(), pa.float64())], ["feature", "slope"])

    return (rows.mapInArrow(run, "feature string, slope double").groupBy("feature").agg(F.sum("slope").alias("slope"))
            .where(~F.col("feature").isin(*weights)))


def _matrices(rows: DataFrame, chosen: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which chosen features each text has, its label, and how each swap changes them.  The last column is the bias."""
    column = {f: k for k, f in enumerate(chosen)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [[[column[f] for f in column.keys() & (own or ())] for own in c.to_pylist()] for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(p, pa.list_(pa.int32())) for p in places)], ["toxic", "gained", "lost"])

    found = rows.mapInArrow(run, "toxic int, gained array<int>, lost array<int>").collect()
    parts = [r for r in found if r["toxic"] is not None], [r for r in found if r["toxic"] is None]
    x, swaps = (np.zeros((len(part), len(chosen) + 1), np.float32) for part in parts)
    for matrix, part in zip((x, swaps), parts, strict=True):
        for k, row in enumerate(part):
            matrix[k, row["gained"]] = 1
            matrix[k, row["lost"]] = -1
    x[:, -1] = 1
    return x, np.array([r["toxic"] for r in parts[0]], np.float32), swaps


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fit the model on texts of ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, toxic).

    Held-out ids, null ids and null labels are left out; a row that is repeated in either table counts as
    often.  When more than ``max_texts`` labels remain, a part of about that many is drawn by a hash of
    the id.  Without any labelled text every score is 0.

    All features of these texts are weighed, but most weights of the best model are zero.  So it is fitted on
    the features that pull hardest, and those of the others that would still move away from zero join
    them, until there are none.
    """
    ensure_reliable_checkpoints(docs.sparkSession)
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        ~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    share = min(1.0, max_texts / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about max_texts rows of two numbers, so a broadcast is safe at any size.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")
    rows = spread(texts).mapInArrow(_feature_rows, "toxic int, gained array<string>, lost array<string>").checkpoint()
    n = rows.agg(F.count("toxic").alias("texts"), F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic").isNull()).alias("swaps")).first()
    if not n["texts"]:
        return ToxicityModel({}, -100.0)
    weights, bias = {}, math.log((n["toxic"] + 1) / (n["texts"] - n["toxic"] + 1))
    while True:
        steep = _slopes(rows, weights, bias, n["texts"], n["swaps"]).where(F.abs("slope") > L1_PENALTY * SLACK)
        joining = [r["feature"] for r in steep.orderBy(F.desc(F.abs("slope")), "feature").limit(FEATURES_AT_ONCE).collect()]
        if not joining:
            return ToxicityModel({f: w for f, w in weights.items() if w}, bias)
        chosen = [*weights, *joining]
        found = descend(*_matrices(rows, chosen), np.array([*weights.values(), *[0] * len(joining), bias], np.float32))
        weights, bias = dict(zip(chosen, found[:-1].tolist(), strict=True)), float(found[-1])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model of the labels that are not held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = train(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
