"""Packs tokenised documents into training sequences with a grouping genetic algorithm.

Documents become token pieces no longer than a sequence.  How well they can be packed depends
only on how many pieces there are of each length, so the search works on that small table and
costs the same for any number of documents.  A candidate packing lists bin patterns (the lengths
in one sequence) and how often each is used.

Candidates evolve on islands, one Spark task each.  Crossover injects whole well-filled bins of
one parent into the other, drops bins whose pieces are then used twice, and places the displaced
pieces by best fit.  After each epoch every island receives the elite of its neighbour.  The best
packing is then laid over the pieces: the n-th piece of a length takes the n-th place for it.
"""

from __future__ import annotations

import os
import random
import re
import sys
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paperflow.session import ensure_reliable_checkpoints
from paperflow.sources.tables import read_table, spread

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4, 3, 6, 6
# Slices in which the pieces of one length are numbered, so that a frequent length has no single task.
SLICES = 64
# Word parts whose tokens a worker remembers.
REMEMBERED = 1_000_000

Packing = Counter  # pattern (lengths in one sequence) -> number of sequences


class TokenBytes:
    """Token ids of a text as little-endian 32-bit numbers.

    A byte-level tokenizer encodes each part of its split pattern on its own, so the ids of a
    part are remembered.  Texts with its special tokens, or with characters that the ``re``
    module classes otherwise than the tokenizer does, are encoded whole.
    """

    part = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.odd = {c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No")} | set("\x1c\x1d\x1e\x1f")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special) or not self.odd.isdisjoint(set(text)):
            return self._encode([text])[0]
        parts = self.part.findall(text)
        if new := list(set(parts).difference(self.known)):
            if len(self.known) > REMEMBERED:
                self.known = {}
                new = list(set(parts))
            self.known.update(zip(new, self._encode(new), strict=True))
        return b"".join(map(self.known.__getitem__, parts))


@cache
def token_bytes(path: str) -> TokenBytes:
    """The encoder of a worker process, which keeps what it remembers from task to task."""
    return TokenBytes(path)


def cut(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, after a shorter first one if need be."""
    start = 0
    while start < tokens:
        length = (tokens - start) % capacity or capacity
        yield start, length
        start += length


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of the pieces of every document (doc_id, text)."""
    end = np.array([end_token], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokens.encode(text.as_py() or "") + end
                rows += [(doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for k, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int, shake: float = 0.0, rng: random.Random | None = None) -> Packing:
    """Pack ``counts`` (length -> pieces): each bin takes the longest piece left, then what fills
    it exactly or else the longest that fits.  Equal bins are made in one step.  ``shake`` is the
    chance to try a shorter piece instead, which makes candidates differ."""
    left = {k: n for k, n in counts.items() if n}
    # Bit k of `free` is set if a piece of length k is left; `mirror` holds capacity - k.
    free, mirror, bins = sum(1 << k for k in left), sum(1 << capacity - k for k in left), Counter()
    while free:
        pattern, room, mine, other = [], capacity, free, mirror
        pick = mine.bit_length() - 1
        while True:
            pattern.append(pick)
            room -= pick
            if pattern.count(pick) == left[pick]:
                mine, other = mine & ~(1 << pick), other & ~(1 << capacity - pick)
            fits = mine & ((1 << room + 1) - 1)
            if not fits or not room:
                break
            pick = fits.bit_length() - 1
            if pick != room:
                if rng and rng.random() < shake:
                    pick = (fits & ((2 << rng.randrange(pick + 1)) - 1) or fits).bit_length() - 1
                elif pairs := fits & (other >> capacity - room):
                    pick = pairs.bit_length() - 1
        times = min(left[k] // n for k, n in Counter(pattern).items())
        bins[tuple(sorted(pattern, reverse=True))] += times
        for k in pattern:
            left[k] -= times
            if not left[k]:
                free, mirror = free & ~(1 << k), mirror & ~(1 << capacity - k)
    return bins


def fitness(packing: Packing) -> tuple[int, int]:
    """Smaller is better: sequences used, then how evenly they are filled."""
    return sum(packing.values()), -sum(n * sum(p) ** 2 for p, n in packing.items())


def crossover(one: Packing, two: Packing, counts: dict[int, int], capacity: int, rng: random.Random) -> Packing:
    """Inject well-filled bins of ``two`` into ``one`` and best-fit the pieces they displace."""
    left, child = Counter(counts), Counter()

    def take(pattern: tuple[int, ...], most: int) -> None:
        times = min([most, *(left[k] // n for k, n in Counter(pattern).items())])
        if times > 0:
            child[pattern] += times
            for k in pattern:
                left[k] -= times

    for pattern, times in two.items():
        if sum(pattern) == capacity and rng.random() < 0.5:
            take(pattern, times)
    for pattern, times in one.items():
        if sum(pattern) == capacity or rng.random() < 0.5:
            take(pattern, times)
    return child + best_fit(left, capacity, 0.1, rng)


def evolve(counts: dict[int, int], capacity: int, seed: int, arrivals: list[Packing]) -> Packing:
    """One epoch on one island; returns its elite."""
    rng = random.Random(seed)
    least = -(-sum(k * n for k, n in counts.items()) // capacity)
    people = [*arrivals, best_fit(counts, capacity)]
    while len(people) < POPULATION and min(map(fitness, people))[0] > least:
        people.append(best_fit(counts, capacity, 0.2, rng))
    for _ in range(GENERATIONS):
        people.sort(key=fitness)
        if fitness(people[0])[0] <= least:
            break
        children = [crossover(*rng.sample(people, 2), counts, capacity, rng) for _ in range(POPULATION)]
        people = sorted([*people, *children], key=fitness)[:POPULATION]
    return min(people, key=fitness)


def search_packing(spark: SparkSession, counts: dict[int, int], capacity: int) -> Packing:
    """The best packing that the islands find.  Only tables of lengths and patterns travel."""
    elites: list[Packing] = []
    least = -(-sum(k * n for k, n in counts.items()) // capacity)
    for epoch in range(EPOCHS):
        def run(frames: Iterator[pd.DataFrame], epoch=epoch, elites=elites) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for island in frame["id"]:
                    arrivals = [elites[island], elites[island - 1]] if elites else []
                    best = evolve(counts, capacity, epoch * ISLANDS + int(island), arrivals)
                    yield pd.DataFrame({"island": island, "pattern": [list(p) for p in best], "times": list(best.values())})

        rows = spark.range(0, ISLANDS, 1, ISLANDS).mapInPandas(run, "island long, pattern array<int>, times long").collect()
        elites = [Counter({tuple(r["pattern"]): r["times"] for r in rows if r["island"] == k}) for k in range(ISLANDS)]
        if min(map(fitness, elites))[0] <= least:
            break
    return min(elites, key=fitness)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Every token piece of ``docs`` (doc_id, text) with its place in a training sequence.

    Adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``.  Places in a sequence
    have no gaps.  Null and empty texts are one piece that holds only the end token.  Repeated
    rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    ensure_reliable_checkpoints(spark)
    pieces = token_pieces(docs, tokenizer_file, capacity, end_token).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES))).checkpoint()
    sizes = pieces.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, first = [], 0
    if counts:
        taken: Counter = Counter()
        for pattern, times in search_packing(spark, counts, capacity).items():
            offset = 0
            for length in pattern:
                places.append((length, taken[length], taken[length] + times, first, offset))
                taken[length] += times
                offset += length
            first += times
    slots = spark.createDataFrame(places, "length long, low long, high long, first long, offset long")
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # At most capacity * SLICES rows, whatever the number of documents.
    bases = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(bases), ["length", "slice"])
              .withColumn("place", F.col("place") + F.col("base")))
    return (ranked.join(F.broadcast(slots), "length").where("place >= low AND place < high")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first") + F.col("place") - F.col("low")).alias("sequence_id"), "offset"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_table(spark, folder, "documents", ["doc_id", "text"]),
                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
