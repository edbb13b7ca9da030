"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are joined on the word sequences (seeds) they share.  For each
document and item that share one, the longest common passage that overlaps no earlier one is
marked, again and again, until no common passage of seed length is left.  The marked share of
the item is its coverage.  Passages count wherever they stand, so reordered copies are caught.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.sources.tables import read_table, spread

SEED_WORDS = 5
MIN_COVERAGE = 0.8
# Characters of benchmark text sent to the executors at once; a larger benchmark takes more scans.
BLOCK_CHARS = 32_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)

_word = re.compile(r"\w+")


def word_list(text: str | None) -> list[str]:
    """Lower-case words without punctuation; null counts as empty."""
    return _word.findall((text or "").lower())


def rolling_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` word numbers."""
    total = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for k in range(size):
        total = total * BASE + ids[k:k + len(total)]
    return total


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` up to its ``high``, one after the other."""
    sizes = high - low
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BenchmarkIndex:
    """Seeds of benchmark items, by their hash.  An item shorter than a seed is one seed."""

    def __init__(self, items: list[tuple[int, str]], seed_words: int):
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        seeds: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = defaultdict(list)
        for item_id, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in word_list(text)], np.uint64)
            if len(ids):
                size = min(seed_words, len(ids))
                hashes = rolling_hashes(ids, size)
                seeds[size].append((hashes, np.full(len(hashes), len(self.items)), np.arange(len(hashes))))
                self.items.append((item_id, ids))
        self.words = np.array([len(ids) for _, ids in self.items])
        self.seeds = {}
        for size, parts in seeds.items():
            hashes, item, place = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.seeds[size] = (hashes[order], order, item, place)

    def shared_seeds(self, ids: np.ndarray, min_coverage: float) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(item, seed size, places in the document, places in the item) for items with shared seeds.

        Tiles lie within shared seeds, so an item whose shared seeds hold less than ``min_coverage`` of its
        words is left out before its places are paired with those of the document.
        """
        unknown = np.r_[0, np.cumsum(ids == 0)]
        for size, (hashes, order, item, place) in self.seeds.items():
            if len(ids) < size:
                continue
            whole = np.flatnonzero(unknown[size:] == unknown[:-size])
            found = rolling_hashes(ids, size)[whole]
            by_hash = np.argsort(found, kind="stable")
            found, whole = found[by_hash], whole[by_hash]
            distinct = np.unique(found)
            # Seeds are numbered by item and place, so sorting their numbers groups them by item.
            shared = np.sort(order[ranges(np.searchsorted(hashes, distinct), np.searchsorted(hashes, distinct, "right"))])
            if not len(shared):
                continue
            items, in_item = item[shared], place[shared]
            starts = np.flatnonzero(np.r_[True, np.diff(items) > 0])
            ends = np.r_[starts[1:], len(shared)]
            # Each seed adds the words up to the next one of its item, the last one all of its own.
            added = np.minimum(np.r_[np.diff(in_item), size], size)
            added[ends - 1] = size
            enough = np.add.reduceat(added, starts) >= min_coverage * self.words[items[starts]]
            for start, end in zip(starts[enough], ends[enough], strict=True):
                k, own = int(items[start]), self.items[items[start]][1]
                wanted = rolling_hashes(own, size)[in_item[start:end]]
                low, high = np.searchsorted(found, wanted), np.searchsorted(found, wanted, "right")
                a, b = whole[ranges(low, high)], np.repeat(in_item[start:end], high - low)
                equal = np.all([ids[a + j] == own[b + j] for j in range(size)], axis=0)
                if equal.any():
                    yield k, size, a[equal], b[equal]


def tiles(in_doc: np.ndarray, in_item: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from shared seeds: (place in document, place in item, words) of each tile."""
    order = np.lexsort((in_doc, in_doc - in_item))
    a, b = in_doc[order], in_item[order]
    cut = np.flatnonzero(np.r_[True, (np.diff(a) != 1) | (np.diff(b) != 1), True])
    waiting = [(-(int(e - s) + size - 1), int(a[s]), int(b[s])) for s, e in zip(cut, cut[1:], strict=False)]
    heapq.heapify(waiting)
    doc_marks: set[int] = set()
    item_marks: set[int] = set()
    done = []
    while waiting:
        length, i, j = heapq.heappop(waiting)
        free = [i + k not in doc_marks and j + k not in item_marks for k in range(-length)]
        if all(free):
            doc_marks.update(range(i, i - length))
            item_marks.update(range(j, j - length))
            done.append((i, j, -length))
            continue
        start = None  # what is left of the match between earlier tiles
        for k, ok in enumerate([*free, False]):
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= size:
                    heapq.heappush(waiting, (start - k, i + start, j + start))
                start = None
    return done


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                 seed_words: int = SEED_WORDS) -> DataFrame:
    """(doc_id, item_id, item_words, matched_words, coverage, tiles) for each document of ``docs``
    (doc_id, text) that holds at least ``min_coverage`` of the words of an item of ``benchmark``
    (item_id, text) in common passages of ``seed_words`` words or more.

    Null and empty texts match nothing.  Repeated documents and items give repeated rows.
    """
    spark = docs.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    schema = "doc_id long, item_id long, item_words int, matched_words int, coverage double, tiles int"
    texts = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    found = None
    for block in range(blocks):
        part = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull())
        if blocks > 1:
            part = part.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([(r[0], r[1]) for r in part.collect()])

        def run(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = BenchmarkIndex(shared.value, seed_words)
            number = index.numbers.get
            for frame in frames:
                rows = []
                for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                    ids = np.array([number(w, 0) for w in word_list(text)], np.uint64)
                    for k, size, in_doc, in_item in index.shared_seeds(ids, min_coverage):
                        item_id, own = index.items[k]
                        found = tiles(in_doc, in_item, size)
                        matched = sum(n for _, _, n in found)
                        if matched >= min_coverage * len(own):
                            rows.append((doc_id, item_id, len(own), matched, matched / len(own), len(found)))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "item_words", "matched_words", "coverage", "tiles"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        rows = texts.mapInPandas(run, schema)
        found = rows if found is None else found.unionByName(rows)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item it covers."""
    return contaminated(read_table(spark, folder, "documents", ["doc_id", "text"]),
                        read_table(spark, folder, "benchmark", ["item_id", "text"]))
