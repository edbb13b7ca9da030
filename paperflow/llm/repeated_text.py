"""Removes long repeated passages by bucket-pointer refinement, as in suffix-array construction.

A passage repeats if its string of ``length`` bytes also starts at another place.  Sorting every
suffix of the corpus would decide that, but most suffixes are settled long before they are sorted
to full depth:

1. Every string of ``length`` bytes is put into the bucket of one short gram in it, the one with the
   smallest hash.  Equal strings share that gram and its place, and neighbouring strings mostly share
   it too, so a bucket entry stands for a whole run of strings.  Entries alone in their bucket are
   settled: nothing repeats there.
2. The other buckets are refined by the bytes of the whole run.  If two runs are equal, all their
   strings repeat.
3. Where a bucket holds different runs, their strings are compared one by one.  The identifier of a
   string's bucket is combined with the identifiers of the buckets that start one gram, then two grams,
   then four grams later, each step reusing the identifiers of the last, until they cover the string.
   Sorting these identifiers shows which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.llm.batches import whole_groups
from paperflow.session import run_folder
from paperflow.sources.tables import read_table, spread

LENGTH = 400
# Grams that cover a string; refinement doubles the covered part until it is whole.
GRAMS = 8
# Bytes of a text looked at together; only bounds memory.
BYTES_AT_ONCE = 1 << 20
# Runs that one task compares; a bucket with more is dealt out by the gram's place in the string.
RUNS_AT_ONCE = 20_000
# Stands for a missing id in joins.
NO_ID = -(1 << 63)

_BASE = 0x9E3779B97F4A7C15
_values = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    """The hashes with all bits depending on each other."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(31)


class RollingHash:
    """Hashes of any substrings of a byte string from its prefix sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, len(data).bit_length())
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_values[data] * _powers(_BASE, size)[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes."""
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size])


def bucket_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first, last, place, gram, run) of the bucket entries of a text of ``length`` bytes or more.

    The strings that start at ``first`` to ``last`` have their smallest gram at ``place``.  ``gram``
    identifies it, ``run`` the bytes of all these strings and where the gram is in them.
    """
    size = length // GRAMS
    width, strings = length - size + 1, len(data) - length + 1
    hashes = RollingHash(data)
    grams = hashes.grams(size)
    # The place in the low bits breaks ties; the first of equal grams counts.
    keys = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:len(grams)] = grams & np.uint64(~0xFFFFFF & (1 << 64) - 1) | np.arange(len(grams), dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1:width - 1 + strings]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:strings]
    smallest = np.minimum(ahead, behind)
    first = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
    last = np.r_[first[1:], strings] - 1
    place = (smallest[first] & np.uint64(0xFFFFFF)).astype(np.int64)
    shape = ((place - first) * length + last - first).astype(np.uint64)
    return first, last, place, grams[place], _mixed(hashes.of(first, last + length) + shape)


def string_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket identifiers of all strings of ``length`` bytes, refined from those of their grams."""
    covered = length // GRAMS
    buckets = RollingHash(data).grams(covered)
    while covered < length:
        buckets = _mixed(buckets[:-covered] * np.uint64(3) + buckets[covered:])
        covered *= 2
    return buckets


def _entries(texts: DataFrame, length: int) -> DataFrame:
    """The bucket entries of all texts.

    Equal runs in one text repeat, so they are one entry with their number in ``times``.  Where
    they stand is told by extra rows with ``times`` 0.
    """
    names = ("first", "last", "place", "gram", "run", "times")
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.int64()), *((n, pa.int64()) for n in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k, body in enumerate(batch.column(2)):
                data = np.frombuffer(body.as_buffer(), np.uint8)
                if len(data) < length:
                    continue
                parts = []
                for start in range(0, len(data) - length + 1, BYTES_AT_ONCE):
                    runs = bucket_runs(data[start:start + BYTES_AT_ONCE + length - 1], length)
                    parts.append((*(r + start for r in runs[:3]), *runs[3:]))
                first, last, place, gram, run = (np.concatenate(c) for c in zip(*parts, strict=True))
                _, one, which, times = np.unique(gram * np.uint64(3) + run, return_index=True, return_inverse=True, return_counts=True)
                found.append((np.full(len(one), k), first[one], last[one], place[one], gram[one].view(np.int64), run[one].view(np.int64), times))
                if len(one) < len(first):
                    again = times[which] > 1
                    start, end = first[again], last[again]
                    apart = start[1:] > end[:-1] + length
                    start, end = start[np.r_[True, apart]], end[np.r_[apart, True]]
                    found.append((np.full(len(start), k), start, end, start, *[np.zeros(len(start), np.int64)] * 3))
            if found:
                rows, *columns = (np.concatenate(c) for c in zip(*found, strict=True))
                ids = [batch.column(c).take(pa.array(rows)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], schema=schema)

    return spread(texts).mapInArrow(run, "doc_id long, digest long, first long, last long, place long, gram long, run long, times long")


def _compared(runs: DataFrame, length: int) -> DataFrame:
    """Repeated stretches of runs that differ from all others in their bucket.

    ``runs`` has gram, slice, doc_id, digest, first, lone and bytes.  Runs that are not ``lone``
    repeat as a whole already and only serve for comparison.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2, RUNS_AT_ONCE):
            parts = [b.column(6) for b in table.to_batches()]
            sizes = np.concatenate([np.array([len(x.as_buffer()) for x in p], np.int64) for p in parts]) - length + 1
            buckets = np.concatenate([string_buckets(np.frombuffer(x.as_buffer(), np.uint8), length) for p in parts for x in p])
            order = np.argsort(buckets, kind="stable")
            same = buckets[order][1:] == buckets[order][:-1]
            repeats = np.zeros(len(buckets), bool)
            repeats[order] = np.r_[same, False] | np.r_[False, same]
            row = np.repeat(np.arange(len(sizes)), sizes)
            repeats &= table.column("lone").to_numpy()[row]
            edge = np.r_[True, row[1:] != row[:-1]]
            starts = np.flatnonzero(repeats & (edge | ~np.r_[False, repeats[:-1]]))
            ends = np.flatnonzero(repeats & (np.r_[edge[1:], True] | ~np.r_[repeats[1:], False]))
            if len(starts):
                base = table.column("first").to_numpy() - (np.cumsum(sizes) - sizes)
                rows = pa.array(row[starts])
                found = pa.Table.from_arrays(
                    [table.column("doc_id").take(rows), table.column("digest").take(rows), pa.array(starts + base[row[starts]]),
                     pa.array(ends + base[row[starts]] + length)], schema=schema)
                yield from found.combine_chunks().to_batches()

    return runs.repartition("gram", "slice").sortWithinPartitions("gram", "slice").mapInArrow(
        run, "doc_id long, digest long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row: which bytes repeat, and those that stay.

    ``spans`` are the longest runs (start, end) of bytes that lie in a string of ``length`` bytes
    which also starts elsewhere, in the same text or another; overlapping ones count.  ``length``
    is a multiple of 8.  Null texts count as empty, and shorter texts than ``length`` stay whole.
    Repeated rows count as different texts, so they remove each other.  Ids may be null.
    """
    # Both joins with the texts read these three columns, so they share one shuffle.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text_col).alias("digest"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))
    path = run_folder(docs.sparkSession, "repeated-text")
    _entries(texts, length).write.parquet(path)
    entries = docs.sparkSession.read.parquet(path)
    row = F.struct("doc_id", "digest", "first", "last", "place")
    runs = entries.where("times > 0").groupBy("gram", "run").agg(F.sum("times").alias("n"), F.min(row).alias("row"))
    equal = entries.where("times = 1").join(runs.where("n > 1").select("gram", "run"), ["gram", "run"])
    stretch = ("doc_id", "digest", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    whole = entries.where("times = 0").select(*stretch).unionByName(equal.select(*stretch))

    # Buckets with different runs, dealt out by the gram's place in the string where there are many.
    places = length - length // GRAMS + 1
    mixed = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(
        "gram", F.ceil(places / F.least(F.lit(places), F.ceil(F.col("kinds") / RUNS_AT_ONCE))).alias("width"))
    slices = runs.join(mixed, "gram").select("gram", "width", (F.col("n") == 1).alias("lone"), "row.*").select(
        "*", F.explode(F.sequence(F.floor((F.col("place") - F.col("last")) / F.col("width")),
                                  F.floor((F.col("place") - F.col("first")) / F.col("width")))).alias("slice")).select(
        "gram", "slice", "lone", "doc_id", "digest",
        F.greatest("first", F.expr("place - (slice + 1) * width + 1")).alias("first"), F.least("last", F.expr("place - slice * width")).alias("last"))
    # A text's list is no longer than the text.
    wanted = slices.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("gram", "slice", "lone", "first", "last")).alias("runs"))
    one = texts.join(wanted, ["doc_id", "digest"]).select("doc_id", "digest", F.explode(F.transform("runs", lambda r: F.struct(
        r["gram"].alias("gram"), r["slice"].alias("slice"), r["lone"].alias("lone"), r["first"].alias("first"),
        F.substring("body", (r["first"] + 1).cast("int"), (r["last"] - r["first"] + length).cast("int")).alias("bytes")))).alias("r"))
    compared = _compared(one.select("r.gram", "r.slice", "doc_id", "digest", "r.first", "r.lone", "r.bytes"), length)
    spans = whole.unionByName(compared).groupBy("doc_id", "digest").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans_of, kept, sizes = [], [], [], []
            for doc_id, body, spans in zip(*batch.columns, strict=True):
                data, merged, parts, at = body.as_py(), [], [], 0
                for span in spans.as_py() or ():
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                for span in merged:
                    parts.append(data[at:span["start"]])
                    at = span["end"]
                ids.append(None if doc_id.as_py() == NO_ID else doc_id.as_py())
                sizes.append(len(data))
                spans_of.append(merged)
                kept.append(b"".join([*parts, data[at:]]))
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(spans_of, span_type),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return texts.join(spans, ["doc_id", "digest"], "left").select("doc_id", "body", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def as_text(kept: Column) -> Column:
    """Bytes as text; a character that was cut becomes the replacement character."""
    return F.make_valid_utf8(kept.cast("string")).alias("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        as_text(F.col("kept")))
