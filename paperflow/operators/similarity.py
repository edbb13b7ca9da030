"""Near-duplicate sets by banded MinHash (locality-sensitive hashing).

Every set gets ``bands * rows`` min-hashes.  Hash ``i`` of a token is derived from one
64-bit hash by double hashing, h1 + i * h2 modulo a prime above 2^32, so each token is
hashed once and the rest is integer arithmetic.  Sets whose min-hashes agree on all
rows of some band become candidates; the exact Jaccard index of each candidate pair is
then computed from the sets themselves.

With 16 bands of 8 rows (128 min-hashes), a pair with Jaccard 0.9 is a candidate with
probability 0.99988 and one with 0.85 with 0.994, while pairs that merely share common
words (Jaccard 0.3) almost never are (about 0.001), which keeps exact verification small.
Candidates are verified exactly, so false candidates only cost work.  Most of them are
dropped where they meet, by the sizes of the sets and one bit of every min-hash, so that sets are only
fetched for pairs that are likely to be similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from paperflow.functions.text import jaccard
from paperflow.session import ensure_reliable_checkpoints, run_folder

PRIME = 4_294_967_311  # smallest prime above 2^32
# Sets that are hashed together; so few fit into a processor's cache.
SETS_AT_ONCE = 100


def minhash_signatures(sets: DataFrame, tokens: str, n_hashes: int) -> DataFrame:
    """``sets`` with sig in place of ``tokens``; sig[i] is the i-th min-hash of the tokens.  No set is empty."""
    kept = [f for f in sets.schema if f.name != tokens]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(batch.num_columns - 1)
            hashes = lists.flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
            sig = np.empty((len(ends), n_hashes), np.int64)
            for k in range(0, len(ends), SETS_AT_ONCE):
                first = ends[k - 1] if k else 0
                some = hashes[first:ends[min(k + SETS_AT_ONCE, len(ends)) - 1]]
                starts = np.r_[first, ends[k:k + SETS_AT_ONCE][:-1]] - first
                low, high = some & np.uint64(0xFFFFFFFF), some >> np.uint64(32)
                for i in range(n_hashes):
                    mixed = low + np.uint64(i) * high
                    sig[k:k + SETS_AT_ONCE, i] = np.minimum.reduceat(mixed - mixed // np.uint64(PRIME) * np.uint64(PRIME), starts)
            offsets = pa.array(np.arange(len(sig) + 1, dtype=np.int32) * np.int32(n_hashes))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, sig.ravel())],
                                             names=[*(f.name for f in kept), "sig"])

    hashed = sets.select(*(f.name for f in kept), F.transform(tokens, lambda t: F.xxhash64(t)).alias("hashes"))
    return hashed.mapInArrow(run, StructType([*kept, StructField("sig", ArrayType(LongType()))]))


def _bits(n_hashes: int) -> Column:
    """The lowest bit of every min-hash in ``sig``, 64 to a number."""
    return F.array(*[reduce(Column.bitwiseOR, [F.shiftleft(F.col("sig")[i].bitwiseAND(F.lit(1)), i - low) for i in range(low, min(low + 64, n_hashes))])
                     for low in range(0, n_hashes, 64)])


def candidate_pairs(signatures: DataFrame, bands: int, rows: int, threshold: float) -> DataFrame:
    """Distinct (a, b), a < b, of items agreeing on every min-hash of at least one band.

    ``signatures`` has item, n (the size of the set), buckets and bits.  Pairs are left out if their sizes rule out a
    Jaccard index of ``threshold``, or if more bits differ than six standard deviations above the mean at ``threshold``.
    """
    hashes, differ = bands * rows, (1 - threshold) / 2
    most = hashes * differ + 6 * sqrt(hashes * differ * (1 - differ))
    numbers = range(-(-hashes // 64))
    met = signatures.select("item", "n", *[F.col("bits")[k].alias(f"bits{k}") for k in numbers], F.explode("buckets").alias("bucket"))
    a, b = met.alias("a"), met.alias("b")
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"a.bits{k}").bitwiseXOR(F.col(f"b.bits{k}"))) for k in numbers])
    near = (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * F.lit(threshold - 1e-9)) & (apart <= most)
    return (a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.item") < F.col("b.item")) & near)
            .select(F.col("a.item").alias("a"), F.col("b.item").alias("b")).distinct())


def _sets(texts: DataFrame) -> DataFrame:
    """(item, s, digest): the sorted set of an item's tokens."""
    # Comes out of a generator, so that a filter on the set does not split the text once more.
    return (texts.select("item", F.explode(F.array(F.sort_array(F.array_distinct("tokens")))).alias("s"))
            .withColumn("digest", F.sha2(F.concat_ws("\u0001", "s"), 256)))


def near_duplicates(members: DataFrame, item: str = "item", token: str = "token",
                    threshold: float = 0.9, bands: int = 16, rows: int = 8, min_size: int = 10) -> DataFrame:
    """``near_duplicate_sets`` of (item, token) rows; repeats are harmless."""
    texts = members.groupBy(F.col(item).alias("item")).agg(F.collect_set(token).alias("tokens"))
    return near_duplicate_sets(texts, threshold, bands, rows, min_size)


def near_duplicate_sets(texts: DataFrame, threshold: float = 0.9, bands: int = 16, rows: int = 8, min_size: int = 10) -> DataFrame:
    """Pairs (a, b, similarity), a < b, of items whose token sets have Jaccard >= ``threshold``.

    ``texts`` holds one row (item, tokens) for each item; repeated tokens count once.  Sets with fewer than
    ``min_size`` distinct tokens are left out.

    Items with identical sets are grouped first (by a digest of the sorted set): their
    pairs have similarity 1 and need no comparison, and only one representative per
    group enters the banding, so a large group of copies is not paired again in
    every band.  Representative pairs are expanded back to all member pairs.
    """
    ensure_reliable_checkpoints(texts.sparkSession)
    large = _sets(texts).where(F.size("s") >= min_size)
    signed = minhash_signatures(large.select("item", "digest", F.size("s").alias("n"), "s"), "s", bands * rows)
    buckets = F.array(*[F.xxhash64(F.lit(b), *[F.col("sig")[b * rows + r] for r in range(rows)]) for b in range(bands)])
    # Texts are split once for all sets; what is kept of a set is small.
    sketches = signed.select("item", "digest", "n", buckets.alias("buckets"), _bits(bands * rows).alias("bits")).checkpoint()
    reps = sketches.groupBy("digest").agg(F.min(F.struct("item", "n", "buckets", "bits")).alias("rep")).select("rep.*")
    # Read back from files, whose size tells Spark how to look up the few texts that are needed again.
    path = run_folder(texts.sparkSession, "near-duplicates")
    candidate_pairs(reps, bands, rows, threshold).write.parquet(path)
    pairs = texts.sparkSession.read.schema(StructType([StructField(c, texts.schema["item"].dataType) for c in "ab"])).parquet(path)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
    sets = _sets(texts.join(wanted, "item", "left_semi"))
    scored = (pairs.join(sets.select(F.col("item").alias("a"), F.col("s").alias("sa"), F.col("digest").alias("da")), "a")
              .join(sets.select(F.col("item").alias("b"), F.col("s").alias("sb"), F.col("digest").alias("db")), "b")
              .select("da", "db", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
              .where(F.col("similarity") >= threshold))

    # Expand representative pairs to the members of both groups.
    ga = sketches.select(F.col("item").alias("x"), F.col("digest").alias("da"))
    gb = sketches.select(F.col("item").alias("y"), F.col("digest").alias("db"))
    across = scored.join(ga, "da").join(gb, "db").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity")
    # Pairs inside a group of identical sets.
    within = (ga.join(gb, F.col("da") == F.col("db")).where(F.col("x") < F.col("y"))
              .select(F.col("x").alias("a"), F.col("y").alias("b"), F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
