"""Near-duplicate detection on SimHash fingerprints with a Gray-order hierarchical index.

1. Every text gets a 64-bit fingerprint: the bitwise majority of the hashes of its word
   shingles.
2. Two fingerprints that differ in at most ``d`` bits agree on at least two of ``d + 2``
   blocks of bits.  Distinct fingerprints are therefore grouped once for each pair of
   blocks; every link lies inside some group, and no group of unrelated texts grows large.
3. Inside a group fingerprints are sorted by Gray rank.  Runs that share their leading bits
   become nodes of a tree, coarser patterns above finer ones.  Two branches are followed
   together only while the bits in which their patterns differ stay within ``d``; all pairs
   below other branches are skipped at once.
4. Links become connected components, labelled by their smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.llm.batches import whole_groups
from paperflow.operators.graph import components
from paperflow.session import ensure_reliable_checkpoints
from paperflow.sources.tables import read_table, spread

SEED = 42
# Bits by which each level of the index refines the level above it.
LEVEL_BITS = 8
# Node pairs looked at together, and fingerprints held by one task; both only bound memory.
PAIRS_AT_ONCE = 2_000_000
ROWS_AT_ONCE = 1_000_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of the UTF-8 text; no words (or null) gives zero.

    A-Z is lower-cased and words are split at ASCII white space.  A text with fewer words
    than a shingle is one shingle.  A bit is set when more than half the hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    total, hashes = np.zeros(64, np.int64), [
        digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1:], strict=False)]
    for k in range(0, len(hashes), 65_536):
        block = np.array(hashes[k:k + 65_536], ">u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print) of every row; ``print`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "print"])
    rows = spread(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")))
    return rows.mapInArrow(run, "id long, print long")


def _block_masks(max_distance: int) -> list[int]:
    """One mask for each pair of the ``max_distance + 2`` bit blocks."""
    edges = [64 * k // (max_distance + 2) for k in range(max_distance + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def _masked_first(prints: np.ndarray, mask: int) -> np.ndarray:
    """The fingerprints with the bits of ``mask`` moved to the front."""
    order = sorted(range(63, -1, -1), key=lambda bit: not mask >> bit & 1)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    moved = np.packbits(bits[:, [63 - bit for bit in order]], axis=1)
    return np.ascontiguousarray(moved).view(">u8").ravel().astype(np.uint64)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(prints: np.ndarray, shared_bits: int, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of Gray-sorted, distinct fingerprints that agree on their first
    ``shared_bits`` bits and differ in at most ``max_distance`` others."""
    depths = [*range(shared_bits, 64, LEVEL_BITS), 64]
    patterns = [prints >> np.uint64(64 - d) for d in depths]
    starts = [np.flatnonzero(np.r_[True, p[1:] != p[:-1]]) for p in patterns]
    first = np.arange(len(starts[0]))
    first = first[np.diff(np.r_[starts[0], len(prints)]) > 1]
    stack = [(0, first, first)]
    while stack:
        level, left, right = stack.pop()
        if level == len(depths) - 1:
            yield left[left != right], right[left != right]
            continue
        below = starts[level + 1]
        children = np.r_[np.searchsorted(below, starts[level]), len(below)]
        wide = children[right + 1] - children[right]
        pairs = (children[left + 1] - children[left]) * wide
        if len(left) > 1 and pairs.sum() > PAIRS_AT_ONCE:
            half = len(left) // 2
            stack += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        source = np.repeat(np.arange(len(left)), pairs)
        place = np.arange(len(source)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        a, b = children[left][source] + place // wide[source], children[right][source] + place % wide[source]
        seen = patterns[level + 1][below]
        near = (a <= b) & (np.bitwise_count(seen[a] ^ seen[b]) <= max_distance)
        stack.append((level + 1, a[near], b[near]))


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of linked members; every set ends up pointing at its first member."""
    while True:
        while not np.array_equal(parent, up := parent[parent]):
            parent[:] = up
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def _group_links(mask: int, prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links that connect each set of near fingerprints, one for each member but the first."""
    moved = _masked_first(prints, mask)
    order = np.argsort(gray_rank(moved))
    parent = np.arange(len(order))
    for a, b in close_pairs(moved[order], mask.bit_count(), max_distance):
        _merge(parent, a, b)
    linked, nodes = np.flatnonzero(parent != np.arange(len(parent))), nodes[order]
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[parent[linked]])], ["a", "b"])


def links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Edges (a, b) that connect all rows of ``nodes`` (node, print) whose fingerprints
    are linked by steps of at most ``max_distance`` bits inside a group."""
    masks = _block_masks(max_distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2, ROWS_AT_ONCE):
            way, _, prints, ids = (table.column(k).to_numpy() for k in range(4))
            for k in np.unique(way):
                mine = np.flatnonzero(way == k)
                yield _group_links(masks[k], prints[mine].view(np.uint64), ids[mine], max_distance)

    keyed = nodes.select(
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("way", "bits"), "print", "node")
    return (keyed.repartition("way", "bits").sortWithinPartitions("way", "bits")
            .mapInArrow(run, "a long, b long"))


def near_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached by steps between fingerprints
    at most ``max_distance`` bits apart.  Null and empty texts have fingerprint zero and
    link like any other.  Repeated rows are returned as often as they occur.  Rows without
    an id take the component of their fingerprint, or null if no row with an id has it.
    """
    ensure_reliable_checkpoints(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("id").alias("node"))
    found = components(links(nodes.where("node IS NOT NULL"), max_distance)).withColumnRenamed("component", "low")
    labels = nodes.join(found, "node", "left").select("print", F.coalesce("low", "node").alias("component_id"))
    return prints.join(labels, "print").select("id", "print", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return near_groups(docs, shingle_words=3, max_distance=2).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
