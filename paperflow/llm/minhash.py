"""Near-duplicate detection on word shingles with SuperMinHash signatures.

1. Every text becomes its set of word shingles, and each distinct set gets a SuperMinHash signature
   (Ertl, 2017): an element visits the slots in an order of its own, with a rank that grows at each
   step.  The ranks of one element are correlated, which makes estimates less variable than
   independent hashes, and the walk stops as soon as no slot can get a smaller rank.
2. Signatures are cut into bands.  Sets that agree on a band are compared by signature; sets linked by
   steps of similar signatures form a cluster.
3. Inside a cluster links are confirmed on the full sets, and union-find groups what they connect.

Members of a band or a cluster are never paired with each other at large.  A member is compared only with
those not reached yet, and only links that reach a new member are kept.  What is too large for
one task is dealt to blocks, and every two blocks meet in some task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.operators.graph import components
from paperflow.session import ensure_reliable_checkpoints
from paperflow.sources.tables import read_table, spread

# A pair of similarity 0.8 agrees on no band with a probability of 1e-7, (1 - 0.8 ** 5) ** 40.
BANDS, BAND_SLOTS = 40, 5
SLOTS = BANDS * BAND_SLOTS
# How far the similarity of two signatures may lie below that of their sets: five standard errors.
MARGIN = 0.1
# Elements hashed together, and what one task compares: sets of a band, shingles of a cluster.  All only bound memory.
ELEMENTS_AT_ONCE, SETS_AT_ONCE, SHINGLES_AT_ONCE = 50_000, 200_000, 2_000_000

_STEP, _LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFFFFFFFF)


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    A-Z is lower-cased and words are split at ASCII white space.  A text with fewer words than a
    shingle is one shingle; without words (or null) it has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    return np.unique(np.array([digest(joined[a:b - 1]) for a, b in zip([0, *ends], ends[size - 1:], strict=False)], np.uint64))


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()


def _scattered(x: np.ndarray) -> np.ndarray:
    """64 random-looking bits for each value."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One SuperMinHash signature for each set, as ranks with the step in their upper 32 bits."""
    found = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    elements, owners = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for start in range(0, len(elements), ELEMENTS_AT_ONCE):
        x, owner = elements[start:start + ELEMENTS_AT_ONCE], owners[start:start + ELEMENTS_AT_ONCE]
        order = np.zeros((0, slots), np.uint16)
        for step in range(slots):
            # Each element swaps a random later slot of its order to the front and visits it.
            drawn = _scattered(x + _STEP * np.array(step + 1, np.uint64))
            pick = step + ((drawn & _LOW) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
            rows = np.arange(len(x))
            slot = order[rows, pick].astype(np.int64) if step else pick
            np.minimum.at(found.ravel(), owner * slots + slot, np.uint64(step << 32) | drawn >> np.uint64(32))
            # Ranks of later steps are larger, so a set is complete when all its slots were filled by now.
            first = owner[0]
            going = (found[first:owner[-1] + 1].max(axis=1) >= np.uint64(step + 1 << 32))[owner - first]
            if not going.any():
                break
            if not step:
                order, rows, pick = np.tile(np.arange(slots, dtype=np.uint16), (going.sum(), 1)), np.arange(going.sum()), pick[going]
                order[rows, pick] = 0
            else:
                order[rows, pick] = order[:, step]
                order = order[going]
            x, owner = x[going], owner[going]
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One number for each band of each signature."""
    keys = np.zeros((len(found), BANDS), np.uint64)
    for ranks in np.moveaxis(found.reshape(-1, BANDS, BAND_SLOTS), 2, 0):
        keys = _scattered(keys + _STEP ^ ranks)
    return keys.view(np.int64)


def spanning_links(members: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all members which steps between near members connect.

    ``near`` tells which of the given members are near one.  Members already reached are not compared again.
    """
    left = np.arange(members)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            member = reached.pop()
            hit = near(member, left)
            for other in left[hit]:
                yield member, other
            reached += left[hit].tolist()
            left = left[~hit]


def similar_signatures(prints: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links between signatures that agree on at least a share of ``least`` of their slots."""
    return spanning_links(len(prints), lambda one, others: np.count_nonzero(prints[others] == prints[one], axis=1) >= least * prints.shape[1])


def similar_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets whose intersection is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    names, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets, marked = np.split(ids, np.cumsum(sizes)[:-1]), np.zeros(len(names), np.int64)

    def near(one: int, others: np.ndarray) -> np.ndarray:
        marked[sets[one]] = 1
        starts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(marked[np.concatenate([sets[k] for k in others])], starts)
        marked[sets[one]] = 0
        return 100 * shared >= percent * (sizes[one] + sizes[others] - shared)

    return spanning_links(len(sets), near)


def signed_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, size, digest, print, bands) of the shingle set of every row of ``docs`` (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 500):
                batch = whole.slice(k, 500)
                sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column(1)]
                found = signatures(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_digest(s) for s in sets], pa.binary()),
                    pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary()),
                    pa.array(list(band_keys(found)), pa.list_(pa.int64()))], ["id", "size", "digest", "print", "bands"])

    return spread(docs).mapInArrow(run, "id long, size long, digest binary, print binary, bands array<long>")


def _in_blocks(rows: DataFrame, group: list[str], blocks: Column) -> DataFrame:
    """``rows`` (node, ...) with a ``task`` number, so that any two rows of a group share a task.

    A group of more than one block is dealt out by node, and every two of its blocks are a task.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (rows.withColumn("blocks", blocks).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("task", F.xxhash64(*group, F.least(own, "other"), F.greatest(own, "other"))).drop("blocks", "other"))


def _linked(rows: DataFrame, column: str, find: Callable[[list], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that ``find`` makes between the values of ``column`` of the nodes of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = ((t, n, v) for b in batches for t, n, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), strict=True))
        for _, members in groupby(each, lambda row: row[0]):
            nodes, values = zip(*((n, v.as_py()) for _, n, v in members), strict=True)
            links = [(nodes[a], nodes[b]) for a, b in find(values)] if len(nodes) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    return rows.select("task", "node", column).repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, component_id) of every row of ``docs``.

    Rows are linked if the intersection of their shingle sets is at least ``percent`` (50 or more) of the union.
    ``component_id`` is the smallest id that such links lead to, the row's own included.  Texts without words
    are linked with nothing.  Repeated rows are returned as often as they occur.  Rows without an id take
    the component of rows with the same set, or null if there are none.  Other columns are ignored.
    """
    ensure_reliable_checkpoints(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = signed_sets(texts, shingle_words).checkpoint()
    # One node for each distinct set.  Equal ids can stand for several sets, so nodes are numbered.
    nodes = (rows.where("size > 0 AND id IS NOT NULL").groupBy("digest")
             .agg(F.min("id").alias("id"), F.any_value("size").alias("size"), F.any_value("print").alias("print"), F.any_value("bands").alias("bands"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    places = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = places.groupBy("band", "key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    met = places.join(shared, ["band", "key"]).join(nodes.select("node", "print"), "node")
    least = percent / 100 - MARGIN
    close = _linked(_in_blocks(met, ["band", "key"], F.ceil(F.col("sets") / SETS_AT_ONCE)), "print",
                    lambda prints: similar_signatures(np.frombuffer(b"".join(prints), np.uint8).reshape(-1, SLOTS), least))
    clusters = components(close)
    weighed = clusters.join(nodes.select("node", "id", "digest", "size"), "node")
    sizes = weighed.groupBy("component").agg(F.ceil(F.sum("size") / SHINGLES_AT_ONCE).alias("parts"))
    members = weighed.join(sizes, "component").join(texts, "id").withColumn("own", F.struct("text", "digest"))

    def confirmed(found: tuple[dict, ...]) -> Iterator[tuple[int, int]]:
        sets = [shingle_set(row["text"], shingle_words) for row in found]
        # Another row can have the node's id and another text.
        own = [k for k, row in enumerate(found) if set_digest(sets[k]) == row["digest"]]
        return ((own[a], own[b]) for a, b in similar_sets([sets[k] for k in own], percent))

    links = _linked(_in_blocks(members, ["component"], F.col("parts")), "own", confirmed)
    linked = nodes.select("node", "digest", "id").join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node"))
    lowest = linked.groupBy("group").agg(F.min("id").alias("component_id"))
    labels = linked.join(lowest, "group").select("digest", "component_id")
    return rows.join(labels, "digest", "left").select("id", "size", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, on two-word shingles, and which document of it stays."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return near_duplicates(docs, shingle_words=2, percent=80).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
