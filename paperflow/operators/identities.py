"""Tells apart people who share a name, by the other names beside theirs.

Two items with a name belong to one person of that name if they share another name too, or if a chain
of such pairs links them.  Names that stand on exactly the same items are one group: any two of its names
link all items of the group, so a long list of authors that comes back as a whole is one name.

Names are dealt into blocks, and an item's list is sent once to each block that has names on it.  The pairs of names on
an item are made only inside a task, which keeps each pair once however many items have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperflow.operators.ordering import numbered

MIN_BLOCKS = 128
# Names, and items under them, that a block holds on average at most.
BLOCK_NAMES, BLOCK_ITEMS = 10_000, 1_000_000
# Pairs that a task looks up together.
PAIRS = 1 << 18


def _lowest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted nodes of the links a - b, and the lowest node that each one reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, low = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        x, y = low[a], low[b]
        apart = x != y
        if not apart.any():
            return nodes, nodes[low]
        a, b = a[apart], b[apart]
        np.minimum.at(low, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (low[low] != low).any():
            low = low[low]


class _Links:
    """Which pairs of names are linked; a pair without a link is on its own."""

    def __init__(self) -> None:
        self.nodes = self.low = np.empty(0, np.int64)
        self.new, self.waiting = [], 0

    def find(self, pairs: np.ndarray) -> np.ndarray:
        if not len(self.nodes):
            return pairs
        at = np.minimum(np.searchsorted(self.nodes, pairs), len(self.nodes) - 1)
        return np.where(self.nodes[at] == pairs, self.low[at], pairs)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.find(a), self.find(b)
        self.new.append((a[a != b], b[a != b]))
        self.waiting += len(self.new[-1][0])
        if self.waiting > max(PAIRS, len(self.nodes) // 2):
            self.merge()

    def merge(self) -> None:
        a, b = zip((self.nodes, self.low), *self.new)
        self.nodes, self.low = _lowest(np.concatenate(a), np.concatenate(b))
        self.new, self.waiting = [], 0


def _people(blocks: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(number, item, mark) for the names of each row's block: items of one person have the same mark."""
    links, found = _Links(), []
    for batch in batches:
        lists = batch.column("all")
        names, sizes = lists.flatten().to_numpy().astype(np.int64), lists.value_lengths().to_numpy()
        row, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        own = np.flatnonzero(names % blocks == batch.column("block").to_numpy()[row])
        ends = np.cumsum(sizes[row[own]])
        for part in np.split(own, np.flatnonzero(np.diff(ends // PAIRS)) + 1):
            if not len(part):
                continue
            # Every name of the part beside all names of its item; the name itself gives way to the first other one.
            length, start = sizes[row[part]], starts[row[part]]
            first = names[np.where(part == start, start + 1, start)]
            place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - start, length)
            name, mark = np.repeat(names[part], length), (names[part] << 32) | first
            other = np.where(names[place] == name, np.repeat(first, length), names[place])
            links.add((name << 32) | other, np.repeat(mark, length))
            found.append((names[part], batch.column("item").take(pa.array(row[part])), mark))
    links.merge()
    for name, item, mark in found:
        yield pa.RecordBatch.from_arrays([pa.array(name), item, pa.array(links.find(mark))], ["number", "item", "mark"])


def name_lists(members: DataFrame, blocks: int) -> DataFrame:
    """(block, item, all): the numbers of all names on an item, once for each block that has one of them."""
    lists = members.groupBy("item").agg(F.collect_list("number").alias("all")).where(F.size("all") > 1)
    return lists.select(F.explode(F.array_distinct(F.transform("all", lambda n: n % blocks))).alias("block"), "item", "all")


def identities(members: DataFrame) -> DataFrame:
    """(name, item, person, items) for every distinct (name, item) of ``members``.

    ``person`` is the smallest item of the person and ``items`` the number of theirs.
    """
    members = members.select("name", "item").distinct()
    # Names on the same items agree on both checksums of their distinct items.
    held = members.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.min("item").alias("first"),
        F.bit_xor(F.xxhash64("item")).alias("sum_a"), F.bit_xor(F.xxhash64(F.lit("b"), "item")).alias("sum_b")).where("n > 1")
    same = ["n", "first", "sum_a", "sum_b"]
    groups = held.groupBy(*same).agg(F.min("name").alias("group"), F.count(F.lit(1)).alias("names"))
    grouped = held.join(groups, same).select("name", "n", "group", "names")

    # Names on one item only link nothing.
    numbers = numbered(grouped.where(F.col("group") == F.col("name")).select("name", "n"), [F.col("name")], "number")
    total = numbers.agg(F.count(F.lit(1)).alias("names"), F.coalesce(F.sum("n"), F.lit(0)).alias("items")).first()
    blocks = max(MIN_BLOCKS, total["names"] // BLOCK_NAMES, total["items"] // BLOCK_ITEMS)
    numbers = numbers.select("name", F.col("number").cast("int").alias("number"))
    lists = name_lists(members.join(numbers, "name"), blocks).repartition(blocks, "block")
    linked = lists.mapInArrow(lambda batches: _people(blocks, batches), "number long, item string, mark long")

    whole = grouped.where("names > 1").select("name", F.lit(True).alias("whole"))
    marked = (members.join(whole, "name", "left").join(linked.join(numbers, "number").select("name", "item", "mark"), ["name", "item"], "left")
              .select("name", "item", F.when(F.col("whole"), F.lit(-1)).otherwise(F.col("mark")).alias("mark")))
    people = marked.where("mark IS NOT NULL").groupBy("name", "mark").agg(F.min("item").alias("person"), F.count(F.lit(1)).alias("items"))
    return marked.join(people, ["name", "mark"], "left").select(
        "name", "item", F.coalesce("person", "item").alias("person"), F.coalesce("items", F.lit(1)).alias("items"))
