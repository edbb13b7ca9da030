"""Merkle manifest of a dataset: digests that prove which rows it holds, and that they are unchanged.

Rows are the leaves, in order, of one tree for each group; the roots of the groups are the leaves of a
last tree.  A node is labelled with the interval of leaf positions that it covers.  These labels
nest, and that is all the structure there is:

* the ancestors of a node are the nodes of higher levels whose interval contains its own; a level
  has intervals of one width, so position divided by width is an equality key for that join;
* the siblings of a node are what its interval leaves over of its parent's.

A row's path to the root holds the digests of its siblings on every level.  With it, anyone who holds
only the row and the root can check the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperflow.operators.ordering import numbered

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before string, after string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _bucket(width: int) -> Column:
    """Which interval of ``width`` leaves of its tree a node lies in."""
    return F.floor((F.col("low") - F.col("start")) / width)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all levels above ``leaves`` (start, low, high, digest, leaves).

    ``start`` is the first position of the tree and ``leaves`` the number of its leaves.  A tree
    ends with the level on which one node covers it.
    """
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    levels, width = [], FANOUT
    while width < FANOUT * most:
        below = levels[-1] if levels else leaves
        # A run has at most FANOUT nodes.
        runs = below.where(F.col("leaves") > width // FANOUT).groupBy("start", "leaves", _bucket(width).alias("bucket")).agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
        levels.append(runs.select(
            "start", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
            F.sha2(_joined(F.col("children")), 256).alias("digest"), "leaves", "children").checkpoint())
        width *= FANOUT
    return levels


def _with_ancestors(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with ``top`` and ``path`` by way of the parent whose interval contains theirs."""
    low, high = F.col("low"), F.col("high")
    above = parents.select("start", F.col("low").alias("from"), F.col("high").alias("to"), F.col("children").alias("run"),
                           "top", F.col("path").alias("upper"), _bucket(width).alias("bucket"))
    held = nodes.withColumn("bucket", _bucket(width)).join(above, ["start", "bucket"]).where("low >= from AND high <= to")
    step = F.struct(_joined(F.filter("run", lambda n: n["high"] < low)).alias("before"),
                    _joined(F.filter("run", lambda n: n["low"] > high)).alias("after"))
    return held.withColumn("path", F.concat(F.array(step), "upper")).drop("bucket", "from", "to", "run", "upper")


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with the columns ``top`` and ``path`` that ``tops`` has for the root of each tree (start)."""
    width, parents = FANOUT ** len(levels), None
    for nodes in [*reversed(levels), leaves]:
        root = F.col("leaves") <= width
        found = nodes.where(root).join(tops, "start")
        if parents is not None:
            found = found.unionByName(_with_ancestors(nodes.where(~root), parents, width * FANOUT))
        parents, width = found, width // FANOUT
    return parents


def with_proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Every row of ``rows``, nested in column ``row``, with what proves it.

    Adds ``subroot`` (root of the row's group), ``root`` and ``path``, the sibling digests before and
    after each node from the row to the root.  Groups are ordered by their name, null first, and
    rows of a group by ``order``, null first, then by digest.  Repeated rows are leaves of their own.
    """
    keys = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("key"), F.col(digest).alias("digest"))
    placed = numbered(keys, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("digest")], "low")
    groups = placed.groupBy("group").agg(F.min("low").alias("start"), F.count(F.lit(1)).alias("leaves"))
    named = groups.withColumnRenamed("group", "name")
    leaves = (placed.join(named, F.col("group").eqNullSafe(F.col("name")))
              .select("row", "start", "low", F.col("low").alias("high"), "digest", "leaves"))
    levels = _levels(leaves.drop("row"))
    subroots = leaves.where("leaves = 1").select("start", "digest")
    for k, nodes in enumerate(levels, 1):
        subroots = subroots.unionByName(nodes.where(F.col("leaves").between(FANOUT ** (k - 1) + 1, FANOUT ** k)).select("start", "digest"))
    ranked = numbered(subroots.withColumnRenamed("start", "tree"), [F.asc("tree")], "low")
    upper = ranked.select("tree", F.lit(0).cast("long").alias("start"), "low", F.col("low").alias("high"), "digest", F.lit(ranked.count()).alias("leaves"))
    upper_levels = _levels(upper.drop("tree"))
    root = (upper_levels[-1] if upper_levels else upper).select("start", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    tops = _with_paths(upper, upper_levels, root).select(F.col("tree").alias("start"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    return _with_paths(leaves, levels, tops).select("row", "top.*", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def verify_received(docs: DataFrame) -> DataFrame:
    """Check received copies of ``docs`` against the manifest of ``docs``.

    ``docs`` has the columns of ``documents`` and ``received_text``, the text as it arrived.  Returns for each
    row its ``leaf``, the ``subroot`` of its source, the ``root``, ``proof_sha256`` over all sibling
    digests from the row up, ``folded_root`` that follows from the received row, and whether that is the
    root.  Any value may be null.  An empty table has no rows and no root.
    """
    kept = [F.col(c) for c in FIELDS[:-1]]
    leaves = docs.select("doc_id", "source", row_digest(*kept, F.col("text")).alias("leaf"),
                         row_digest(*kept, F.col("received_text")).alias("received"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (with_proofs(leaves, "source", "doc_id", "leaf")
            .select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    fold(F.col("row.received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
