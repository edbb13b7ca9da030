"""Repairs the structure of conversations with the cheapest edits.

A sound conversation may open with a system message and then alternates between user and assistant,
ending with the assistant.  Rows can be kept, given another role or deleted, and empty messages
can be inserted.  Blank and repeated rows have to go; keeping a truncated row costs extra.

Edits are paths through a lattice of (rows read, what came last).  The cheapest path is searched from
both ends at once: a forward and a reverse heap meet, every crossing of the same cost is
completed, and of these paths the one with the least audit (the initials of its edits) is taken.

Conversations are searched in segments, each for every state it can be entered and left in, so that a
conversation of any length is spread over many tasks.  Only costs and ranks of the segments'
paths are brought together to choose one path for each segment.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperflow.operators.ordering import numbered

SEGMENT_ROWS = 128
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
# What came last: nothing, a system message, a user message, an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# The role that comes next after each state, and the state that it leads to.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
# What completes a conversation that ends in each state.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# A segment is searched as one letter for each row: the initial of its role (o: another role),
# upper case if the row is truncated, or x if it has to be deleted.
Node = tuple[int, int]


@lru_cache(1000)
def row_edits(letter: str) -> list[tuple[int, int, int, int, str]]:
    """(state before, state after, rows read, cost, initial) of all edits at a row."""
    edits = [(state, after, 0, INSERT_COST, "I") for state, (_, after) in NEXT.items()]
    edits += [(state, state, 1, DELETE_COST, "D") for state in NEXT]
    if letter == "x":
        return edits
    extra = TRUNCATED_COST if letter.isupper() else 0
    edits += [(state, after, 1, REROLE_COST + extra, "R") for state, (_, after) in NEXT.items()]
    edits += [(state, after, 1, extra, "K") for state, (role, after) in NEXT.items() if letter.lower() == role]
    return [*edits, (START, SYSTEM, 1, extra, "K")] if letter.lower() == "s" else edits


def neighbours(letters: str, node: Node, reverse: bool) -> Iterator[tuple[Node, int, str]]:
    """Nodes one edit after ``node``, or before it.  Nothing is inserted after the last row."""
    row, state = node
    for at in (row, row - 1) if reverse else (row,):
        if 0 <= at < len(letters):
            for before, after, read, cost, initial in row_edits(letters[at]):
                if reverse and after == state and at + read == row:
                    yield (at, before), cost, initial
                elif not reverse and before == state:
                    yield (at + read, after), cost, initial


def cheapest_path(letters: str, enter: int, leave: int) -> tuple[int, str] | None:
    """Cost and least audit of the cheapest edits between two states, or None if there are none."""
    ends = (0, enter), (len(letters), leave)
    known = [{ends[0]: (0, "")}, {ends[1]: (0, "")}]
    # Of equal costs the node nearer to its end comes first, as only steps over a row can be free.
    heaps = [[(0, 0, "", ends[0])], [(0, 0, "", ends[1])]]
    settled: tuple[set[Node], set[Node]] = (set(), set())
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, audit, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        if node in known[1 - side]:
            met, rest = known[1 - side][node]
            crossing = (cost + met, rest + audit if side else audit + rest)
            best = min(best or crossing, crossing)
        for other, step, initial in neighbours(letters, node, bool(side)):
            label = (cost + step, initial + audit if side else audit + initial)
            if other not in known[side] or label < known[side][other]:
                known[side][other] = label
                heapq.heappush(heaps[side], (label[0], abs(other[0] - ends[side][0]), label[1], other))
    return best


@lru_cache(100_000)
def segment_paths(letters: str) -> list[tuple[int, int, int, int, str]]:
    """(state entered, state left, cost, rank of the audit, audit) of all cheapest paths of a segment."""
    found = {(enter, leave): path for enter in NEXT for leave in NEXT if (path := cheapest_path(letters, enter, leave))}
    rank = {audit: k for k, audit in enumerate(sorted({audit for _, audit in found.values()}))}
    return [(*ends, cost, rank[audit], audit) for ends, (cost, audit) in found.items()]


def choose_paths(segments: list[list[tuple[int, int, int, int]]]) -> tuple[int, list[int], int]:
    """The cost of the cheapest path through all segments, the path taken in each, and the last state.

    Of equal costs the path with the least audits wins.  Two audits of a segment never begin with each
    other, so comparing them segment by segment is comparing the whole.
    """
    # State -> (cost so far, rank of the audit so far); `steps` says how each state was reached.
    reached, steps = {START: (0, 0)}, []
    for paths in segments:
        best: dict[int, tuple] = {}
        for k, (enter, leave, cost, rank) in enumerate(paths):
            if enter in reached:
                sofar, place = reached[enter]
                option = (sofar + cost, place, rank, k)
                best[leave] = min(best.get(leave, option), option)
        places = {audit: k for k, audit in enumerate(sorted({option[1:3] for option in best.values()}))}
        reached = {leave: (option[0], places[option[1:3]]) for leave, option in best.items()}
        steps.append({leave: option[3] for leave, option in best.items()})
    cost, _, _, last = min((cost + INSERT_COST * len(ENDINGS[s]), place, ENDINGS[s], s) for s, (cost, place) in reached.items())
    taken, state = [], last
    for paths, step in zip(reversed(segments), reversed(steps), strict=True):
        taken.append(step[state])
        state = paths[step[state]][0]
    return cost, taken[::-1], last


def new_roles(letters: str, audit: str, state: int) -> list[list[str | None]]:
    """For each row the roles to write there: inserted messages, then the row's own, null if deleted."""
    rows, waiting = [], []
    for initial in audit:
        role = None
        if initial == "K" and state == START and letters[len(rows)].lower() == "s":
            role, state = "s", SYSTEM
        elif initial != "D":
            role, state = NEXT[state]
        waiting.append(role and ROLES[role])
        if initial != "I":
            rows.append(waiting)
            waiting = []
    return rows


def with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, turn, role, text) in order, with position ``at`` and their first ``fault``:
    blank, duplicate (its role and text came earlier in the conversation), truncated, or null."""
    ordered = numbered(rows.select("conv_id", "turn", "role", "text"),
                       [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text")])
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    seen = [F.col("conv_id"), F.col("role"), F.sha2("text", 256)]
    first = ordered.groupBy(*seen).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    return ordered.join(first, "at", "left").withColumn(
        "fault", F.when(F.coalesce(ending, F.lit("")) == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated")).drop("first")


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``rows`` (conv_id, turn, role, text).

    Rows are taken by turn, null first; of one turn by role and text.  Returns the repaired messages
    (conv_id, at, place, role, text), in order of ``at`` and ``place``, and for each conversation a report:
    ``gaps`` (turns missing between the first and the last), how many rows are ``blank``, ``duplicate`` and
    ``truncated``, how many neighbouring rows have roles that may not follow each other (``illegal``),
    ``cost`` and ``audit``.  Null texts count as blank, null roles and ids as values of their own, and extra
    columns are ignored.  An empty table gives two empty ones.
    """
    marked = with_faults(rows).checkpoint()
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    known = F.when(initial.isin(*ROLES), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    # At most SEGMENT_ROWS rows of one letter each.
    segments = (marked.select("conv_id", "at", letter.alias("letter"), known.alias("initial"))
                .groupBy("conv_id", F.floor(F.col("at") / SEGMENT_ROWS).alias("segment"))
                .agg(F.sort_array(F.collect_list(F.struct("at", "letter", "initial"))).alias("rows"))
                .select("conv_id", "segment", F.col("rows")[0]["at"].alias("first"), F.array_join("rows.letter", "").alias("letters"),
                        F.array_join("rows.initial", "").alias("initials")))

    @F.pandas_udf("array<struct<enter int, leave int, cost long, rank int, audit string>>")
    def searched(letters: pd.Series) -> pd.Series:
        return letters.map(segment_paths)

    segments = segments.withColumn("paths", searched("letters")).checkpoint()

    @F.pandas_udf("struct<cost long, illegal long, last int, taken array<int>>")
    def chosen(parts: pd.Series) -> pd.DataFrame:
        found = []
        for segment in parts:
            cost, taken, last = choose_paths([[(p["enter"], p["leave"], p["cost"], p["rank"]) for p in s["paths"]] for s in segment])
            # Segments overlap by no row, so the pair across each border is added.
            borders = sum(a["end"] + b["begin"] not in ("su", "ua", "au") for a, b in zip(segment, segment[1:], strict=False))
            found.append((cost, borders + sum(s["illegal"] for s in segment), last, taken))
        return pd.DataFrame(found, columns=["cost", "illegal", "last", "taken"])

    @F.pandas_udf("long")
    def illegal_pairs(initials: pd.Series) -> pd.Series:
        return initials.map(lambda x: sum(x[k:k + 2] not in ("su", "ua", "au") for k in range(len(x) - 1)))

    compact = F.struct("segment", F.substring("initials", 1, 1).alias("begin"), F.substring("initials", -1, 1).alias("end"),
                       illegal_pairs("initials").alias("illegal"), F.transform("paths", lambda p: p.dropFields("audit")).alias("paths"))
    # A few numbers for every SEGMENT_ROWS rows.
    choices = (segments.select("conv_id", compact.alias("part")).groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
               .select("conv_id", F.col("parts.segment").alias("order"), chosen("parts").alias("c")).checkpoint())
    ending = F.element_at(F.create_map(*[F.lit(x) for pair in ENDINGS.items() for x in pair]), F.col("c.last"))
    taken = choices.select("conv_id", F.posexplode("order").alias("k", "segment"), "c", F.size("order").alias("n"), ending.alias("ending")).select(
        F.col("conv_id").alias("id"), "segment", F.col("c.taken")[F.col("k")].alias("path"), F.when(F.col("k") == F.col("n") - 1, F.col("ending")).otherwise("").alias("ending"))
    edits = (segments.join(taken.withColumnRenamed("segment", "s"), F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("segment") == F.col("s")))
             .select("conv_id", "segment", "first", "letters", F.col("paths")[F.col("path")].alias("path"), "ending"))

    @F.pandas_udf("array<array<string>>")
    def roles(letters: pd.Series, audit: pd.Series, enter: pd.Series) -> pd.Series:
        return pd.Series([new_roles(*x) for x in zip(letters, audit, enter, strict=True)], dtype=object)

    ends = F.when(F.col("k") == F.length("letters") - 1, F.length("ending")).otherwise(0)
    written = edits.select("first", "letters", "ending", F.posexplode(roles("letters", "path.audit", "path.enter")).alias("k", "roles")).select(
        (F.col("first") + F.col("k")).alias("at"), "roles", F.slice(F.array(F.lit("user"), F.lit("assistant")), 3 - ends, ends).alias("after"))
    messages = (marked.select("conv_id", "at", "text").join(written, "at")
                .select("conv_id", "at", "text", F.size("roles").alias("own"), F.posexplode(F.concat("roles", "after")).alias("place", "role"))
                .where("role IS NOT NULL")
                .select("conv_id", "at", "place", "role", F.when(F.col("place") == F.col("own") - 1, F.col("text")).otherwise("").alias("text")))
    audits = (edits.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", F.concat("path.audit", "ending").alias("audit")))).alias("parts"))
              .select(F.col("conv_id").alias("id"), F.array_join("parts.audit", "").alias("audit")))
    counts = marked.groupBy(F.col("conv_id").alias("counted")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault").eqNullSafe(fault)).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    report = (choices.join(audits, F.col("conv_id").eqNullSafe(F.col("id"))).join(counts, F.col("conv_id").eqNullSafe(F.col("counted")))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "c.illegal", "c.cost", "audit"))
    return messages, report


def message_digests(messages: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) over the newline-joined ``role:text`` of each conversation's messages.

    Messages are read in order as a stream, so a conversation of any length takes little memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, role, text in zip(batch.column(0).to_pylist(), batch.column(3), batch.column(4), strict=True):
                if digest and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{role.as_py()}:{text.as_py()}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return (messages.select(F.col("conv_id").cast("long").alias("conv_id"), "at", "place", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "at", "place").mapInArrow(run, "conv_id long, repaired_sha256 string"))


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair`` for every conv_id of ``conversations``, with a digest of its repaired messages.

    Conversations without rows have zeros, an empty audit and the digest of an empty text.
    """
    messages, report = repair(rows)
    digests = message_digests(messages)
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = every.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    found = found.join(digests, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
