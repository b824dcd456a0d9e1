"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A whole conversation is an optional system turn and then pairs of a user and an
assistant turn.  The cheapest edits that make it so are found by
iterative-deepening A*: a depth-first search that tries edits in ASCII order of
their letters, under a bound on the total cost that grows until a path fits.
The first path found is then the cheapest and, among equals, the one whose
letters come first.  States that failed are remembered with the budget they
failed on.

Conversations of any length are read in order as they stream by.  Of each turn,
only a mark of its role and fault is kept while edits are sought, and long
conversations are searched in pieces, from the end: what the rest costs from each
state is the goal of the piece before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from txnscore.llm.storage import saved

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
KEEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NEXT = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
WHOLE = {0: 0, 3: 0}
DELETE, INSERT, REROLE, CUT_SHORT = 4, 3, 3, 3
PIECE = 100
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}


def cheapest_edits(marks: list[str], start: int = 0, goal: dict[int, int] = WHOLE, last: bool = True) -> tuple[int, str, int]:
    """Cost, letters and final state of the cheapest edits over turns given as role initial and fault.

    D deletes a turn, I inserts an empty one, K keeps and R gives another role.
    ``goal`` has what each final state costs from there on.  Turns are inserted
    behind the final turn only if it is the ``last`` of the conversation.
    """
    size = len(marks)
    forced = [min(goal.values())]
    for mark in reversed(marks):
        forced.append(forced[-1] + {"b": DELETE, "d": DELETE, "t": CUT_SHORT}.get(mark[1:], 0))
    forced.reverse()
    failed: dict[tuple[int, int], int] = {}

    def path(at: int, state: int, budget: int) -> tuple[str, int] | None:
        """Letters within the budget, last one first, and the final state."""
        if budget < forced[at] or failed.get((at, state), -1) >= budget:
            return None
        if at == size and goal.get(state, budget + 1) <= budget:
            return "", state
        steps = []
        if at < size:
            steps.append(("D", at + 1, state, DELETE))
        if at < size or last:
            steps.append(("I", at, NEXT[state][0], INSERT))
        if at < size and marks[at][1:] not in ("b", "d"):
            extra = CUT_SHORT if marks[at][1:] == "t" else 0
            if (state, marks[at][:1]) in KEEP:
                steps.append(("K", at + 1, KEEP[state, marks[at][:1]], extra))
            steps.append(("R", at + 1, NEXT[state][0], REROLE + extra))
        for letter, to, then, cost in steps:
            rest = path(to, then, budget - cost)
            if rest is not None:
                return rest[0] + letter, rest[1]
        failed[at, state] = budget
        return None

    bound = forced[0]
    while (found := path(0, start, bound)) is None:
        bound += 1
    return bound, found[0][::-1], found[1]


def conversation_edits(marks: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation."""
    pieces = [marks[at : at + PIECE] for at in range(0, len(marks), PIECE)] or [[]]
    goals = [WHOLE]
    for k in range(len(pieces) - 1, 0, -1):
        last = k == len(pieces) - 1
        goals.append({state: cheapest_edits(pieces[k], state, goals[-1], last)[0] for state in NEXT})
    goals.reverse()
    total, letters, state = None, [], 0
    for k, piece in enumerate(pieces):
        cost, found, state = cheapest_edits(piece, state, goals[k], k == len(pieces) - 1)
        total = cost if total is None else total
        letters.append(found)
    return total, "".join(letters)


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """All rows of a conversation in one partition, in order."""
    turn = F.col("turn").asc_nulls_first()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, turn, "role", "text")


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size``."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def mark_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``, nulls in the last two read as one space.

    A turn's first fault counts: blank (white space only), duplicate (role and
    text were seen earlier in the conversation) or truncated (does not end with
    ``.``, ``!`` or ``?``).
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), text("role"), text("text"))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    fault: Column = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.withColumn("fault", fault)


def find_edits(marked: DataFrame) -> DataFrame:
    """Per conversation: ``gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours other than
    system-user, user-assistant and assistant-user, and ``audit`` has the
    letters of the cheapest edits in order.
    """
    names = ["gaps", *FAULTS, "illegal", "cost"]
    schema = T.StructType([marked.schema["conv_id"], *[T.StructField(n, T.LongType()) for n in names], T.StructField("audit", T.StringType())])

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            marks, low, high, numbers, illegal = [], None, None, 0, 0
            for _, turn, role, fault in turns:
                if turn is not None and turn != high:
                    low, high, numbers = turn if low is None else low, turn, numbers + 1
                if marks and marks[-1][:1] + role not in ("su", "ua", "au"):
                    illegal += 1
                marks.append(role + FAULTS.get(fault, ""))
            found = [sum(mark[1:] == letter for mark in marks) for letter in FAULTS.values()]
            gaps = high - low + 1 - numbers if numbers else 0
            yield conv_id, gaps, *found, illegal, *conversation_edits(marks)

    def run(batches: Iterator[pa.RecordBatch], shape: pa.Schema) -> Iterator[pa.RecordBatch]:
        yield from _batches(judge(_streamed(batches)), shape)

    # An empty role has no initial; any letter that no role starts with will do.
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1)).alias("role")
    ordered = _ordered(marked).select("conv_id", "turn", initial, "fault")
    return ordered.mapInArrow(partial(run, shape=to_arrow_schema(schema)), schema)


def apply_edits(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, places counted from 0."""
    schema = T.StructType(
        [marked.schema["conv_id"], T.StructField("place", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]
    )

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            place, state = 0, 0
            for letter in next(turns)[1]:
                if letter == "I":
                    state, role = NEXT[state]
                    text = ""
                else:
                    _, _, role, text = next(turns)
                    if letter == "D":
                        continue
                    if letter == "K":
                        state = KEEP[state, role[:1]]
                    else:
                        state, role = NEXT[state]
                yield conv_id, place, role, text
                place += 1

    def run(batches: Iterator[pa.RecordBatch], shape: pa.Schema) -> Iterator[pa.RecordBatch]:
        yield from _batches(repair(_streamed(batches)), shape)

    turns = marked.select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("audit"), F.lit(1).alias("kind"))
    # The edits of a conversation come before its turns.
    head = edits.select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"))], "audit", F.lit(0).alias("kind"))
    ordered = _ordered(turns.unionByName(head), "kind").select("conv_id", "audit", "role", "text")
    return ordered.mapInArrow(partial(run, shape=to_arrow_schema(schema)), schema)


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: SHA-256 of a conversation's ``role:text`` lines, read as they stream by."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, lines in groupby(rows, key=lambda row: row[0]):
            total = hashlib.sha256()
            for number, (_, role, text) in enumerate(lines):
                total.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            yield conv_id, total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch], shape: pa.Schema) -> Iterator[pa.RecordBatch]:
        yield from _batches(digest(_streamed(batches)), shape)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(partial(run, shape=to_arrow_schema(schema)), schema)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report of :func:`find_edits` and the repaired turns of :func:`apply_edits`, both stored.

    Takes ``conv_id, turn, role, text``; other columns are ignored.  Turns are
    taken by number, those without one first, equal numbers by role and text.
    Repeated rows are duplicate turns.  A conversation may end up empty, and
    then has no repaired turns.
    """
    marked = saved(mark_faults(conversations), "marked-turns")
    edits = saved(find_edits(marked), "edits")
    return edits, saved(apply_edits(marked, edits), "repaired-turns")
