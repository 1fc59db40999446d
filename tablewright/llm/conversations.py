"""Find faulty turns in conversations and mend them at the least cost.

A mended conversation may open with a system turn; after that, user and assistant take turns, and the
assistant has the last word. The edits, in a conversation's order, are

* ``D`` delete a turn (3), which blank and repeated turns require,
* ``I`` insert an empty turn (2),
* ``K`` keep a turn (0),
* ``R`` give a turn the role that is due (2),

and a turn that breaks off costs 1 more unless it is deleted. Of the cheapest edits, those whose letters
come first in ASCII are taken.

Where the mended roles stand is one of four states. Turns are read from last to first to find what the
rest of the conversation costs from each state. Those cost vectors are kept only at checkpoints, after 1,
3, 6, 10, ... turns from the end. Then turns are read from first to last, and a checkpoint's block is
worked out again when the walk reaches it. So a task holds about the square root of a conversation's
turns at any time, however long that is; Spark sorts the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tablewright.llm.substrings import stored

#: States: nothing yet, system, user, assistant. What is due next in each, and the state after a role's initial.
DUE = ("user", "user", "assistant", "user")
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEXT = (2, 2, 3, 2)
NEVER = 1 << 40
DELETE, INSERT, ROLE, CUT_OFF = 3, 2, 2, 1

FAULTS = ("blank", "duplicate", "truncated")
FIGURES = ("n", "gaps", *FAULTS, "illegal", "cost")
TURN_ORDER = ("turn", "role", "text", "seen")


def with_inserts(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs by state when turns may also be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


AT_END = with_inserts((0, NEVER, NEVER, 0))


def options(initial: str, fault: str | None, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """The edits that use up a turn, in ASCII order: letter, cost of all that follows with it, next state."""
    yield "D", DELETE + after[state], state
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF * (fault == "truncated")
        kept = AFTER[state].get(initial)
        if kept is not None:
            yield "K", extra + after[kept], kept
        yield "R", ROLE + extra + after[NEXT[state]], NEXT[state]


def costs_before(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs by state before a turn, from those after it."""
    return with_inserts(tuple(min(cost for _, cost, _ in options(initial, fault, state, after)) for state in range(4)))


def checkpoint_below(left: int) -> int:
    """The last checkpoint before the end is ``left`` turns away: the greatest k (k + 1) / 2 below it."""
    k = (math.isqrt(8 * left - 7) - 1) // 2
    return k * (k + 1) // 2


def mend(turns: Iterator[tuple], checkpoints: dict[int, tuple[int, ...]], n: int) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the cheapest edits of ``n`` turns (role, text, fault), read once.

    ``checkpoints`` has the costs by state where so many turns are left."""
    state, left = 0, n
    while left:
        end = checkpoint_below(left)
        block = [next(turns) for _ in range(left - end)]
        costs = [checkpoints[end]]
        for role, _, fault in reversed(block):
            costs.append(costs_before(role[:1], fault, costs[-1]))
        for role, text, fault in block:
            here, after = costs.pop(), costs[-1]
            while True:
                fits = {edit: then for edit, cost, then in options(role[:1], fault, state, after) if cost == here[state]}
                if INSERT + here[NEXT[state]] == here[state]:
                    fits["I"] = NEXT[state]
                edit = min(fits)
                yield edit, (DUE[state] if edit in "IR" else role), ("" if edit == "I" else text)
                state = fits[edit]
                if edit != "I":
                    break
        left = end
    while AT_END[state]:
        yield "I", DUE[state], ""
        state = NEXT[state]


def find_faults(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every turn as ``id``, ``turn``, ``role``, ``text``, ``seen`` and its first ``fault``, or NULL.

    A turn is blank without anything but white space, a duplicate if role and text occurred earlier (``seen``
    times), and truncated if its last character but white space isn't ``.``, ``!`` or ``?``. Null roles and
    texts are read as one space. Turns without a number come first; turns of one number follow in the order of
    role and text."""
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("bigint"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("seen", F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) - 1)
    fault = (F.when(~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), "blank").when(F.col("seen") > 0, "duplicate")
             .when(~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "truncated"))
    return rows.withColumn("fault", fault)


def summarise(found: DataFrame) -> DataFrame:
    """One row per conversation of ``find_faults``: ``n`` turns, ``gaps`` in their numbers, how many have each fault,
    ``illegal`` neighbours (roles that may not follow each other), the least ``cost`` of mending, and ``checkpoints``."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:   # from the last turn to the first
        n = gaps = illegal = 0
        counts, costs, checkpoints = dict.fromkeys(FAULTS, 0), AT_END, [AT_END]
        later_turn = later_role = None
        for _, turn, role, fault in rows:
            if later_turn is not None and turn is not None and turn < later_turn:
                gaps += later_turn - turn - 1
            illegal += later_role is not None and role + later_role not in ("su", "ua", "au")
            later_turn, later_role = turn, role
            if fault:
                counts[fault] += 1
            costs = costs_before(role, fault, costs)
            n += 1
            if checkpoint_below(n + 1) == n:
                checkpoints.append(costs)
        yield n, gaps, *counts.values(), illegal, costs[0], checkpoints

    backwards = found.repartition("id").sortWithinPartitions("id", *[F.col(c).desc() for c in TURN_ORDER])
    return for_each_conversation(backwards.select("id", "turn", F.substring("role", 1, 1), "fault"), run,
                                 dict.fromkeys(FIGURES, "bigint") | {"checkpoints": "array<array<bigint>>"})


def repair(found: DataFrame, summary: DataFrame) -> DataFrame:
    """The edits of every conversation in order: ``id``, ``step`` from 1, ``edit``, ``role`` and ``text``.

    Without its deletions (``D``) this is the mended conversation. Each conversation's rows lie together and
    sorted in one partition."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        _, _, _, _, n, vectors = next(rows)
        checkpoints = {k * (k + 1) // 2: tuple(costs) for k, costs in enumerate(vectors)}
        for step, edit in enumerate(mend((row[1:4] for row in rows), checkpoints, n), 1):
            yield step, *edit

    # Each conversation's summary leads its turns.
    lead = summary.select("id", "n", "checkpoints", F.lit(True).alias("lead"))
    forwards = (found.withColumn("lead", F.lit(False)).unionByName(lead, allowMissingColumns=True)
                .repartition("id").sortWithinPartitions("id", F.col("lead").desc(), *TURN_ORDER))
    return for_each_conversation(forwards.select("id", "role", "text", "fault", "n", "checkpoints"), run,
                                 {"step": "bigint", "edit": "string", "role": "string", "text": "string"})


def digests(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repair``: its edits' letters as ``audit``, and the SHA-256 of the mended turns, written
    ``role:text`` and joined by newlines. Turns are hashed one by one as they come."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        audit, digest, between = [], sha256(), ""
        for _, edit, role, text in rows:
            audit.append(edit)
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield "".join(audit), digest.hexdigest()

    return for_each_conversation(edits.select("id", "edit", "role", "text"), run, {"audit": "string", "repaired_sha256": "string"})


def conversation_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``summarise`` and ``digests`` of every conversation, whose id is named ``id_col``.

    Repeated rows are duplicates of each other. Rows without a conversation's id make up one of their own.
    An empty table gives no rows. Other columns are ignored."""
    found = stored(find_faults(turns, id_col), "turns")
    summary = stored(summarise(found), "conversations")
    ends = digests(repair(found, summary)).withColumnRenamed("id", "id_")
    return summary.join(ends, F.col("id").eqNullSafe(F.col("id_"))).select(
        F.col("id").alias(id_col), *FIGURES, "audit", "repaired_sha256")


ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "array<array<bigint>>": pa.list_(pa.list_(pa.int64()))}


def for_each_conversation(turns: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], fields: dict[str, str],
                          rows_at_once: int = 5000) -> DataFrame:
    """``id`` and what ``run`` makes of each conversation's rows, which must lie together in one partition.

    Rows pass through one by one; none but the current batch is held."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kinds[:] = [batch.column(0).type, *(ARROW_TYPES[t] for t in fields.values())]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        out = ((key, *row) for key, group in groupby(rows(), lambda row: row[0]) for row in run(group))
        while some := list(islice(out, rows_at_once)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], ["id", *fields])

    kind = turns.schema["id"].dataType.simpleString()
    return turns.mapInArrow(mapped, ", ".join([f"id {kind}", *(f"{name} {t}" for name, t in fields.items())]))
