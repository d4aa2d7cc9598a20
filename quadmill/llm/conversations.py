"""Conversation structure repair: the cheapest edits that make turns alternate properly.

A conversation should be empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Each turn is kept, given another role or deleted, and
empty turns may be inserted; a dynamic program finds the least total cost.  Among
all cheapest repairs, the one whose edits read first in ASCII order is taken.

That path is found for many conversations at once.  Every state before a turn is a
node, every edit that lies on a cheapest path is an arc.  One edit leads to one
state only, so ranking a node's arcs by the first letter of their audits settles
every tie.  The nodes on the path are then collected through pointers that reach
1, 2, 4, ... edits ahead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadmill.llm.text import SPACES
from quadmill.session import materialize, run_folder

RETYPE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])  # where an inserted or retyped turn leads
KEEP = {0: [-1] * 4, 1: [SYSTEM, -1, -1, -1], 2: [USER, USER, -1, USER], 3: [-1, -1, ASSISTANT, -1]}  # by role code
ENDINGS = np.array(["", "ua", "a", ""], dtype=object)  # turns still missing at the end, by state
AT_END = np.array([0, 2 * INSERT, INSERT, 0])
NEVER = 1 << 28
BLOCK_TURNS = 1 << 16

# A turn's code: 0 must go, 1-4 a sound turn and 5-8 an unfinished one of role ''/s/u/a.
CODES = 9


def _turn_costs() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code and state: costs of keeping and of retyping, and where keeping leads."""
    keep, retype = np.full((CODES, 4), NEVER), np.full((CODES, 4), NEVER)
    to = np.zeros((CODES, 4), dtype=np.int64)
    for code in range(1, CODES):
        unfinished = UNFINISHED * (code > 4)
        retype[code] = RETYPE + unfinished
        for state, target in enumerate(KEEP[(code - 1) % 4]):
            if target >= 0:
                keep[code, state], to[code, state] = unfinished, target
    return keep, retype, to


KEEP_COST, RETYPE_COST, KEEP_TO = _turn_costs()


def _least_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of cost tables: the cheapest way from each state to each other through both."""
    out = a[..., :, 0, None] + b[..., None, 0, :]
    for k in range(1, 4):
        np.minimum(out, a[..., :, k, None] + b[..., None, k, :], out=out)
    return np.minimum(out, NEVER)


def _steps() -> np.ndarray:
    """Cheapest costs from state to state across one turn of each code, with insertions before it."""
    insert, turn = np.full((4, 4), NEVER), np.full((CODES, 4, 4), NEVER)
    for q in range(4):
        insert[q, NEXT[NEXT[q]]] = 2 * INSERT
        insert[q, NEXT[q]] = INSERT
        insert[q, q] = 0
        for code in range(CODES):
            turn[code, q, NEXT[q]] = RETYPE_COST[code, q]
            if KEEP_COST[code, q] < NEVER:
                turn[code, q, KEEP_TO[code, q]] = min(KEEP_COST[code, q], turn[code, q, KEEP_TO[code, q]])
            turn[code, q, q] = min(DELETE, turn[code, q, q])
    return _least_plus(insert, turn).astype(np.int32)


STEPS = _steps()


def costs_to_go(codes: np.ndarray, last: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Per turn and state before it, the least cost up to the conversation's end.

    ``last`` is the place of each turn's last companion in the block, ``after``
    the costs that follow that one.  Cost tables of spans that double in length
    are joined, so long conversations take few steps.
    """
    spans, reach = STEPS[codes], np.arange(len(codes))
    longest, width = int((last - reach).max(initial=0)) + 1, 1
    while width < longest:
        more = np.flatnonzero(reach + width <= last)
        spans[more] = _least_plus(spans[more], spans[more + width])
        width *= 2
    return np.minimum((spans + after[:, None, :]).min(axis=2), NEVER)


def block_edits(codes: np.ndarray, new: np.ndarray, after_block: np.ndarray | None, state: int):
    """Edits of a block of turns, given the costs behind it and the state before it.

    ``new`` marks first turns of conversations.  ``after_block`` is None where
    the last conversation ends with the block.  Returns per turn the number of
    turns to insert before it, the edit's letter, the states before and after
    the edit, and whether the conversation ends there.
    """
    n = len(codes)
    ends = np.append(new[1:], after_block is None)
    last = np.append(np.flatnonzero(ends), n - 1)[np.cumsum(ends) - ends]
    after = np.broadcast_to(AT_END, (n, 4)) if after_block is None else np.where(ends[last][:, None], AT_END, after_block)
    before = costs_to_go(codes, last, after)
    behind = np.where((last == np.arange(n))[:, None], after, np.append(before[1:], after[-1:], axis=0))

    # Arcs in ASCII order of their letters; the first one on a cheapest path is taken.
    options = np.stack([
        DELETE + behind, INSERT + before[:, NEXT], KEEP_COST[codes] + np.take_along_axis(behind, KEEP_TO[codes], 1),
        RETYPE_COST[codes] + behind[:, NEXT],
    ])
    letter = np.argmax(options == before, axis=0)
    here = np.broadcast_to(np.arange(4), (n, 4))
    to = np.choose(letter, [here, np.broadcast_to(NEXT, (n, 4)), KEEP_TO[codes], np.broadcast_to(NEXT, (n, 4))])

    # Nodes 4 * turn + state; behind a last turn lie nodes of their own, which lead to themselves.
    turn = np.arange(n)[:, None]
    onward = np.where((last == np.arange(n))[:, None], n + turn, turn + 1)
    pointer = np.concatenate([(4 * np.where(letter == 1, turn, onward) + to).ravel(), np.arange(4 * n, 8 * n)])
    on_path = np.zeros(8 * n, dtype=bool)
    on_path[4 * np.flatnonzero(new)] = True
    if not new[0]:
        on_path[state] = True
    edits, reach = 3 * (int((last - np.arange(n)).max()) + 1), 1
    while reach <= edits:
        on_path[pointer[np.flatnonzero(on_path)]] = True
        pointer, reach = pointer[pointer], 2 * reach
    visited = on_path[: 4 * n].reshape(n, 4)
    at = np.argmax(visited & (letter != 1), axis=1)
    row = np.arange(n)
    return visited.sum(axis=1) - 1, letter[row, at], at, to[row, at], ends


def conversation_edits(codes: np.ndarray, new: np.ndarray) -> dict[str, np.ndarray]:
    """Edits of whole conversations laid end to end: ``before``, ``edit``, ``role`` and ``after`` per turn.

    Long runs are worked off in blocks: backwards for the costs behind each
    block, then forwards for the path.  Only a few bytes a turn are held.
    """
    cuts = [*range(0, len(codes), BLOCK_TURNS), len(codes)]
    behind: list[np.ndarray | None] = [None]
    for a, b in zip(cuts[-2:0:-1], cuts[:0:-1]):
        ends = np.append(new[a + 1 : b], behind[-1] is None)
        last = np.append(np.flatnonzero(ends), b - a - 1)[np.cumsum(ends) - ends]
        after = AT_END if behind[-1] is None else behind[-1]
        first_after = np.where(ends[last][:, None], AT_END, after)
        costs = costs_to_go(codes[a:b], last, first_after)[0]
        behind.append(None if new[a] else costs - costs.min())
    parts, state = [], START
    for (a, b), after in zip(zip(cuts[:-1], cuts[1:]), behind[::-1]):
        part = block_edits(codes[a:b], new[a:b], after, state)
        state = int(part[3][-1])
        parts.append(part)
    inserted, letter, at, to, ends = (np.concatenate(p) for p in zip(*parts))
    role = np.array(["", "s", "u", "a"], dtype=object)
    other = np.array(["", "", "a", "u"], dtype=object)
    return {
        "before": np.where(inserted > 1, other[at], "") + np.where(inserted > 0, role[at], ""),
        "edit": np.array(list("DIKR"), dtype=object)[letter],
        "role": np.where(letter == 3, role[to], ""),
        "after": np.where(ends, ENDINGS[to], ""),
    }


def _starts(keys: pa.Array, previous: list) -> np.ndarray:
    """Where the key differs from the one before; ``previous`` holds the last key of the batch before."""
    codes = keys.dictionary_encode("encode").indices.to_numpy()
    new = np.append(not previous or keys[0].as_py() != previous[0], np.diff(codes) != 0)
    previous[:] = [keys[-1].as_py()]
    return new


def plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of turns that come sorted by conversation and place; a conversation is solved once it is complete."""
    held: list[tuple[np.ndarray, ...]] = []
    previous: list = []

    def solved(rows) -> pa.RecordBatch:
        place, code, new = (np.concatenate(c) for c in zip(*rows))
        edits = conversation_edits(code, new)
        return pa.RecordBatch.from_arrays(
            [pa.array(place), *[pa.array(e, pa.string()) for e in edits.values()]], names=["place", *edits])

    for batch in batches:
        if not batch.num_rows:
            continue
        new = _starts(batch.column("conv"), previous)
        rows = (batch.column("place").to_numpy(), batch.column("code").to_numpy(), new)
        cut = int(np.flatnonzero(new)[-1]) if new.any() else 0
        if new.any() and (held or cut):
            yield solved([*held, tuple(c[:cut] for c in rows)])
            held = []
        held.append(tuple(c[cut:] for c in rows))
    if held:
        yield solved(held)


def _last_character(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))


def repair(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """All turns with their edits, inserted ones included.

    Columns: ``conv``, ``place`` and ``part`` (the order), ``edit`` (K keep, R
    retype, D delete, I insert), ``role`` and ``text`` after the edit, ``fault``
    (blank, duplicate, truncated or null), ``gap`` (missing turn numbers before
    it), ``illegal`` (its role can't follow the one before) and ``cost``.  The
    repaired conversation is the rows without D.

    Turns are taken by number, null first; equal numbers by role and text.
    Blank turns and later copies of a turn (same role and text) always go.  Null
    roles and texts are empty.  Other columns are left out.  An empty table gives
    an empty one.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "conversations")
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["conv", "turn", "role", "text"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = materialize(placed, f"{folder}/placed")

    # The first holder of each text is joined by its place, so copies never meet in one task.
    said = F.unhex(F.sha2(F.concat_ws("\n", "role", "text"), 256))
    firsts = placed.groupBy("conv", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    end = _last_character(F.col("text"))
    seen = placed.select("conv", "turn", "place", F.left("role", F.lit(1)).alias("initial"), end.alias("end"))
    seen = seen.join(firsts, "place", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(
        ~F.col("end").isin(".", "!", "?"), "truncated")
    code = F.when(F.coalesce(fault.isin("blank", "duplicate"), F.lit(False)), 0).otherwise(
        F.when(F.col("initial") == "", 1).otherwise(1 + F.expr("locate(initial, 'sua')"))
        + F.when(F.coalesce(fault == "truncated", F.lit(False)), 4).otherwise(0))
    by_place = Window.partitionBy("conv").orderBy("place")
    pair = F.concat(F.lag("initial").over(by_place), F.col("initial"))
    gap = F.greatest(F.col("turn") - F.lag("turn").over(by_place) - 1, F.lit(0))
    coded = seen.repartition("conv").select(
        "conv", "place", fault.alias("fault"), code.cast("byte").alias("code"), F.coalesce(gap, F.lit(0)).cast("long").alias("gap"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    coded = materialize(coded, f"{folder}/coded")
    edits = coded.select("conv", "place", "code").repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(
        plan_edits, "place long, before string, edit string, role string, after string")
    edits = edits.withColumnRenamed("role", "new_role")

    full = lambda initial: F.when(initial == "u", "user").otherwise("assistant")
    none = F.lit(None).cast("string")
    piece = lambda edit, role, text, fault, gap, illegal, cost: F.struct(
        edit.alias("edit"), role.alias("role"), text.alias("text"), fault.alias("fault"), gap.alias("gap"),
        illegal.alias("illegal"), cost.cast("long").alias("cost"))
    zero = F.lit(0).cast("long")
    added = lambda initials: F.transform(
        F.filter(F.split(initials, ""), lambda x: x != ""),
        lambda x: piece(F.lit("I"), full(x), F.lit(""), none, zero, F.lit(False), F.lit(INSERT)))
    cost = F.when(F.col("edit") == "D", DELETE).otherwise(
        F.when(F.col("edit") == "R", RETYPE).otherwise(0)
        + F.when(F.coalesce(F.col("fault") == "truncated", F.lit(False)), UNFINISHED).otherwise(0))
    own = piece(F.col("edit"), F.when(F.col("edit") == "R", full(F.col("new_role"))).otherwise(F.col("role")), F.col("text"),
                F.col("fault"), F.col("gap"), F.col("illegal"), cost)
    joined = placed.select("conv", "place", "role", "text").join(coded.drop("conv", "code"), "place").join(edits, "place")
    pieces = F.concat(added(F.col("before")), F.array(own), added(F.col("after")))
    return joined.select("conv", "place", F.posexplode(pieces).alias("part", "piece")).select("conv", "place", "part", "piece.*")


SUMS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted turns, which stream by: sums, edits in a row and the hash of the repair."""
    previous: list = []
    open_one: list = []

    def closed(rows: list[list]) -> pa.RecordBatch:
        keys, sums, audits, hashes = zip(*[(k, s, b"".join(a).decode(), h.hexdigest()) for k, s, a, h, _ in rows])
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(keys), *map(pa.array, np.array(sums).T.copy()), pa.array(audits), pa.array(hashes)],
            names=["conv", *SUMS, "audit", "repaired_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        new = _starts(batch.column("conv"), previous)
        cuts = np.flatnonzero(new)
        starts = cuts if new[0] else np.append(0, cuts)
        sums = np.add.reduceat(np.stack([batch.column(c).to_numpy() for c in SUMS]), starts, axis=1).T
        edits = batch.column("edit").to_pylist()
        lines = batch.column("line").to_pylist()
        done = []
        for at, end, added in zip(starts, [*starts[1:], len(new)], sums):
            if new[at]:
                done += [open_one] if open_one else []
                open_one = [batch.column("conv").slice(at, 1), 0, [], hashlib.sha256(), False]
            open_one[1] = open_one[1] + added
            open_one[2].append("".join(edits[at:end]).encode())
            kept = [x for x in lines[at:end] if x is not None]
            if kept:
                open_one[3].update(("\n" * open_one[4] + "\n".join(kept)).encode())
                open_one[4] = True
        if done:
            yield closed(done)
    if open_one:
        yield closed([open_one])


def repair_report(turns: DataFrame, **columns) -> DataFrame:
    """One row per conversation: faults found, cost, edits in order (``audit``) and the SHA-256 of the repaired turns.

    The hash and the audit are single values, so the turns of a conversation
    stream through one task in order; none but the audit is held.
    """
    conv = columns.get("conv", "conv_id")
    flag = lambda name: F.coalesce(F.col("fault") == name, F.lit(False)).cast("long").alias(name)
    rows = repair(turns, **columns).select(
        "conv", "place", "part", "edit", F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text")).alias("line"),
        F.col("gap").alias("gaps"), flag("blank"), flag("duplicate"), flag("truncated"), F.col("illegal").cast("long"), "cost")
    kind = turns.schema[conv].dataType.simpleString()
    schema = f"conv {kind}, " + ", ".join(f"{s} long" for s in SUMS) + ", audit string, repaired_sha256 string"
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "place", "part")
    return ordered.mapInArrow(_digests, schema).withColumnRenamed("conv", conv)
