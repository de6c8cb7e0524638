"""Conversations checked turn by turn, and repaired at the least cost.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Turns may be kept, deleted, given the
role that is due, or an empty turn may be inserted.  Dynamic programming finds the
least cost from every place and state to the end.  The steps that keep to it are
then ranked by the edits that follow, over lengths that double each round; ranks
and doubled pointers give the first of the cheapest repairs in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.store import stored

#: Edits in alphabetical order; their initials spell out a repair.
EDITS = ("delete", "insert", "keep", "rerole")
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; a kept turn is free unless truncated

# What came last: nothing yet, a system turn, a user turn, an assistant turn.
_DUE = np.array([2, 2, 3, 2])  # the state after a turn with the role that is due
_ROLES = np.array([None, None, "user", "assistant"], dtype=object)
_NEVER = 1 << 40
# The state after a kept turn, by state and by initial (s, u, a, other); 4 stands for "not allowed".
_KEPT = np.array([[1, 2, 4, 4], [4, 2, 4, 4], [4, 4, 3, 4], [4, 2, 4, 4]])
_AT_END = np.array([0, 2 * INSERT, INSERT, 0])


def inspect_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with its place in the conversation and its first fault.

    Turns are ordered by number, NULL first; turns with one number by role and text.
    A NULL role or text counts as one space.  Rows without a conversation id are left
    out.  Columns: ``conv_id``, ``at`` (from 1), ``turn``, ``role``, ``text``,
    ``fault`` (``blank``, ``duplicate`` of an earlier role and text, ``truncated``
    before a closing mark, or NULL) and ``follows`` (whether the role may follow the
    one before; NULL for the first turn).
    """
    clean = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    rows = turns.select(F.col(f"`{conv_col}`").alias("conv_id"), F.col(f"`{turn_col}`").alias("turn"), clean(role_col).alias("role"), clean(text_col).alias("text")).where("conv_id is not null")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(in_order), F.substring("role", 1, 1))
    numbered = rows.select("*", F.row_number().over(in_order).alias("at"), pair.isin("su", "ua", "au").alias("follows"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("again"), "duplicate").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return stored(numbered.withColumn("again", again).select("conv_id", "at", "turn", "role", "text", fault.alias("fault"), "follows"), "turns")


def _costs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Least cost to the end from before every turn (and after the last), for the four states.

    The four costs differ by little, so only a few sets of differences occur: each is
    worked out once per code, and a turn is then one look-up.
    """
    known, follow = [(*_AT_END.tolist(), _NEVER)], {}
    kinds, bases = [], []
    turns = codes.tolist()
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        kind, base, place = 0, 0, len(kinds)
        kinds.append(0), bases.append(0)
        for code in reversed(turns[begin:end]):
            if (kind, code) not in follow:
                best = np.min([cost for _, cost in _ways(np.array([code]), np.array([known[kind]]))], axis=0)[0]
                best[2:] = np.minimum(best[2:], INSERT + best[:1:-1])
                best[:2] = np.minimum(best[:2], INSERT + best[2])
                least = int(best.min())
                costs = (*(best - least).tolist(), _NEVER)
                if costs not in known:
                    known.append(costs)
                follow[kind, code] = known.index(costs), least
            kind, more = follow[kind, code]
            base += more
            kinds.append(kind), bases.append(base)
        kinds[place:], bases[place:] = kinds[place:][::-1], bases[place:][::-1]
    return np.array(known)[kinds] + np.array(bases, np.int64)[:, None]


def _ways(codes: np.ndarray, after: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For delete, keep and rerole: the state that each of the four states leads to, and its cost to the end."""
    rows, extra = np.arange(len(codes))[:, None], np.where(codes & 3 == 1, _NEVER, codes & 3 == 2)[:, None] * TRUNCATED
    yield np.broadcast_to(np.arange(4), (len(codes), 4)), after[:, :4] + DELETE
    to = _KEPT[:, codes >> 2].T
    yield to, after[rows, to] + extra
    yield np.broadcast_to(_DUE, (len(codes), 4)), after[:, _DUE] + REROLE + extra


def cheapest_repairs(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first of the cheapest repairs of many conversations, as flat arrays with an element per edit.

    ``starts`` bounds each conversation's turns in ``codes``; a code is 4 x initial
    (s, u, a, other) + fault (0 none, 1 must go, 2 truncated).  Returns the
    conversation, the edit (place in :data:`EDITS`), the turn (-1 for an inserted
    one) and the state that follows.
    """
    costs, places = _costs(codes, starts), len(codes) + len(starts) - 1
    last = np.zeros(places, bool)
    last[starts[1:] + np.arange(len(starts) - 1)] = True
    turn = np.flatnonzero(~last)
    # Steps that keep to the least cost, as (place, state) -> (place, state).
    to, good = np.zeros((places, 4, 4), np.int64), np.zeros((places, 4, 4), bool)
    for edit, (state, cost) in zip((0, 2, 3), _ways(codes, costs[turn + 1]), strict=True):
        to[turn, :, edit] = 4 * (turn[:, None] + 1) + np.minimum(state, 3)
        good[turn, :, edit] = cost == costs[turn, :4]
    to[:, :, 1] = 4 * np.arange(places)[:, None] + _DUE
    good[:, :, 1] = costs[:, _DUE] + INSERT == costs[:, :4]

    node, edit = np.nonzero(good.reshape(-1, 4))
    end = len(node)  # stands for the end of a repair
    rank, first = np.append(edit + 1, 0), np.full(4 * places, end)
    first[node[::-1]] = np.arange(end)[::-1]  # steps from one node differ in their edit, so the first has the least rank
    jump, count = np.append(first[to.reshape(-1, 4)[node, edit]], end), np.append(np.ones(end, np.int64), 0)
    jumps = []
    while True:
        jumps.append(jump)
        if (jump == end).all():
            break
        # Ranks of twice the length: by the first half, then by the half that follows.
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        count, jump = count + count[jump], jump[jump]
    begin = 4 * (starts[:-1] + np.arange(len(starts) - 1))
    choice = np.flatnonzero(np.isin(node, begin))
    choice = choice[np.lexsort((rank[choice], node[choice]))]
    opening = np.full(4 * places, end)
    opening[node[choice[::-1]]] = choice[::-1]
    opening = opening[begin]

    sizes = count[opening]
    conv = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(conv)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    here = opening[conv]
    for k, jump in enumerate(jumps):
        here = np.where(step >> k & 1, jump[here], here)
    return conv, edit[here], np.where(edit[here] == 1, -1, node[here] // 4 - conv), to.reshape(-1, 4)[node[here], edit[here]] % 4


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in pieces that end with a conversation; ``at`` is 1 where one begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        begins = np.flatnonzero(batch.column("at").to_numpy() == 1)
        if held and len(begins):
            yield pa.Table.from_batches([*held, batch.slice(0, begins[-1])])
            held, batch = [], batch.slice(begins[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def repair_turns(inspected: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit.

    Takes the rows of :func:`inspect_turns`.  Blank and duplicate turns are deleted;
    of repairs with the least cost the one whose initials come first is taken.
    Columns: ``conv_id``, ``place`` (of the edit, from 1), ``edit``, ``role`` and
    ``text`` after it, ``fault`` and ``cost``.  Planning a conversation takes about
    1 KB a turn and no texts.
    """
    first = F.substring("role", 1, 1)
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    harm = F.when(F.col("fault").isin("blank", "duplicate"), 1).when(F.col("fault") == "truncated", 2).otherwise(0)
    codes = inspected.select("conv_id", "at", (4 * initial + harm).cast("int").alias("code")).repartition("conv_id").sortWithinPartitions("conv_id", "at")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_conversations(batches):
            begins = np.flatnonzero(table["at"].to_numpy() == 1)
            conv, edit, turn, state = cheapest_repairs(table["code"].to_numpy(), np.append(begins, table.num_rows))
            place = np.arange(len(conv)) - np.searchsorted(conv, conv) + 1
            ids = table["conv_id"].combine_chunks().take(pa.array(begins[conv]))
            at = pa.array(turn - begins[conv] + 1, pa.int32(), mask=turn < 0)
            role = np.where((edit == 1) | (edit == 3), _ROLES[state], None)
            yield pa.RecordBatch.from_arrays([ids, at, pa.array(place, pa.int32()), pa.array(np.array(EDITS, object)[edit], pa.string()), pa.array(role, pa.string())], ["conv_id", "at", "place", "edit", "due"])

    schema = inspected.select("conv_id", F.col("at"), F.col("at").alias("place"), F.lit("").alias("edit"), F.lit("").alias("due")).schema
    for field in schema:
        field.nullable = True
    edits = codes.mapInArrow(plan, schema)
    cost = F.when(F.col("edit") == "delete", DELETE).otherwise(F.when(F.col("edit") == "keep", 0).otherwise(INSERT) + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0))
    return edits.join(inspected.select("conv_id", "at", "role", "text", "fault"), ["conv_id", "at"], "left").select(
        "conv_id", "place", "edit", F.coalesce("due", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault", cost.cast("long").alias("cost")
    )


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation: ``audit`` (initials of its edits) and ``repaired_sha256`` (of its lines ``role:text``).

    Lines stream through the digest in order, so a long conversation needs no memory for its texts.
    """
    line = F.when(F.col("edit") != "delete", F.concat("role", F.lit(":"), "text"))
    lines = repaired.select("conv_id", F.col("place").alias("at"), F.upper(F.substring("edit", 1, 1)).alias("initial"), line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "at")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(audits), pa.array(digests)], ["conv_id", "audit", "repaired_sha256"])

        ids, audits, digests, kind, conv = [], [], [], None, None
        audit, sha, spoken = [], hashlib.sha256(), False
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, at, initial, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at == 1 and audit:
                    ids.append(conv), audits.append("".join(audit)), digests.append(sha.hexdigest())
                    audit, sha, spoken = [], hashlib.sha256(), False
                conv = conv_id
                audit.append(initial)
                if line is not None:
                    sha.update((b"\n" if spoken else b"") + line.encode())
                    spoken = True
            if ids:
                yield result()
                ids, audits, digests = [], [], []
        if audit:
            ids.append(conv), audits.append("".join(audit)), digests.append(sha.hexdigest())
            yield result()

    return lines.mapInArrow(digest, lines.select("conv_id", F.lit("").alias("audit"), F.lit("").alias("repaired_sha256")).schema)


def conversation_report(turns: DataFrame, **columns: str) -> DataFrame:
    """Faults, cost and repair of every conversation with turns.

    Counts ``gaps`` in the turn numbers, turns by first fault, and ``illegal``
    neighbours (roles that may not follow each other).  ``columns`` are those of
    :func:`inspect_turns`.
    """
    inspected = inspect_turns(turns, **columns)
    repaired = stored(repair_turns(inspected), "repaired")
    count = lambda condition: F.count_if(condition).cast("long")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    kinds = [count(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    faults = inspected.groupBy("conv_id").agg(gaps.alias("gaps"), *kinds, count(~F.col("follows")).alias("illegal"))
    costs = repaired.groupBy("conv_id").agg(F.sum("cost").alias("cost"))
    return faults.join(costs, "conv_id").join(repair_digests(repaired), "conv_id")
