"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in exchange,
ending with the assistant; it may also be empty.  Rows are kept (K, cost 0), given the role user
or assistant (R, 2) or deleted (D, 3), and turns without text are inserted (I, 2).  Blank and
repeated rows must go, and a truncated row that stays adds 1.  Of several cheapest lists of edits
the alphabetically least is taken.

A conversation that is read so far is in one of four states: empty, or ending with a system, user
or assistant turn.  Each row is a step between states, with a cost for each pair.  A run of steps
is divided in the middle: costs forward to the middle and backward from the end meet there in the
state that a cheapest repair goes through, and both halves are solved in the same way.  That takes
memory in proportion to the steps only.  Long conversations are cut into parts of ``PART`` rows
that count as one step each, so one conversation is dealt to many tasks; the same division finds
the states between the parts.

Rows follow each other by turn (nulls first), then by role and text.  A null role or text is one
space.  Equal rows are repetitions.  Null ids form one conversation, an empty table gives an
empty result, and texts are never cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm.texts import arrow_types
from martflow.operators.numbering import rank_within_key
from martflow.session import run_dir

#: Rows, or parts, that are solved together.
PART = 4096

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
_NEVER = 1 << 60
_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
_TRUNCATED = 1

#: A step from each state to each other: its cost, and its place among all steps from there.
Step = tuple[tuple[tuple[int, int], ...], ...]


def spoken(state: int) -> int:
    """The state after the next user or assistant turn."""
    return ASSISTANT if state == USER else USER


def edits_of_row(kind: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits that take a row from one state to another.

    ``kind`` is the role's initial (``s``, ``u``, ``a`` or ``-``), and ``x`` for a row that must
    go, ``t`` for a truncated one, or ``.``.  The kind ``end`` closes the conversation.
    """
    role, fault = (kind[0], kind[1]) if kind != "end" else ("", "x")
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in _STATES:
        state = start
        for inserts in range(3):
            cost, edits = inserts * _COSTS["I"], "I" * inserts
            found = []
            if kind == "end":
                if state in (EMPTY, ASSISTANT):
                    found.append((ASSISTANT, cost, edits))
            else:
                found.append((state, cost + _COSTS["D"], edits + "D"))
                if fault != "x":
                    cost += _TRUNCATED * (fault == "t")
                    found.append((spoken(state), cost + _COSTS["R"], edits + "R"))
                    if role == "s" and state == EMPTY:
                        found.append((SYSTEM, cost, edits + "K"))
                    elif role == "ua"[spoken(state) == ASSISTANT]:
                        found.append((spoken(state), cost, edits + "K"))
            for end, total, text in found:
                best[start, end] = min(best.get((start, end), (_NEVER, "")), (total, text))
            state = spoken(state)
    return best


EDITS = {kind: edits_of_row(kind) for kind in [*map("".join, product("sua-", "xt.")), "end"]}


def step_of(edits: dict[tuple[int, int], tuple[int, str]]) -> Step:
    rows = []
    for start in _STATES:
        texts = sorted(text for (s, _), (_, text) in edits.items() if s == start)
        rows.append(tuple((edits[start, end][0], texts.index(edits[start, end][1])) if (start, end) in edits
                          else (_NEVER, 0) for end in _STATES))
    return tuple(rows)


STEPS = {kind: step_of(edits) for kind, edits in EDITS.items()}


def forward(steps: list[Step], start: int) -> tuple[tuple[int, int], ...]:
    """Least cost from ``start`` to each state, and the alphabetical place of its edits."""
    now = [(_NEVER, 0)] * 4
    now[start] = (0, 0)
    for step in steps:
        found = []
        for end in _STATES:
            cost, place, last = min((now[s][0] + step[s][end][0], now[s][1], step[s][end][1]) for s in _STATES)
            found.append((min(cost, _NEVER), (place, last)))
        places = sorted({f[1] for f in found})
        now = [(cost, places.index(place)) for cost, place in found]
    return tuple(now)


def backward(steps: list[Step], end: int) -> list[int]:
    """Least cost from each state to ``end``."""
    now = [_NEVER] * 4
    now[end] = 0
    for step in reversed(steps):
        now = [min(step[s][e][0] + now[e] for e in _STATES) for s in _STATES]
    return now


def crossings(steps: list[Step], start: int, end: int) -> Iterator[tuple[int, int]]:
    """The states before and after each step of the cheapest, alphabetically least way."""
    if len(steps) <= 1:
        yield from [(start, end)] * len(steps)
        return
    half = len(steps) // 2
    left, right = forward(steps[:half], start), backward(steps[half:], end)
    middle = min(_STATES, key=lambda s: (left[s][0] + right[s], left[s][1]))
    yield from crossings(steps[:half], start, middle)
    yield from crossings(steps[half:], middle, end)


def over_groups(keys: int, schema: T.StructType, convert: Callable[[Iterator[tuple]], Iterator[tuple]]) -> Callable:
    """Function for ``mapInArrow`` over sorted rows: ``convert`` gets the rows of one group at a time.

    Rows belong to a group while their first ``keys`` columns stay the same.
    """
    types, names = arrow_types(schema), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        made = (row for _, group in groupby(rows, key=lambda row: row[:keys]) for row in convert(group))
        while held := list(islice(made, PART)):
            columns = zip(*held, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types, strict=True)], names=names)

    return run


def by_part(df: DataFrame, part: str, order: str, schema: str,
            convert: Callable[[list[tuple]], Iterator[tuple]]) -> DataFrame:
    """Apply ``convert`` to the rows of each part of a conversation, at most ``PART`` of them."""
    out = T.StructType.fromDDL(schema)
    return (df.repartition("conv", part).sortWithinPartitions("conv", part, order)
              .mapInArrow(over_groups(2, out, lambda group: convert(list(group))), out))


def part_states(parts: DataFrame) -> DataFrame:
    """The states at the borders of all parts: ``conv``, ``part``, ``start`` and ``end``.

    ``parts`` has one step per part, packed as 32 numbers.  Parts of parts are solved first.
    """
    kind = parts.schema["conv"].dataType.simpleString()
    unpack = lambda flat: tuple(tuple(zip(flat[i:i + 8:2], flat[i + 1:i + 8:2], strict=True)) for i in range(0, 32, 8))
    grouped = parts.select("conv", F.expr(f"part div {PART}").alias("upper"), "part", "step")

    def joined(group: list[tuple]) -> Iterator[tuple]:
        steps = [unpack(r[3]) for r in group]
        yield group[0][0], group[0][1], packed([forward(steps, s) for s in _STATES])

    def solved(group: list[tuple]) -> Iterator[tuple]:
        ways = crossings([unpack(r[3]) for r in group], group[0][4], group[0][5])
        return ((r[0], r[2], start, end) for r, (start, end) in zip(group, ways, strict=True))

    if parts.where(F.col("part") >= PART).isEmpty():
        borders = grouped.select("*", F.lit(EMPTY).alias("start"), F.lit(ASSISTANT).alias("end"))
    else:
        uppers = by_part(grouped, "upper", "part", f"conv {kind}, part long, step array<long>", joined).checkpoint()
        above = part_states(uppers).select(F.col("conv").alias("of"), F.col("part").alias("above"), "start", "end")
        borders = grouped.join(above, F.col("conv").eqNullSafe(F.col("of")) & (F.col("upper") == F.col("above"))).select(
            "conv", "upper", "part", "step", "start", "end")
    return by_part(borders, "upper", "part", f"conv {kind}, part long, start int, end int", solved)


def packed(step: Step | list) -> list[int]:
    return [number for row in step for pair in row for number in pair]


def classified(rows: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows in order with their place, and their first fault: blank, duplicate or truncated."""
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = rows.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), plain(role).alias("role"), plain(text).alias("text"))
    placed = rank_within_key(rows, "conv", ["turn", "role", "text"], "place").withColumn("place", F.col("place").cast("long"))
    # The first row of each content is found by its place, which no two rows share.
    content = F.sha2(F.concat_ws("\n", F.length("role").cast("string"), "role", "text").cast("binary"), 256)
    firsts = placed.groupBy("conv", content).agg(F.min("place").alias("first")).select(F.col("conv").alias("of"), "first")
    visible = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    return placed.join(firsts, F.col("conv").eqNullSafe(F.col("of")) & (F.col("place") == F.col("first")), "left").select(
        "conv", "place", "turn", "role", "text",
        F.when(visible == "", "blank").when(F.col("first").isNull(), "duplicate")
         .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"))


def kind_of(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
                    F.when(fault == "truncated", "t").when(fault.isNotNull(), "x").otherwise("."))


def repair(rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """One row per edit, in the order of ``place`` and ``step`` within each conversation.

    Columns: the conversation's id, ``place`` (of the row, from 1), ``step``, ``turn``, ``edit``,
    ``fault``, ``old_role`` (null for an inserted turn), and the ``role`` and ``text`` that a turn
    has afterwards.  A deleted row keeps its own.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "conversations")
    classified(rows, conv, turn, role, text).withColumn("kind", kind_of(F.col("role"), F.col("fault"))).withColumn(
        "part", F.expr(f"(place - 1) div {PART}")).write.parquet(f"{folder}/rows")
    found = spark.read.parquet(f"{folder}/rows")
    kind = found.schema["conv"].dataType.simpleString()
    long = (found.groupBy(F.col("conv").alias("of")).agg(F.max("place").alias("rows"))
                 .where(F.col("rows") > PART).checkpoint())

    def steps(group: list[tuple]) -> list[Step]:
        closing = group[0][4] is None or group[0][4] == group[-1][2]
        return [STEPS[r[3]] for r in group] + [STEPS["end"]] * closing

    def joined(group: list[tuple]) -> Iterator[tuple]:
        own = steps(group)
        yield group[0][0], group[0][1], packed([forward(own, s) for s in _STATES])

    # Only the parts of long conversations have borders of their own.
    ready = found.withColumns({"rows": F.lit(None).cast("long"), "start": F.lit(EMPTY), "end": F.lit(ASSISTANT)})
    if not long.isEmpty():
        of_long = found.join(long, F.col("conv").eqNullSafe(F.col("of"))).select("conv", "part", "place", "kind", "rows")
        parts = by_part(of_long, "part", "place", f"conv {kind}, part long, step array<long>", joined).checkpoint()
        borders = part_states(parts).join(long, F.col("conv").eqNullSafe(F.col("of"))).select(
            "of", F.col("part").alias("of_part"), "rows", "start", "end")
        ready = found.join(borders, F.col("conv").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), "left").withColumns(
            {"start": F.coalesce("start", F.lit(EMPTY)), "end": F.coalesce("end", F.lit(ASSISTANT))})
    ready = ready.select("conv", "part", "place", "kind", "rows", "start", "end", "turn", "role", "text", "fault")

    def edited(group: list[tuple]) -> Iterator[tuple]:
        own = steps(group)
        for i, (start, end) in enumerate(crossings(own, group[0][5], group[0][6])):
            last = i == len(group)
            row, state = group[min(i, len(group) - 1)], start
            edits = EDITS["end" if last else row[3]][start, end][1]
            for k, edit in enumerate(edits):
                if edit in "IR":
                    state = spoken(state)
                said = "assistant" if state == ASSISTANT else "user"
                if edit == "I":
                    yield row[0], row[2] + last, k, None, edit, None, None, said, ""
                else:
                    yield row[0], row[2], k, row[7], edit, row[10], row[8], said if edit == "R" else row[8], row[9]

    turn_type = found.schema["turn"].dataType.simpleString()
    return by_part(ready, "part", "place",
                   f"conv {kind}, place long, step int, turn {turn_type}, edit string, fault string, "
                   "old_role string, role string, text string", edited).withColumnRenamed("conv", conv)


def summarized(edits: DataFrame, conv: str = "conv_id") -> DataFrame:
    """One row per conversation: counts of faults, the cost, all edits, and the repaired text's digest.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the rows whose
    role cannot follow the one before.  A conversation's edits pass through one task in order,
    which a digest of the whole needs, but are never held together.
    """
    kind = edits.schema[conv].dataType.simpleString()
    out = T.StructType.fromDDL(f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                               "cost long, audit string, repaired_sha256 string")

    def summary(group: Iterator[tuple]) -> Iterator[tuple]:
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = before = None
        turns = illegal = cost = 0
        audit, digest, between = [], hashlib.sha256(), ""
        for conv_id, turn, edit, fault, old_role, role, text in group:
            audit.append(edit)
            cost += _COSTS[edit] + _TRUNCATED * (fault == "truncated" and edit != "D")
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None:
                first = turn if first is None else first
                turns += turn != last
                last = turn
        gaps = 0 if first is None else last - first + 1 - turns
        yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    rows = edits.repartition(conv).sortWithinPartitions(conv, "place", "step")
    return (rows.select(conv, "turn", "edit", "fault", "old_role", "role", "text")
                .mapInArrow(over_groups(1, out, summary), out).withColumnRenamed("conv", conv))
