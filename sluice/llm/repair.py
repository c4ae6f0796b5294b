"""Repair the structure of conversations at the lowest cost.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, each user turn answered. The repair keeps, reroles or deletes turns and inserts
empty ones. It is a weighted parse by spans of turns (Cocke, Younger and Kasami's method):

* A symbol ``(p, q)`` stands for turns that lead from state ``p`` to state ``q`` of that form.
  The rules are ``(p, q) -> (p, r) (r, q)``, and one turn and its edit for the single turns.
* Single-turn cells are closed over insertions: any turns may be inserted before and after.
* A cell holds, per symbol, the cheapest edits as (cost, audit), where the audit has one letter
  per edit; of equally cheap ones the least audit stays. Edits of equal cost never begin with
  one another, so the least whole is made of the least parts.
* Spans double in length from one level to the next. As the rules let a symbol be split at any
  place, one split per span finds the optimum, and the work grows with the number of turns.

Spark cuts long conversations into blocks of turns, parses the blocks apart, and joins their
cells to one parse per conversation.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_TURNS = 512

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
_ROLES = {"s": "system", "u": "user", "a": "assistant"}

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ANSWERED = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ANSWERED,
         (_ANSWERED, "u"): _USER}
_ENDS = (_START, _ANSWERED)

Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (start, middle), (cost, audit) in left.items():
        for (again, stop), (more, rest) in right.items():
            if middle == again:
                found = (cost + more, audit + rest)
                if (start, stop) not in out or found < out[start, stop]:
                    out[start, stop] = found
    return out


@functools.cache
def _insertions() -> Cell:
    """What insertions alone can do: the closure of single ones."""
    cell: Cell = {(state, state): (0, "") for state in range(4)}
    single = cell | {(start, stop): (_COSTS[INSERT], INSERT) for (start, role), stop in _NEXT.items() if role != "s"}
    while (more := _joined(cell, single)) != cell:
        cell = more
    return cell


@functools.cache
def _turn_cell(kind: str) -> Cell:
    """The cell of one turn. Its kind is the role's initial, in upper case if the text is cut
    short, or ``-`` for a turn that has to go."""
    cell: Cell = {(state, state): (_COSTS[DELETE], DELETE) for state in range(4)}
    if kind != "-":
        short = int(kind.isupper())
        for (start, role), stop in _NEXT.items():
            if role == kind.lower():
                cell[start, stop] = (_COSTS[KEEP] + short, KEEP)
            elif role != "s":
                cell[start, stop] = (_COSTS[REROLE] + short, REROLE)
    return _joined(_joined(_insertions(), cell), _insertions())


def parse_span(kinds: str) -> Cell:
    """The cell of a span of turns, built from the single turns upwards."""
    cells = [_turn_cell(kind) for kind in kinds] or [_insertions()]
    while len(cells) > 1:
        pairs = [_joined(*cells[i:i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs):]
    return cells[0]


def _choose(blocks: list[Cell]) -> list[tuple[int, int]]:
    """The symbol that each block of a conversation has in its cheapest parse."""
    # As in a parse, but every audit carries the states between its blocks.
    spans = [{symbol: (cost, audit, (symbol,)) for symbol, (cost, audit) in cell.items()} for cell in blocks]
    while len(spans) > 1:
        merged = []
        for i in range(0, len(spans) - 1, 2):
            out: dict = {}
            for (start, middle), (cost, audit, path) in spans[i].items():
                for (again, stop), (more, rest, onward) in spans[i + 1].items():
                    if middle == again:
                        found = (cost + more, audit + rest, path + onward)
                        if (start, stop) not in out or found < out[start, stop]:
                            out[start, stop] = found
            merged.append(out)
        spans = merged + spans[2 * len(merged):]
    return list(min(spans[0][_START, end] for end in _ENDS if (_START, end) in spans[0])[2])


def _steps(kinds: str, audit: str, state: int) -> Iterator[dict]:
    """Each edit with the place of its turn in the block and the role of the result."""
    place = 0
    for edit in audit:
        role = None
        if edit != DELETE:
            keeps_system = edit == KEEP and kinds[place].lower() == "s"
            role = "s" if keeps_system else "a" if state == _USER else "u"
            state = _NEXT[state, role]
        yield {"edit": edit, "place": None if edit == INSERT else place, "role": role and _ROLES[role]}
        place += edit != INSERT


_CELLS = "array<struct<start:int,stop:int,cost:long,audit:string>>"
_SYMBOLS = "array<struct<start:int,stop:int>>"
_STEPS = "array<struct<edit:string,place:int,role:string>>"


def _block_cells(column: pa.Array) -> pa.Array:
    return pa.array([[{"start": start, "stop": stop, "cost": cost, "audit": audit}
                      for (start, stop), (cost, audit) in parse_span(kinds.as_py()).items()] for kinds in column],
                    pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()),
                                        ("audit", pa.string())])))


def _chosen_symbols(column: pa.Array) -> pa.Array:
    found = []
    for blocks in column:
        cells = [{(c["start"], c["stop"]): (c["cost"], c["audit"]) for c in block} for block in blocks.as_py()]
        found.append([{"start": start, "stop": stop} for start, stop in _choose(cells)])
    return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))


def _edit_steps(kinds: pa.Array, audits: pa.Array, starts: pa.Array) -> pa.Array:
    return pa.array([list(_steps(kind.as_py(), audit.as_py(), start.as_py()))
                     for kind, audit, start in zip(kinds, audits, starts, strict=True)],
                    pa.list_(pa.struct([("edit", pa.string()), ("place", pa.int32()), ("role", pa.string())])))


def _fault(turn: Column, before: Column) -> Column:
    """The first fault of a turn; ``before`` is the turn before it in its block."""
    again = turn["repeats"] | F.coalesce(
        turn["turn"].eqNullSafe(before["turn"]) & (turn["role"] == before["role"]) & (turn["text"] == before["text"]),
        F.lit(False))
    return (F.when(~turn["text"].rlike(r"[^\x20\x09-\x0D]"), "blank").when(again, "duplicate")
            .when(~turn["text"].rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def _kind(turn: Column) -> Column:
    first = F.substring(turn["role"], 1, 1)
    sound = F.when(first.isin(*_ROLES), first).otherwise(F.lit("x"))
    return (F.when(turn["fault"].isin("blank", "duplicate"), "-")
            .when(turn["fault"] == "truncated", F.upper(sound)).otherwise(sound))


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repair every conversation of ``turns (conv_id, turn, role, text)``.

    Turns stand in the order of ``turn`` (nulls first), then role and text. Null roles and texts
    count as one space. Blank turns, and turns whose role and text came before in the
    conversation, are deleted; keeping a text that doesn't end in ``.``, ``!`` or ``?`` costs 1
    extra. Roles are told by their first letter.

    Returns one row per conversation and block of ``block_turns`` turn numbers: ``conv_id, block,
    turns (turn, role, text, fault), cost, audit, repaired (edit, turn, role, text)``. The audit has
    a letter per edit: K(eep), R(erole), D(elete), I(nsert). A block is one row, however
    many turns repeat its turn numbers. Null conversation ids are one conversation; an empty table
    gives no rows. Other columns are ignored.
    """
    said = F.md5(F.concat_ws("\n", "role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("said", said).withColumn("conv_key", F.struct("conv_id"))
    # What a conversation says more than once, with the first time.
    repeated = (rows.groupBy("conv_key", "said").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first"))
                .where("n > 1").select("conv_key", "said", "first"))
    marked = rows.join(repeated, ["conv_key", "said"], "left").select(
        "conv_key", F.floor(F.col("turn") / block_turns).alias("block"), F.struct(
            "turn", "role", "text",
            F.coalesce(~F.col("first.turn").eqNullSafe(F.col("turn")) & F.col("first").isNotNull(), F.lit(False))
            .alias("repeats")).alias("t"))
    blocks = marked.groupBy("conv_key", "block").agg(F.sort_array(F.collect_list("t")).alias("sorted"))
    faults = F.transform("sorted", lambda t, i: F.struct(
        t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text"),
        _fault(t, F.get(F.col("sorted"), i - 1)).alias("fault")))
    blocks = (blocks.select("conv_key", "block", faults.alias("turns"))
              .withColumn("kinds", F.array_join(F.transform("turns", _kind), ""))
              .withColumn("cells", F.arrow_udf(_block_cells, _CELLS)("kinds")))

    # Only cells are gathered by conversation, and each block is told which symbol it has.
    order = F.struct(F.struct("block").alias("at"), F.struct("kinds").alias("kinds"), F.col("cells"))
    chosen = (blocks.groupBy("conv_key").agg(F.sort_array(F.collect_list(order)).alias("parts"))
              .select("conv_key", F.explode(F.arrays_zip(
                  F.col("parts.at").alias("at"), F.arrow_udf(_chosen_symbols, _SYMBOLS)("parts.cells").alias("symbol"))).alias("x"))
              .select("conv_key", F.col("x.at.block").alias("at_block"), "x.symbol"))
    blocks = (blocks.alias("b").join(chosen.alias("c"), (F.col("b.conv_key") == F.col("c.conv_key"))
                                     & F.col("block").eqNullSafe(F.col("at_block")))
              .select("b.*", F.filter("cells", lambda c: (c["start"] == F.col("symbol.start"))
                                      & (c["stop"] == F.col("symbol.stop")))[0].alias("cell")))
    steps = blocks.withColumn("steps", F.arrow_udf(_edit_steps, _STEPS)("kinds", "cell.audit", "cell.start"))

    def result(step: Column) -> Column:
        turn = F.get(F.col("turns"), step["place"])
        return F.struct(step["edit"].alias("edit"), turn["turn"].alias("turn"),
                        F.when(step["edit"] == KEEP, turn["role"]).otherwise(step["role"]).alias("role"),
                        F.coalesce(turn["text"], F.lit("")).alias("text"))

    return steps.select(F.col("conv_key.conv_id").alias("conv_id"), "block", "turns", F.col("cell.cost").alias("cost"),
                        F.col("cell.audit").alias("audit"),
                        F.transform(F.filter("steps", lambda s: s["edit"] != DELETE), result).alias("repaired"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per repaired conversation: its faults, the repair's cost and audit, and the result.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` the neighbouring
    turns whose roles cannot follow each other, and ``repaired`` is the result as lines of
    ``role:text``.
    """
    def faults(name: str) -> Column:
        return F.size(F.filter("turns", lambda t: t["fault"] == name)).cast("long").alias(name)

    initials = F.array_join(F.transform("turns", lambda t: F.substring(t["role"], 1, 1)), "")
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    blocks = repaired.select(
        F.struct("conv_id").alias("conv_key"), faults("blank"), faults("duplicate"), faults("truncated"), "cost",
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"), F.size(numbers).alias("numbers"),
        F.struct(F.struct("block").alias("at"), initials.alias("initials"), "audit",
                 F.when(F.size("repaired") > 0, F.array_join(lines, "\n")).alias("lines")).alias("part"))
    whole = blocks.groupBy("conv_key").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "cost")],
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    roles = F.array_join("parts.initials", "")
    # Legal pairs overlap, so they are counted by their second letter.
    legal = F.regexp_count(roles, F.lit("(?<=s)u|(?<=u)a|(?<=a)u"))
    return whole.select(
        F.col("conv_key.conv_id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated",
        (F.greatest(F.length(roles) - 1, F.lit(0)) - legal).cast("long").alias("illegal"), "cost",
        F.array_join("parts.audit", "").alias("audit"), F.array_join("parts.lines", "\n").alias("repaired"))
