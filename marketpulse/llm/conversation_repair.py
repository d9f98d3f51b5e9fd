"""Repair of damaged conversations at the least cost, by weighted interval parsing.

A repaired conversation is empty or has an optional system turn and then user and assistant
turns in pairs. With one symbol for the turns that lead from one state of this order to another,
the grammar is in Chomsky normal form: a symbol is a single edited turn or two symbols that meet in
a state. A cell of the parse holds, for each symbol, the cheapest edits of a span of turns that
derive it. Spans of 1, 2, 4, ... turns are combined bottom-up; as any split of a span gives the same
cell, one split each is enough.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.positions import numbered
from marketpulse.llm.work import stored

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ORDER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}  # state and role initial to the next state
STATES, ENDS = range(4), (0, 3)
LEGAL = ("su", "ua", "au")  # role initials of neighbouring turns
BLANKS = " \t\n\v\f\r"
CACHED_TURNS = 32  # spans up to this length recur, so their cells are kept

Cell = dict[tuple[int, int], tuple[int, str]]  # from and to state: cost and edits


def _joined(left: Cell, right: Cell) -> Cell:
    """The cheapest way to derive two neighbouring spans; equal costs go to the least edits in ASCII order."""
    best: Cell = {}
    for (a, b), (cost, edits) in left.items():
        for c in STATES:
            if (b, c) in right:
                found = (cost + right[b, c][0], edits + right[b, c][1])
                if (a, c) not in best or found < best[a, c]:
                    best[a, c] = found
    return best


def _insertions() -> Cell:
    """Closure of the inserted turns: what may stand before a turn or at the end."""
    one = {(a, b): (INSERT_COST, INSERT) for (a, role), b in ORDER.items() if role != "s"}
    cell: Cell = {(a, a): (0, "") for a in STATES}
    while True:
        longer = _joined(cell, one)
        wider = {k: min(x for x in (cell.get(k), longer.get(k)) if x) for k in cell.keys() | longer.keys()}
        if wider == cell:
            return cell
        cell = wider


INSERTIONS = _insertions()


def _cell(turns: str) -> Cell:
    """The cell of a span, given as two signs a turn: role initial and fault (b, d, t or -)."""
    return _short(turns) if len(turns) <= 2 * CACHED_TURNS else _combined(turns)


def _combined(turns: str) -> Cell:
    n = len(turns) // 2
    if n > 1:
        half = 1 << ((n - 1).bit_length() - 1)
        return _joined(_cell(turns[: 2 * half]), _cell(turns[2 * half :]))
    role, fault = turns
    edits: Cell = {(a, a): (DELETE_COST, DELETE) for a in STATES}
    if fault in "t-":
        more = TRUNCATED_COST if fault == "t" else 0
        for (a, initial), b in ORDER.items():
            if initial == role:
                edits[a, b] = (more, KEEP)
            elif initial != "s":
                edits[a, b] = (more + RENAME_COST, RENAME)
    return _joined(INSERTIONS, edits)


_short = lru_cache(maxsize=1 << 12)(_combined)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits that repair a conversation, given as two signs a turn: role initial and fault."""
    cell = _joined(_cell(turns), INSERTIONS) if turns else INSERTIONS
    return min(cell[0, end] for end in ENDS if (0, end) in cell)


def _steps(turns: str, edits: str) -> list[dict]:
    """For each edit the position of its turn and the role that it gives; None where there is none."""
    steps, at, state = [], 0, 0
    for edit in edits:
        at += edit != INSERT
        role = None
        if edit == KEEP:
            state = ORDER[state, turns[2 * at - 2]]
        elif edit != DELETE:
            state, role = (3, "assistant") if state == 2 else (2, "user")
        steps.append({"edit": edit, "position": None if edit == INSERT else at, "role": role})
    return steps


def _parsed(turns: pd.Series) -> pd.DataFrame:
    rows = []
    for signs in turns:
        cost, edits = cheapest_edits(signs)
        initials = signs[::2]
        rows.append((cost, sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), _steps(signs, edits)))
    return pd.DataFrame(rows, columns=["cost", "illegal", "steps"])


PARSED = "cost long, illegal long, steps array<struct<edit:string,position:long,role:string>>"


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn that the repair leaves."""

    report: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Bring every conversation into order: an optional system turn, then user and assistant in pairs.

    A turn is kept for 0, gets the role user or assistant for 3, or is deleted for 4; a turn
    with empty text is inserted for 3. Blank turns and those that repeat an earlier role and
    text must go. Turns that do not end in . ! or ? are truncated and cost 3 more unless they
    are deleted. Of equally cheap repairs the one with the least edits in ASCII order is taken.

    The report has ``id_col``, gaps (numbers missing among the turns), blank, duplicate,
    truncated (turns by their first fault), illegal (neighbours out of order), cost and audit, the
    edits K, R, D and I. The repaired turns have ``id_col``, step, edit, role and text.
    Turns are taken by number, null first, then by role; null roles and texts count as empty.
    Texts stay apart by turn throughout; only two signs a turn are brought together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("text"))
    rows = rows.withColumns({"hash": F.xxhash64("role", "text"), "last": F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))})
    placed = stored(numbered(rows, "id", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("hash")]), "turns")
    first = placed.groupBy(F.col("id").alias("of"), F.col("hash").alias("same")).agg(F.min("position").alias("first"))
    seen = placed.join(first, F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("same")))
    fault = F.when(F.col("last") == "", "b").when(F.col("position") > F.col("first"), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    signs = seen.select("id", "turn", "position", fault.alias("fault"), F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"))
    count = lambda sign, name: F.count_if(F.col("fault") == sign).alias(name)
    in_order = F.array_sort(F.collect_list(F.struct("position", F.concat("initial", "fault").alias("signs"))))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    found = signs.groupBy("id").agg(gaps.alias("gaps"), count("b", "blank"), count("d", "duplicate"), count("t", "truncated"), in_order.alias("turns"))
    parse = F.pandas_udf(_parsed, PARSED)
    parsed = stored(found.select("*", parse(F.array_join("turns.signs", "")).alias("parsed")).drop("turns"), "repairs")
    report = parsed.select(F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "parsed.illegal", "parsed.cost", F.array_join("parsed.steps.edit", "").alias("audit"))
    steps = parsed.select(F.col("id").alias("of"), F.posexplode("parsed.steps").alias("step", "made")).where(F.col("made.edit") != DELETE)
    own = F.col("of").eqNullSafe(F.col("id")) & (F.col("made.position") == F.col("position"))
    left = steps.join(placed.select("id", "position", "role", "text"), own, "left")
    return Repair(report, left.select(F.col("of").alias(id_col), "step", "made.edit", F.coalesce("made.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
