"""Conversation repair against all edits of short conversations; every turn here is made up for the test."""

import itertools
import random
import re

from marketpulse.llm import conversation_repair as repairing

SCHEMA = "conv_id long, turn long, role string, text string, position int, cost string"
IN_ORDER = re.compile(r"(s?(ua)+)?")


def derive(turns, edits):
    """Cost and roles of one series of edits, or None where it doesn't fit the turns."""
    at, cost, roles = 0, 0, ""
    for e in edits:
        if e != "I":
            if at == len(turns):
                return None
            initial, fault = turns[at]
            at += 1
            if e == "D":
                cost += 4
                continue
            if fault in "bd":
                return None
            cost += 3 * (fault == "t")
        cost += 3 * (e != "K")
        roles += initial if e == "K" else "ua"[("ua".find(roles[-1:]) + 1) % 2] if roles[-1:] in ("u", "a") else "u"
    return (cost, roles) if at == len(turns) and IN_ORDER.fullmatch(roles) else None


def test_cheapest_edits_of_all():
    kinds = [a + b for a in "sua?" for b in "-tbd"]
    series = ["".join(x) for n in range(7) for x in itertools.product("DIKR", repeat=n)]
    rng = random.Random(3)
    cases = [[], *[[k] for k in kinds], *[rng.choices(kinds[:12], weights=[4, 2, 1, 1] * 3, k=rng.choice((2, 3, 4))) for _ in range(60)]]
    for turns in cases:
        best = min((found[0], edits) for edits in series if (found := derive(turns, edits)))
        assert repairing.cheapest_edits("".join(turns)) == best, turns


def turn_by_turn(turns):
    """The same optimum from left to right: the cheapest edits that lead to each state."""
    def after(best, cell):
        ways = [(c, (best[a][0] + cost, best[a][1] + edits)) for (a, c), (cost, edits) in cell.items() if a in best]
        return {c: min(way for to, way in ways if to == c) for c, _ in ways}

    best = {0: (0, "")}
    for at in range(0, len(turns), 2):
        best = after(best, repairing._combined(turns[at : at + 2]))
    best = after(best, repairing.INSERTIONS)
    return min(best[end] for end in (0, 3) if end in best)


def test_long_conversations():
    rng = random.Random(4)
    for n in (33, 64, 700):
        turns = "".join(rng.choice("suaua") + rng.choice("---tbd") for _ in range(n))
        assert repairing.cheapest_edits(turns) == turn_by_turn(turns)


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 4, "assistant", "Hello!\n "), (1, 5, "user", "And"),
        (2, None, "assistant", "Yes."), (2, None, None, None), (2, 3, "tool", "Ok."), (3, 0, "user", " \t"), (None, 0, "user", "Why?"),
    ]
    found = repairing.repair(spark.createDataFrame([(*r, 9, "x") for r in rows], SCHEMA))
    report = {r.conv_id: tuple(r)[1:] for r in found.report.collect()}
    assert report == {
        1: (1, 0, 1, 1, 1, 8, "KKDKD"),
        2: (0, 1, 0, 0, 2, 10, "DRR"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    turns = {}
    for r in found.turns.orderBy("step").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!\n ")]
    assert turns[None] == [("user", "Why?"), ("assistant", "")] and 3 not in turns
    empty = repairing.repair(spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == empty.turns.count() == 0
