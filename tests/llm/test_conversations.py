"""Repaired conversations against all possible edits, on made-up chat turns."""

from __future__ import annotations

import random

from acctflow.llm import conversations
from acctflow.llm.conversations import ASSISTANT, EMPTY, SYSTEM, USER, Edits, Repair, edited, repair_conversations


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """By trying all edits, with up to three inserted turns in one place."""
    best = (10**9, "")

    def go(i: int, place: int, cost: int, audit: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and place in (EMPTY, ASSISTANT):
            best = min(best, (cost, audit))
        after = ASSISTANT if place == USER else USER
        if inserted < 3:
            go(i, after, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, place, cost + 4, audit + "D", 0)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if initial == "s" and place == EMPTY:
                    go(i + 1, SYSTEM, cost + more, audit + "K", 0)
                if initial == {USER: "u", ASSISTANT: "a"}[after]:
                    go(i + 1, after, cost + more, audit + "K", 0)
                go(i + 1, after, cost + 3 + more, audit + "R", 0)

    go(0, EMPTY, 0, "", 0)
    return best


def _repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    repair = Repair()
    for initial, fault in turns:
        repair.turn(initial, fault in ("blank", "duplicate"), fault == "truncated")
    return repair.best().cost, str(repair.best())


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(1500):
        turns = [(rng.choice("suuaax"), rng.choice(["", "", "", "blank", "truncated", "duplicate"])) for _ in range(rng.randint(0, 6))]
        assert _repair(turns) == cheapest(turns)


def test_equal_hashes_of_different_edits_are_told_apart(monkeypatch):
    monkeypatch.setattr(conversations, "_MODULUS", 2)
    rng = random.Random(2)
    for _ in range(300):
        lists = []
        for _ in range(2):
            node = Edits(None, "", 0)
            for letter in rng.choices("DKR", k=6):
                node = Edits(node, letter, 0)
            lists.append(node)
        assert (lists[0] < lists[1]) == (str(lists[0]) < str(lists[1]))


def test_conversations_as_rows(spark):
    """Made-up turns: in order; faulty in every way; without numbers; all blank; named only."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Well?"), (2, 0, "user", "Well?"), (2, 3, "assistant", "cut off"), (2, 4, "user", " \n"),
            (3, None, None, "No role."), (3, None, "user", None), (4, 1, "user", ""), (None, 5, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns.repartition(3), ids).collect()}
    assert set(found) == {None, 1, 2, 3, 4, 9}
    counts = lambda k: tuple(found[k][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert counts(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(2) == (2, 1, 1, 1, 1, 11, "KDKD")
    assert counts(3)[:5] == (0, 1, 0, 0, 1)
    assert counts(4) == (0, 1, 0, 0, 0, 4, "D") and found[4].turns == []
    assert counts(9) == (0, 0, 0, 0, 0, 0, "") and found[9].turns == []
    assert [tuple(t) for t in found[2].turns] == [("user", "Well?"), ("assistant", "cut off")]
    assert [t.role for t in found[None].turns] in (["user"], ["user", "assistant"])


def test_edited_turns_follow_the_letters():
    turns = [("tool", "a"), ("user", "b"), ("assistant", "c")]
    assert list(edited(turns, "RIKDI")) == [("user", "a"), ("assistant", ""), ("user", "b"), ("assistant", "")]


def test_no_turns_give_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
