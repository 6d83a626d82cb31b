"""Repaired conversations against a search through all edits, on made-up turns."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from tallyframe.llm.conversations import SYMBOLS, cheapest_edits, conversation_reports, paired, repair_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, place string, later boolean"


def repairs(string, most, roles="", cost=0, audit=""):
    """``cost, audit, roles`` of every way to repair a string of symbols for ``most`` at most."""
    if cost > most or not re.fullmatch("s?(ua)*u?", roles):
        return
    if not string and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit, roles
    for role in "ua":
        yield from repairs(string, most, roles + role, cost + 2, audit + "I")
    if string:
        symbol, rest = string[0], string[1:]
        yield from repairs(rest, most, roles, cost + 3, audit + "D")
        if symbol != "-":
            cost += symbol.isupper()
            yield from repairs(rest, most, roles + symbol.lower(), cost, audit + "K")
            for role in "ua":
                yield from repairs(rest, most, roles + role, cost + 2, audit + "R")


def best_repair(string):
    return min(repairs(string, 3 * len(string)))


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    strings = ["".join(rng.choices(SYMBOLS, k=rng.randrange(6))) for _ in range(250)] + ["", "ua", "sua", "au", "uu", "aaa", "SS", "---"]
    assert cheapest_edits(strings) == [best_repair(s)[:2] for s in strings]


def test_rules_change_nothing():
    rng = random.Random(4)
    strings = ["ua" * rng.randrange(300) + "".join(rng.choices("uaA-", k=rng.randrange(50))) + "u" * rng.randrange(40) for _ in range(60)]
    shortened, rules = paired(strings)
    assert len(rules) > 5 and sum(map(len, shortened)) < sum(map(len, strings)) / 4

    def spelled(symbol):
        return SYMBOLS[symbol] if symbol < len(SYMBOLS) else "".join(map(spelled, rules[symbol - len(SYMBOLS)]))

    assert ["".join(spelled(s) for s in row if s >= 0) for row in shortened] == strings
    assert cheapest_edits(strings) == [cheapest_edits([s])[0] for s in strings]


def plain_report(turns):
    """The report of one conversation's (turn, role, text) rows."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    string, seen, counts = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        words = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        symbol = role[:1] if role[:1] and role[:1] in "sua" else "o"
        string += "-" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
        if fault:
            counts[fault] += 1
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, roles = best_repair(string)
    lines, left, roles = [], iter(turns), iter(roles)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            new = {"u": "user", "a": "assistant", "s": None}[next(roles)]
            lines.append((edit, role if edit == "K" else new, text))
    digest = sha256("\n".join(f"{r}:{t}" for _, r, t in lines).encode()).hexdigest()
    return (gaps, *counts.values(), illegal, cost, audit, digest), lines


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", "", None, "User"], ["Yes.", "No!", "Well", " \n", "", None, "Is it so? ", "é漢.", "And"]
    return {c: [(rng.choice([None, 0, 1, 2, 3, 7, t]), rng.choices(roles, [9, 9, 2, 1, 1, 1, 1])[0], rng.choice(texts)) for t in range(rng.randrange(1, 7))] for c in range(150)}


def test_reports_and_repairs_equal_the_search(spark, conversations):
    rows = [(c, *turn, "x", None) for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, -1]], "conv_id bigint")
    want = {c: plain_report(t) for c, t in conversations.items()}
    got = {r.conv_id: tuple(r)[1:] for r in conversation_reports(turns, ids).collect()}
    assert got == {c: w[0] for c, w in want.items()} | {-1: (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())}
    repaired = {}
    for r in repair_conversations(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
        assert r.place == len(repaired[r.conv_id]) - 1
    assert repaired == {c: w[1] for c, w in want.items() if w[1]}


def test_long_conversation_and_no_turns(spark):
    turns = spark.range(30_000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    report = conversation_reports(turns.where("turn != 5"), turns.select("conv_id").distinct()).first()
    assert (report.gaps, report.illegal, report.cost, report.audit) == (1, 1, 2, "K" * 5 + "I" + "K" * 29_994)
    none = turns.limit(0)
    assert conversation_reports(none, none.select("conv_id")).count() == repair_conversations(none).count() == 0
