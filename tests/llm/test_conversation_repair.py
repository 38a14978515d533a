"""Conversation repair against a search of all edit sequences, on turns made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from comarca.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string, audit string, place int"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        stripped = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("b" if not stripped else "d" if (role, text) in seen else "" if stripped[-1] in ".!?" else "t")
        seen.add((role, text))
    return out


def least_repair(turns):
    """Cheapest edits by trying all of them; the roles so far are checked against the grammar as text."""
    found = faults(turns)
    fits = lambda said: re.fullmatch("(s?(ua)*u?)?", said)

    @lru_cache(None)
    def best(at, said, inserted):
        ways = []
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            ways.append((0, "", ()))
        if at < len(turns):
            _, role, text = turns[at]
            ways.append(add(2, "D", None, best(at + 1, said, 0)))
            if found[at] in ("", "t"):
                cost = 5 * (found[at] == "t")
                for edit, new in (("K", role), ("R", "user"), ("R", "assistant")):
                    if len(new[:1]) and fits(said + new[0]):
                        ways.append(add(cost + (edit == "R"), edit, f"{new}:{text}", best(at + 1, short(said + new[0]), 0)))
        if inserted < 3:
            for new in ("user", "assistant"):
                if fits(said + new[0]):
                    ways.append(add(5, "I", f"{new}:", best(at, short(said + new[0]), inserted + 1)))
        return min(ways) if ways else (10**9, "", ())

    def add(cost, edit, line, rest):
        return cost + rest[0], edit + rest[1], ((line,) if line is not None else ()) + rest[2]

    def short(said):
        return re.sub("(ua)+(?=ua)", "", said)

    cost, audit, lines = best(0, "", 0)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    found = faults(turns)
    known = [t[0] for t in turns if t[0] is not None]
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return gaps, found.count("b"), found.count("d"), found.count("t"), illegal, *least_repair(tuple(turns))


def test_repairs_are_the_cheapest_of_all(spark):
    draw = random.Random(7)
    talks = {
        i: [
            (turn if draw.random() < 0.95 else 50 + turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), draw.choice(["Yes.", "No!", "so", " ", "Why? \n", f"It is {turn}."]))
            for turn in sorted(draw.sample(range(12), draw.randint(1, 7)))
        ]
        for i in range(150)
    }
    talks[None] = [(None, "user", "Hi."), (1, "assistant", "Oh."), (2, "assistant", "Oh.")]
    rows = [(i, *turn, "x", 1) for i, turns in talks.items() for turn in turns]
    table = spark.createDataFrame([*rows, (900, None, None, None, "x", 1)], TURNS)
    talks[900] = []
    got = {row[0]: tuple(row)[1:] for row in conversation_repair.fingerprint(table).collect()}
    want = {i: expected(turns) for i, turns in talks.items()}
    assert got == want
    assert want[900] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    turns = conversation_repair.repair(table).collect()
    for i in (3, None, 900):
        lines = [f"{t.role}:{t.text}" for t in sorted((t for t in turns if t.conv_id == i), key=lambda t: t.position)]
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == want[i][-1]


def test_a_very_long_conversation_and_an_empty_table(spark):
    role, text = "if(id % 2 = 0, 'user', 'assistant') as role", "concat('number ', id, if(id = 77777, '', '.')) as text"
    one = spark.range(100_000).selectExpr("5 as conv_id", "id as turn", role, text)
    row = conversation_repair.diagnose(one).collect()[0]
    assert (row.truncated, row.illegal, row.cost) == (1, 0, 4)
    assert conversation_repair.diagnose(one.limit(0)).count() == conversation_repair.repair(one.limit(0)).count() == 0
