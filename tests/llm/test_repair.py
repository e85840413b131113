"""Repairs against a search of all edits, with conversations cut into small blocks."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from cairn.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, block string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """The least (cost, letters) over all edits, found from the end; ``turns`` are (initial, fault)."""
    memo = {}

    def best(i, last, inserted=0):
        if (i, last, inserted) in memo:
            return memo[i, last, inserted]
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            cost, letters = best(i, NEXT[last], inserted + 1)
            options.append((cost + 5, "I" + letters))
        if i < len(turns):
            initial, fault = turns[i]
            moves = [("D", 2, last)]
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                moves.append(("R", 1 + late, NEXT[last]))
                if initial == NEXT[last] or (initial == "s" and not last):
                    moves.append(("K", late, initial))
            for letter, price, after in moves:
                cost, letters = best(i + 1, after)
                options.append((cost + price, letter + letters))
        memo[i, last, inserted] = min(options, default=(10**9, ""))
        return memo[i, last, inserted]

    return best(0, "")


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *(" " if c is None else c for c in r[1:])))
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    seen, turns = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit = cheapest(turns)
    left, last, at = [], "", iter(rows)
    for letter in audit:
        _, role, text = next(at) if letter != "I" else (None, None, "")
        if letter != "D":
            last = role[:1] if letter == "K" else NEXT[last]
            left.append((role if letter == "K" else {"u": "user", "a": "assistant"}[last]) + ":" + text)
    assert re.fullmatch("(s?(ua)+)?", "".join(x[:1] for x in left))
    numbers = {t for t, _, _ in rows if t is not None}
    faults = [f for _, f in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(turns)), cost, audit,
        hashlib.sha256("\n".join(left).encode()).hexdigest(),
    )


@pytest.mark.parametrize("size", [3, 1024])
def test_equals_a_search_of_all_edits(spark, monkeypatch, size):
    monkeypatch.setattr(repair, "BLOCK", size)
    rng = np.random.default_rng(8)
    # Made-up turns, many of them broken.
    texts = ["Yes.", "No!", "and then", "", " \n", None, "Really?", "é…", "Fine. \t"]
    roles = ["user", "assistant", "system", "tool", None, "user", "assistant", ""]
    talks = {
        c: [(None if rng.random() < 0.05 else int(rng.integers(0, 30)), roles[rng.integers(len(roles))],
             texts[rng.integers(len(texts))] and f"{c % 7} {i} " * int(rng.random() < 0.7) + texts[rng.integers(len(texts) - 4)] if rng.random() < 0.9 else None)
            for i in range(int(rng.integers(1, 25)))]
        for c in range(60)
    }
    talks[100] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(50)]
    talks[101] = [(i, "user", "The same.") for i in range(20)]
    talks[102] = [(i, "assistant", f"{i} " + "long " * 20_000 + ".") for i in range(3)]
    rows = spark.createDataFrame([(c, *turn, "x") for c, turns in talks.items() for turn in turns], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in repair.summary(repair.repair(rows)).collect()}
    assert got == {c: expected(turns) for c, turns in talks.items()}


def test_an_empty_table_has_no_repairs(spark):
    assert repair.summary(repair.repair(spark.createDataFrame([], SCHEMA))).count() == 0
