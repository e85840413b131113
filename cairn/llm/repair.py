"""Mending damaged conversations by their cheapest edits.

A sound conversation is empty, or alternates between user and assistant, begins
with the user, perhaps after one system message, and ends with the assistant.
Turns are kept, given another role, deleted or inserted, at the lowest total cost.

The cost of the rest of a conversation depends only on what came before it: nothing,
a system message, a user's or an assistant's turn. So a vector of four costs is
carried backwards over the turns. All conversations lie in one sorted row of turns,
cut into blocks of equal length wherever a cut falls. Blocks whose last conversation
goes on start from a guessed vector, all at once. A block is run again if its guess
turns out wrong, up to the turn at which both vectors differ by a constant: from
there on, the same edits are cheapest. The edits are then read off forwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from cairn.llm.tables import settle
from cairn.operators.ranking import row_numbers

#: What came before: nothing, a system message, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = ("su", "ua", "au")
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Who may speak next, where that is not a choice between a system message and the user.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
NEVER = 1 << 30
#: The costs after the last turn: a conversation may end when it is empty or the assistant had the last word.
END = (0, NEVER, NEVER, 0)
GUESS = (0, 0, 0, 0)
SPACE = " \t\n\x0b\x0c\r"
#: Turns of one block.
BLOCK = 1024


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """``costs`` above their lowest; vectors that differ by a constant become equal."""
    low = min(costs)
    return tuple(min(c - low, NEVER) for c in costs)


def _insertions(costs: list[int]) -> tuple[int, ...]:
    """The costs if turns may be inserted first. Two in a row lead to any state that one can't reach."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn, in the alphabet's order: letter, cost and the state after it.

    A turn is its role's initial in lower case, or ``x`` if it must be deleted; a
    capital initial marks a text that was cut short.
    """
    found = [("D", DELETE, state)]
    if turn == "x":
        return found
    late = CUT_SHORT if turn.isupper() else 0
    after = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
    if after == NEXT[state] or (after == SYSTEM and state == START):
        found.append(("K", late, after))
    return [*found, ("R", REROLE + late, NEXT[state])]


@lru_cache(maxsize=1 << 16)
def before(turn: str, rest: tuple[int, ...]) -> tuple[int, ...]:
    """The relative costs before ``turn``, given those after it."""
    return _relative(_insertions([min(cost + rest[to] for _, cost, to in edits(turn, state)) for state in range(4)]))


#: The costs behind a conversation's last turn, where turns may still be inserted.
CLOSED = _relative(_insertions(list(END)))


def sweep(turns: str, rest: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The relative costs at each of a conversation's turns and behind the last, where they are ``rest``."""
    costs = [rest]
    for turn in reversed(turns):
        costs.append(before(turn, costs[-1]))
    return costs[::-1]


def resweep(turns: str, old: tuple[int, ...], first: tuple[int, ...], new: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before ``turns`` now that they are ``new`` behind them, where ``old`` ones led to ``first``."""
    for turn in reversed(turns):
        if old == new:
            return first
        old, new = before(turn, old), before(turn, new)
    return new


def trace(turns: str, rest: tuple[int, ...], state: int, closes: bool) -> tuple[str, int]:
    """The cheapest edits of a run of turns, least in the alphabet's order, and the state after them."""
    audit = []
    for turn, after in zip(turns, sweep(turns, rest)[1:], strict=True):
        while True:
            best, letter, to = min((cost + after[t], name, t) for name, cost, t in edits(turn, state))
            direct = [min(cost + after[t] for _, cost, t in edits(turn, s)) for s in range(4)]
            inserted = INSERT + _insertions(direct)[NEXT[state]]
            if (inserted, "I") >= (best, letter):
                break
            audit.append("I")
            state = NEXT[state]
        audit.append(letter)
        state = to
    while closes and END[state]:
        audit.append("I")
        state = NEXT[state]
    return "".join(audit), state


def mend(audit: str, turns: str, rows: list[tuple[str, str]], state: int) -> tuple[int, list[str]]:
    """The cost of the edits, and the turns that they leave as ``role:text``."""
    cost, left, at = 0, [], 0
    for letter in audit:
        if letter == "I":
            cost, state = cost + INSERT, NEXT[state]
            left.append(f"{ROLES[state]}:")
            continue
        (role, text), turn = rows[at], turns[at]
        at += 1
        _, price, state = next(e for e in edits(turn, state) if e[0] == letter)
        cost += price
        if letter != "D":
            left.append(f"{ROLES[state] if letter == 'R' else role}:{text}")
    return cost, left


def _coded(conversations: DataFrame) -> DataFrame:
    """The turns in one sorted row, with their faults and their letters."""
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
        F.monotonically_increasing_id().alias("_row"),
    )
    placed = row_numbers(rows, ["conv_id", "turn", "role", "text", "_row"], out="place").drop("_row")
    same = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    last = placed.groupBy("conv_id").agg(F.max("place").alias("place"))
    marks = same.select("place", F.lit(1).alias("new"), F.lit(0).alias("last")).union(last.select("place", F.lit(0), F.lit(1)))
    marks = marks.groupBy("place").agg(F.max("new").alias("new"), F.max("last").alias("last"))
    words = F.rtrim("text", F.lit(SPACE))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    turns = placed.select(
        "place", (words == "").alias("blank"), (~F.right(words, F.lit(1)).isin(".", "!", "?")).alias("short"), known.alias("known")
    ).join(marks, "place", "left")
    fault = F.when(F.col("blank"), "blank").when(F.coalesce("new", F.lit(0)) == 0, "duplicate").when(F.col("short"), "truncated")
    turns = turns.withColumn("fault", fault).select(
        F.floor(F.col("place") / BLOCK).alias("block"), "place", "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("known"))
        .otherwise(F.col("known")).alias("letter"),
        (F.coalesce("last", F.lit(0)) == 1).alias("last"),
    )
    return placed.withColumn("block", F.floor(F.col("place") / BLOCK)), turns


def _agree(blocks: DataFrame, neighbour: int, stale: Column, change: Callable[[dict], dict]) -> DataFrame:
    """Run blocks again until none rests on a wrong guess of what its ``neighbour`` (1: the next, -1: the last) ``offers``."""
    while True:
        theirs = blocks.select((F.col("block") - neighbour).alias("block"), F.col("offers").alias("theirs"))
        joined = blocks.join(theirs, "block", "left").withColumn("stale", F.coalesce(stale, F.lit(False)))
        if joined.where("stale").isEmpty():
            return blocks
        blocks = settle(joined.mapInArrow(_by_row(change, blocks.columns), blocks.schema), "blocks")


def _by_row(change: Callable[[dict], dict], columns: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [change(row) for row in batch.to_pylist()]
            schema = pa.schema([batch.schema.field(c) for c in columns])
            yield pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in rows], schema=schema)

    return run


def _tail(block: dict) -> tuple[str, bool]:
    """The turns of the block's last conversation, and whether it began within the block."""
    start = block["ends"][-1] if block["ends"] else 0
    return block["turns"][start:], bool(block["ends"])


def _guess_costs(block: dict) -> dict:
    """Costs of a block, with a guess of what follows if its last conversation goes on."""
    rest = GUESS if block["goes_on"] else CLOSED
    first = block["turns"][: block["ends"][0]] if block["ends"] else block["turns"]
    offers = sweep(first, CLOSED if block["ends"] else rest)[0]
    return block | {"rest": list(rest), "offers": list(offers)}


def _mend_costs(block: dict) -> dict:
    if not block["stale"]:
        return block
    offers = block["offers"]
    if not block["ends"]:
        # Otherwise the first conversation ends within the block, and its costs were right.
        offers = list(resweep(block["turns"], tuple(block["rest"]), tuple(offers), tuple(block["theirs"])))
    return block | {"rest": block["theirs"], "offers": offers}


def _exits(block: dict) -> dict:
    """For each state in which the block may be entered, that in which its last conversation leaves it."""
    turns, begins = _tail(block)
    if not block["goes_on"]:
        return block | {"exits": [START] * 4, "entry": START, "offers": [START]}
    states = [START] if begins else range(4)
    exits = [trace(turns, tuple(block["rest"]), state, False)[1] for state in states]
    exits = exits * 4 if begins else exits
    return block | {"exits": exits, "entry": START, "offers": [exits[START]]}


def _mend_entry(block: dict) -> dict:
    if not block["stale"]:
        return block
    entry = block["theirs"][0]
    return block | {"entry": entry, "offers": [block["exits"][entry]]}


def _parts(rows: pa.Table, blocks: pa.Table, schema: pa.Schema) -> pa.Table:
    """Each conversation's part in a block: its counts, edits and remaining turns."""
    (block,), rows = blocks.to_pylist(), sorted(rows.to_pylist(), key=lambda r: r["place"])
    out, start, state = [], 0, block["entry"]
    for stop in [*block["ends"], *[len(rows)] * block["goes_on"]]:
        part, turns, faults = rows[start:stop], block["turns"][start:stop], block["faults"][start:stop]
        closes = stop in block["ends"]
        audit, _ = trace(turns, CLOSED if closes else tuple(block["rest"]), state, closes)
        cost, left = mend(audit, turns, [(r["role"], r["text"]) for r in part], state)
        initials = [r["role"][:1] for r in part]
        known = [r["turn"] for r in part if r["turn"] is not None]
        out.append({
            "conv_id": part[0]["conv_id"], "block": block["block"], "low": min(known, default=None),
            "high": max(known, default=None), "numbers": len(set(known)), "blank": faults.count("b"),
            "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
            "first": initials[0], "last": initials[-1], "cost": cost, "audit": audit, "remaining": left,
        })
        start, state = stop, START
    return pa.Table.from_pylist(out, schema=schema)


def repair(conversations: DataFrame) -> DataFrame:
    """Mend ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) by their cheapest edits.

    Turns are taken by ``turn``, nulls first, and equal ones by role and text. A null
    role or text counts as one space. Turns without words and turns seen earlier in the
    conversation must be deleted. Deleting costs 2, another role 1, inserting an empty
    turn 5, and keeping a text without an end mark 5. Of equally cheap edits, those
    whose letters (D, I, K for keep, R for role) come first in the alphabet are taken.
    Repeated rows are duplicates; further columns are ignored.

    Returns the conversations in parts of at most ``BLOCK`` turns, ordered by ``block``,
    each with its counts of faults, ``cost``, letters (``audit``) and ``remaining``
    turns as ``role:text``. :func:`summary` joins them to one row per conversation.
    """
    placed, turns = _coded(conversations)
    row = F.array_sort(F.collect_list(F.struct("place", "letter", F.coalesce(F.left("fault", F.lit(1)), F.lit(".")).alias("fault"), "last")))
    ends = F.filter(F.transform("row", lambda t, i: F.when(t["last"], i + 1)), lambda i: i.isNotNull())
    blocks = turns.groupBy("block").agg(row.alias("row")).select(
        "block", F.array_join(F.transform("row", lambda t: t["letter"]), "").alias("turns"),
        F.array_join(F.transform("row", lambda t: t["fault"]), "").alias("faults"), ends.alias("ends"),
    ).withColumn("goes_on", F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1), F.lit(0)) < F.length("turns"))
    none = F.array().cast("array<int>")
    blocks = blocks.select("*", none.alias("rest"), none.alias("offers"), none.alias("exits"), F.lit(START).alias("entry"))
    run = lambda change: settle(blocks.mapInArrow(_by_row(change, blocks.columns), blocks.schema), "blocks")
    blocks = run(_guess_costs)
    blocks = _agree(blocks, 1, F.col("goes_on") & (F.col("rest") != F.col("theirs")), _mend_costs)
    blocks = run(_exits)
    blocks = _agree(blocks, -1, F.col("entry") != F.col("theirs")[0], _mend_entry)
    name = conversations.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {name}, block long, low long, high long, numbers long, blank long, duplicate long, truncated long, "
        "illegal long, first string, last string, cost long, audit string, remaining array<string>"
    )
    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return placed.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(lambda a, b: _parts(a, b, arrow), schema)


def summary(parts: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`'s ``parts``.

    ``gaps`` counts the numbers missing between the lowest and the highest turn,
    ``illegal`` the neighbours whose roles may not follow each other, and
    ``repaired_sha256`` is the digest of the remaining turns, joined by line breaks.
    """
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    kind = parts.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict | None = None

        def close() -> dict:
            numbers = held["numbers"] and held["high"] - held["low"] + 1 - held["numbers"]
            return held | {"gaps": numbers, "audit": "".join(held["audit"]), "repaired_sha256": held["digest"].hexdigest()}

        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if held is None or held["conv_id"] != part["conv_id"]:
                    if held is not None:
                        done.append(close())
                    held = part | {"audit": [part["audit"]], "digest": hashlib.sha256(), "any": False}
                else:
                    # A turn number may stand on both sides of the cut.
                    numbers = part["numbers"] - (part["numbers"] > 0 and part["low"] == held["high"])
                    held["illegal"] += held["last"] + part["first"] not in LEGAL
                    for c in counts:
                        held[c] += part[c]
                    held["audit"].append(part["audit"])
                    held["low"] = part["low"] if held["low"] is None else held["low"]
                    held |= {"numbers": held["numbers"] + numbers, "last": part["last"]}
                    held["high"] = held["high"] if part["high"] is None else part["high"]
                for turn in part["remaining"]:
                    held["digest"].update(("\n" * held["any"] + turn).encode())
                    held["any"] = True
            yield pa.RecordBatch.from_pylist([{n: d[n] for n in arrow.names} for d in done], schema=arrow)
        if held is not None:
            yield pa.RecordBatch.from_pylist([{n: v for n, v in close().items() if n in arrow.names}], schema=arrow)

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(join, schema)
