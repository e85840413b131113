"""Plain-text transcripts to chat turns: a hidden Markov model finds who speaks on each line."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import bounded_sample

MARKER = re.compile(r"""^\s*[\[(<*#>|-]{0,4}\s*([^\W\d_][\w ]{0,23}?)\s*[\])>*|]{0,4}\s*[:>\]]\s?[*]{0,2}""")
TURNS = "array<struct<role: string, text: string>>"


def marker_of(line: str) -> str:
    """The speaker marker that a line seems to start with, in small letters; empty if none."""
    found = MARKER.match(line)
    return found[1].lower() if found else ""


def features(lines: list[str]) -> list[tuple[str, str]]:
    """Each line's marker and shape: its length class, whether it asks, and whether a blank line precedes it."""
    out, blank = [], True
    for line in lines:
        text = line.strip()
        shape = f"{min(4, len(text) // 60)}{'?' if text.endswith('?') else '.'}{'b' if blank else '-'}"
        out.append((marker_of(line), shape if text else "empty"))
        blank = not text
    return out


class Model(NamedTuple):
    """Log-probabilities of a model whose states are a role that begins its turn or goes on with it."""

    roles: list[str]
    start: np.ndarray
    move: np.ndarray
    markers: dict[str, np.ndarray]
    no_marker: np.ndarray
    shapes: dict[str, np.ndarray]

    def emit(self, marker: str, shape: str) -> np.ndarray:
        """How well each state explains a line. A marker that was never seen tells nothing about the role."""
        return self.markers.get(marker, self.no_marker) + self.shapes.get(shape, 0.0)


def _log_shares(counts: np.ndarray, smooth: float, axis: int | None = None) -> np.ndarray:
    counts = counts + smooth
    return np.log(counts / counts.sum(axis=axis, keepdims=axis is not None))


def fit(labelled: DataFrame, most: int = 5000, smooth: float = 0.1) -> Model:
    """Count the model from transcripts whose lines' speakers are known.

    ``labelled`` has ``text``, ``roles`` (one per line) and ``begins`` (whether the
    line begins a turn). ``most`` bounds the transcripts, which are chosen by digest; equal ones count once.
    """
    sample = bounded_sample(labelled.select("text", "roles", "begins"), most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for rows in batches:
            for row in rows.to_pylist():
                states = [f"{r}\t{int(b)}" for r, b in zip(row["roles"], row["begins"], strict=True)]
                for state, before in zip(states, ["", *states], strict=False):
                    total["move", before, state] += 1
                for state, (marker, shape) in zip(states, features(row["text"].split("\n")), strict=True):
                    total["marker", state, marker] += 1
                    total["shape", state, shape] += 1
        names = ["what", "one", "other"]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([k[i] for k in total], pa.string()) for i in range(3)), pa.array(list(total.values()), pa.int64())],
            [*names, "n"],
        )

    counted = sample.mapInArrow(count, "what string, one string, other string, n long")
    rows = counted.groupBy("what", "one", "other").agg(F.sum("n").alias("n")).collect()
    roles = sorted({r.other.partition("\t")[0] for r in rows if r.what == "move"}) or ["user"]
    place = {f"{role}\t{int(begins)}": 2 * i + begins for i, role in enumerate(roles) for begins in (False, True)}
    states = len(place)
    start, move = np.zeros(states), np.zeros((states, states))
    tables: dict[str, dict[str, np.ndarray]] = {"marker": {}, "shape": {}}
    for r in rows:
        if r.what != "move":
            tables[r.what].setdefault(r.other, np.zeros(states))[place[r.one]] += r.n
        elif r.one:
            move[place[r.one], place[r.other]] += r.n
        else:
            start[place[r.other]] += r.n
    for i in range(0, states, 2):  # a turn goes on only after a line of the same role
        move[[s for s in range(states) if s // 2 != i // 2], i] = -smooth * 0.999
        start[i] = -smooth * 0.999
    logs = {}
    for what, table in tables.items():
        stacked = _log_shares(np.stack(list(table.values()) or [np.zeros(states)]), smooth, axis=0)
        logs[what] = dict(zip(table, stacked, strict=False))
    none = logs["marker"].get("", np.zeros(states))
    unseen = np.where(np.arange(states) % 2, math.log(smooth), none)
    return Model(roles, _log_shares(start, smooth), _log_shares(move, smooth, axis=1), logs["marker"], unseen, logs["shape"])


def decode(model: Model, lines: list[str]) -> list[tuple[str, bool]]:
    """The likeliest role of each line, and whether it begins a turn (Viterbi's algorithm)."""
    seen = features(lines)
    best, back = model.start + model.emit(*seen[0]), []
    for marker, shape in seen[1:]:
        reach = best[:, None] + model.move
        back.append(reach.argmax(axis=0))
        best = reach.max(axis=0) + model.emit(marker, shape)
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return [(model.roles[state // 2], bool(state % 2)) for state in reversed(path)]


def turns_of(model: Model, text: str | None) -> list[dict[str, str]]:
    """A transcript's turns, without the speaker markers; none for a transcript without text."""
    if not (text or "").strip():
        return []
    lines, turns = text.split("\n"), []
    for line, (role, begins) in zip(lines, decode(model, lines), strict=True):
        if begins or not turns:
            known = marker_of(line) in model.markers and marker_of(line)
            turns.append((role, [MARKER.sub("", line, count=1) if known else line]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(part).strip()} for role, part in turns]


def render(turns: list[dict[str, str]]) -> str:
    """Turns in canonical form, each between a role tag and an end tag.

    Within a text, ``<|`` gets a backslash between its signs (and one more if it has any), so that no text can pass for a tag.
    """
    plain = lambda text: re.sub(r"<(\\*)\|", r"<\1\\|", text)
    return "".join(f"<|{t['role']}|>\n{plain(t['text'])}\n<|end|>\n" for t in turns)


def parse_transcripts(transcripts: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``transcripts`` with ``turns`` (roles and texts) and ``chat`` (their canonical form) in place of ``text_col``.

    A transcript is read whole, line by line. Null and empty transcripts have no
    turns. Repeated rows are treated alike; other columns stay, unless they have
    one of the new names.
    """
    kept = [c for c in transcripts.columns if c not in (text_col, "turns", "chat")]
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            turns = [turns_of(model, text.as_py()) for text in rows.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(turns, kind), pa.array([render(t) for t in turns], pa.string())],
                [*kept, "turns", "chat"],
            )

    rows = transcripts.select(*[F.col(f"`{c}`") for c in kept], text_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop(text_col).schema)
    return rows.mapInArrow(run, f"{fields}{', ' if fields else ''}turns {TURNS}, chat string")
