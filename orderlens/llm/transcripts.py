"""Recovers the speakers of raw chat transcripts with a hidden Markov model and renders canonical turns.

Each line of a transcript is in a hidden state: the role that speaks, and whether the line opens its turn.
What is seen of a line are its speaker marker ("User:", "[AI]", "### Question", if any), its length and its
last character. All probabilities are counts over labelled transcripts, and the Viterbi path gives the
likeliest states of all lines together, so turns with unknown or missing markers take their role from the
lines around them. Blank lines say nothing about the speaker and belong to the turn before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import extended, packed, unpacked

_NAME = r"([^\W\d_][\w ]{0,19}?)"
#: A line that is only a short name after # or *.
_HEADING = re.compile(rf"[#*]++ {{0,9}}{_NAME} {{0,9}}[#*]*+:?")
#: A short name at the start of a line, in brackets or before a colon.
_MARKER = re.compile(rf"[\[<(*]++{_NAME}[\])>*]++:?|{_NAME} {{0,9}}:(?=\s|$)")
_NO_MARKER = ""
#: Seen in a line: its marker, the binary length of its rest, and its kind of ending.
_FEATURES = ("marker", "length", "ending")


def _split(line: str) -> tuple[str, str]:
    """The marker of a line, in lower case and empty if there is none, and what follows it."""
    bare = line.strip()
    if found := _HEADING.fullmatch(bare) or _MARKER.match(bare):
        return next(g for g in found.groups() if g).lower(), bare[found.end() :].lstrip()
    return _NO_MARKER, line


def _seen(line: str) -> tuple[str, str, str]:
    marker, rest = _split(line)
    rest = rest.strip()
    return marker, str(len(rest).bit_length()), "?" if rest.endswith("?") else "." if rest.endswith((".", "!")) else "-"


@dataclass
class RoleModel:
    """Log probabilities; states 2 r and 2 r + 1 are the opening and the other lines of role r."""

    roles: Sequence[str]
    first: np.ndarray
    steps: np.ndarray
    seen: dict[str, dict[str, np.ndarray]]
    unseen: dict[str, np.ndarray]

    def path(self, lines: list[str]) -> np.ndarray:
        """The likeliest state of each line. The first line opens a turn, and a turn only goes on in its own role."""
        back = np.zeros((len(lines), len(self.first)), np.int8)
        score = self.first
        for i, line in enumerate(lines):
            if i:
                every = score[:, None] + self.steps
                back[i] = every.argmax(axis=0)
                score = every.max(axis=0)
            for name, value in zip(_FEATURES, _seen(line), strict=True):
                score = score + self.seen[name].get(value, self.unseen[name])
        states = np.zeros(len(lines), np.int64)
        states[-1] = score.argmax()
        for i in range(len(lines) - 1, 0, -1):
            states[i - 1] = back[i, states[i]]
        return states


def fit_roles(labelled: DataFrame, roles: Sequence[str] = ("system", "user", "assistant"), markers: int = 1_000) -> RoleModel:
    """Counts the model's probabilities over ``labelled``: text, and for each of its lines a struct (role, opens).

    labelled: columns ``text`` and ``lines``. Transcripts whose lines don't match their labels, or with another
    role or a null among them, are left out. Only the ``markers`` commonest markers are told apart. Without
    labelled transcripts all states are equally likely.
    """
    place = {role: 2 * i for i, role in enumerate(roles)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int, str], int] = {}
            for text, labels in zip(batch["text"].to_pylist(), batch["lines"].to_pylist(), strict=True):
                lines = (text or "").split("\n")
                if len(lines) != len(labels or []) or any(x is None or x["role"] not in place or x["opens"] is None for x in labels):
                    continue
                before = -1
                for line, label in zip(lines, labels, strict=True):
                    if not line.strip():
                        continue
                    state = place[label["role"]] + (not label["opens"])
                    for key in (("step", before, str(state)), *((name, state, value) for name, value in zip(_FEATURES, _seen(line), strict=True))):
                        found[key] = found.get(key, 0) + 1
                    before = state
            kinds, states, values = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(kinds, pa.string()), pa.array(states, pa.int64()), pa.array(values, pa.string()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "state", "value", "n"])

    counts = labelled.select("text", "lines").mapInArrow(count, "kind string, state long, value string, n long")
    counts = counts.groupBy("kind", "state", "value").agg(F.sum("n").alias("n"))
    common = counts.where("kind = 'marker'").groupBy("value").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "value").limit(markers)
    rows = counts.where("kind <> 'marker'").collect() + counts.where("kind = 'marker'").join(F.broadcast(common), "value").select(*counts.columns).collect()
    n = 2 * len(roles)
    start, steps = np.ones(n), np.ones((n, n))
    seen: dict[str, dict[str, np.ndarray]] = {name: {} for name in _FEATURES}
    for kind, state, value, times in rows:
        if kind == "step":
            (start if state < 0 else steps[state])[int(value)] += times
        else:
            seen[kind].setdefault(value, np.full(n, 0.1))[state] += times
    opening = np.arange(n) % 2 == 0
    start[~opening] = 0
    for i in range(n):
        steps[i, ~opening & (np.arange(n) // 2 != i // 2)] = 0
    unseen = {name: np.full(n, 0.1) for name in _FEATURES}
    # A marker never seen before opens a turn, far more often than not, whoever speaks.
    unseen["marker"] = np.where(opening, 1.0, 0.01)
    # Roles that were never seen to open a turn, or to go on, look like the others there.
    for values in seen.values():
        for kind in (opening, ~opening):
            lines = sum(x[kind].sum() for x in values.values())
            for x in values.values():
                x[kind] += 2 * x[kind].sum() / lines
    hint = {"marker": 0.0, "length": 0.05, "ending": 0.05}  # lengths and endings never rule a state out
    for name, values in seen.items():
        total = sum(values.values()) + unseen[name] if values else np.ones(n)
        even = hint[name] / (len(values) + 1)
        seen[name] = {value: np.log((1 - hint[name]) * x / total + even) for value, x in values.items()}
        unseen[name] = np.log((1 - hint[name]) * unseen[name] / (total if name != "marker" else total.max()) + even)
    with np.errstate(divide="ignore"):  # steps that can't be have the logarithm -inf
        return RoleModel(roles, np.log(start / start.sum()), np.log(steps / steps.sum(axis=1, keepdims=True)), seen, unseen)


def _turns(text: str, model: RoleModel) -> list[tuple[str, str]]:
    lines = text.split("\n")
    states = iter(model.path([line for line in lines if line.strip()]))
    turns: list[tuple[str, list[str]]] = []
    for line in lines:
        if not line.strip():
            if turns:
                turns[-1][1].append(line)
        elif (state := next(states)) % 2 == 0:
            turns.append((model.roles[state // 2], [_split(line)[1]]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(own).strip()) for role, own in turns]


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Adds turns (array of role and text) and chat (the canonical rendering) to each row with a ``text``.

    A turn is rendered as <|role|>, its text and <|end|>, each on lines of their own. Null and blank texts have
    no turns and an empty chat, and blank lines before the first turn are left out. Every row is parsed alone, whole, in memory that grows with its lines only.
    Input columns named like a result are left out.
    """
    kept = packed(transcripts, "turns", "chat")
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [_turns(text, shared.value) if text and text.strip() else [] for text in batch["text"].to_pylist()]
            chats = ["\n".join(f"<|{role}|>\n{text}\n<|end|>" for role, text in own) for own in turns]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            rows = pa.array([[{"role": r, "text": t} for r, t in own] for own in turns], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, rows, pa.array(chats, pa.string())], [*batch.schema.names, "turns", "chat"])

    parsed = kept.mapInArrow(parse, extended(kept.schema, "turns array<struct<role:string,text:string>>, chat string"))
    return parsed.select(*unpacked(transcripts, "turns", "chat"), "turns", "chat")
