"""Roles of held-out transcripts. The chats are made up for the test."""

from __future__ import annotations

import random
import time
from itertools import product

import numpy as np

from orderlens.llm.transcripts import _FEATURES, _seen, fit_roles, parse_transcripts

LINES = "text string, lines array<struct<role:string,opens:boolean>>"


def chat(draw: random.Random, names: tuple[str, str, str], lost: float = 0.1):
    lines, labels, turns = [], [], []
    for i in range(draw.randint(2, 7)):
        role = "system" if i == 0 and draw.random() < 0.3 else ("assistant" if turns and turns[-1][0] == "user" else "user")
        said = ["word " * draw.randint(2, 6) + "here?"] if role == "user" else ["word " * draw.randint(20, 40) + "so." for _ in range(draw.randint(1, 3))]
        turns.append((role, "\n".join(said)))
        marker = "" if draw.random() < lost else names[["system", "user", "assistant"].index(role)]
        lines += [marker + said[0], *said[1:]]
        labels += [(role, j == 0) for j in range(len(said))]
    return "\n".join(lines), labels, turns


def test_held_out_chats(spark):
    draw = random.Random(2)
    styles = [("System: ", "User: ", "Assistant: "), ("[sys] ", "[human] ", "[ai] ")]
    train = [chat(draw, styles[i % 2])[:2] for i in range(300)] + [(None, None), ("a\nb", [("user", True)]), ("a", [("robot", True)]), ("a", [None])]
    model = fit_roles(spark.createDataFrame(train, LINES))
    new = [chat(draw, styles[i % 2]) for i in range(100)] + [chat(draw, ("Note: ", "Ann: ", "Bob: "), 0) for _ in range(40)]
    rows = parse_transcripts(spark.createDataFrame([(i, t, 1) for i, (t, _, _) in enumerate(new)], "id long, text string, chat int"), model).collect()
    right = [[tuple(t) for t in r.turns] == new[r.id][2] for r in sorted(rows, key=lambda r: r.id)]
    assert sum(right[:100]) >= 90 and sum(right[100:]) >= 32
    first = rows[0]
    assert first.chat.startswith(f"<|{first.turns[0].role}|>\n{first.turns[0].text}\n<|end|>")


def test_odd_texts(spark):
    model = fit_roles(spark.createDataFrame([], LINES))
    docs = spark.createDataFrame([(None, None), (1, ""), (1, " \n "), (2, "\n" * 20_000 + "x"), (2, "Bob: hi")], "id long, text string")
    rows = parse_transcripts(docs, model).collect()
    assert sorted(len(r.turns) > 0 for r in rows) == [False, False, False, True, True]
    assert parse_transcripts(docs.limit(0), model).count() == 0


def test_blank_lines_and_long_blanks(spark):
    draw = random.Random(5)
    model = fit_roles(spark.createDataFrame([chat(draw, ("System: ", "User: ", "Assistant: "), 0)[:2] for _ in range(300)], LINES))
    texts = ["\n\n \nUser: Hi.\nAssistant: Yes.", "User: Hi.\n\n\nAssistant: Yes.\n", f"#a{' ' * 100_000}x\nUser: Hi.", f"{'*' * 100_000}a\nUser: Hi.", "\n" * 100_000 + "User: Hi."]
    start = time.time()
    rows = parse_transcripts(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), model).orderBy("id").collect()
    assert time.time() - start < 20
    assert [tuple(t) for t in rows[0].turns] == [tuple(t) for t in rows[1].turns] == [("user", "Hi."), ("assistant", "Yes.")]
    assert all(tuple(r.turns[-1]) == ("user", "Hi.") for r in rows[2:])


def test_path_is_the_likeliest_of_all(spark):
    draw = random.Random(9)
    model = fit_roles(spark.createDataFrame([chat(draw, ("System: ", "User: ", "Assistant: "), 0.3)[:2] for _ in range(40)], LINES))
    lines = ["User: how?", "", "so.", "word word word.", "Bob: what?", "Assistant: yes."]

    def score(path, text):
        total = model.first[path[0]] + sum(model.steps[a, b] for a, b in zip(path, path[1:]))
        return total + sum(model.seen[name].get(value, model.unseen[name])[s] for s, line in zip(path, text) for name, value in zip(_FEATURES, _seen(line)))

    for _ in range(15):
        text = [draw.choice(lines) for _ in range(draw.randint(1, 4))]
        best = max(score(path, text) for path in product(range(6), repeat=len(text)))
        assert np.isclose(score(model.path(text), text), best)
