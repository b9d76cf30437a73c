"""Severity grades on held-out texts. The abusive words are made up for the test."""

from __future__ import annotations

import random

from orderlens.llm.toxicity import fit_severity, grade_severity

ABUSE = {"blorg": 1, "snarfel": 1, "krutzig": 3}


def graded_texts(draw: random.Random, n: int) -> list[tuple[str, int]]:
    out = []
    for i in range(n):
        words = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 7))) for _ in range(draw.randint(3, 120))]
        grade = i % 4 if i % 4 < 3 else 0
        if grade:
            strong = [w for w, g in ABUSE.items() if (g > 1) == (grade > 1)]
            words[draw.randrange(len(words))] = draw.choice(strong).title() + draw.choice(["", "s", "ung", "%%%"])
        out.append((" ".join(words), grade))
    return out


def test_held_out_texts(spark):
    draw = random.Random(8)
    model = fit_severity(spark.createDataFrame([*graded_texts(draw, 800), (None, 0), ("x", None)], "text string, grade int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    new = [(i, t, g, "a") for i, (t, g) in enumerate(graded_texts(draw, 200))]
    rows = grade_severity(spark.createDataFrame(new, "doc_id long, text string, true int, severity string"), model).collect()
    assert len(rows) == 200
    assert sum((r.toxic_probability > 0.5) == (r.true > 0) for r in rows) >= 195
    assert sum(r.grade == r.true for r in rows) >= 185
    mean = [sum(r.severity for r in rows if r.true == g) / sum(r.true == g for r in rows) for g in range(3)]
    assert mean[0] < 0.3 < mean[1] < mean[2]


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "blorg " * 30_000), (1, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([(t, g) for t, g in graded_texts(random.Random(1), 100)], "text string, grade int")
    grades = sorted(r.grade for r in grade_severity(docs, fit_severity(labelled)).collect())
    assert grades[:3] == [0, 0, 0] and grades[3] > 0
    for some in (labelled.limit(0), labelled.where("grade = 0"), labelled.where("grade = 1")):
        assert {r.grade for r in grade_severity(docs, fit_severity(some)).collect()} == {0}
    assert grade_severity(docs.limit(0), fit_severity(labelled)).count() == 0


def test_word_within_a_text_without_spaces(spark):
    """The abusive word 罵鬼 is made up and never stands at the start."""
    draw = random.Random(4)
    prose = lambda: "".join(chr(draw.randint(0x4E00, 0x4EFF)) for _ in range(draw.randint(5, 60)))
    texts = [(f"{prose()}{'罵鬼' if i % 3 == 0 else ''}{prose()}", int(i % 3 == 0)) for i in range(400)]
    model = fit_severity(spark.createDataFrame(texts[:300], "text string, grade int"))
    rows = grade_severity(spark.createDataFrame(texts[300:], "text string, true int"), model).collect()
    assert sum((r.toxic_probability > 0.5) == (r.true > 0) for r in rows) >= 97
