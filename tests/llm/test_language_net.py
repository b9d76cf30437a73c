"""The byte network on made-up languages: held-out accuracy, whole texts and odd rows."""

from __future__ import annotations

import random

import numpy as np

from orderlens.llm.language_net import WINDOW_BYTES, fit_languages, predict_languages, train

LETTERS = {"aa": "aeiourstn", "bb": "aeioukmpßü", "cc": "абвгдежзи"}


def prose(draw, lang, words):
    """Words of a made-up language: its letters in a fixed order of preference, with its own endings."""
    stems = ("".join(draw.choice(LETTERS[lang]) for _ in range(draw.randint(1, 5))) for _ in range(words))
    return " ".join(stem + draw.choice(LETTERS[lang][-2:]) * 2 for stem in stems)


def test_predicts_held_out_texts(spark):
    draw = random.Random(6)
    docs = [(i, prose(draw, lang := draw.choice(list(LETTERS)), draw.choice([4, 30, 300])), lang) for i in range(600)]
    frame = spark.createDataFrame([*docs[:400], (900, None, "aa"), (901, "123 !", "dd"), (902, "abc", None)], "id long, text string, lang string")
    net = fit_languages(frame)
    assert net.languages == sorted(LETTERS)
    mixed = f"{prose(draw, 'aa', 50)} {prose(draw, 'cc', 3_000)}"
    odd = [(1000, None), (1001, ""), (1002, "12 -- \n"), (1003, mixed), (None, docs[0][1].upper()), (5, docs[5][1]), (5, docs[5][1])]
    asked = spark.createDataFrame([*((i, t, "zz") for i, t, _ in docs[400:]), *((*row, "zz") for row in odd)], "id long, text string, lang_pred string")
    got = predict_languages(asked, net, key="id").collect()
    found = {r.id: (r.lang_pred, r.score) for r in got}
    assert len(got) == 200 + len(odd) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([found[i][0] == lang for i, _, lang in docs[400:]]) > 0.97
    assert found[1000] == found[1001] == found[1002] == ("und", 0)
    assert found[1003][0] == "cc" and found[None][0] == docs[0][2]


def test_slopes_match_small_steps():
    draw = np.random.default_rng(2)
    windows, language, share = draw.integers(90, 100, (30, WINDOW_BYTES)), draw.integers(0, 3, 30), draw.random(30)
    net = train(windows, language, ["x", "y", "z"], epochs=2)
    for name, value in vars(net).items():
        if name != "languages":
            setattr(net, name, value.astype(float))

    def loss():
        found = net._softmax(net._pooled(net._seen(windows).max(axis=1)))
        return -(share * np.log(found[np.arange(30), language])).sum()

    for value, slope in zip(net.values(), net.slopes(windows, language, share), strict=True):
        for at in draw.choice(np.flatnonzero(slope), min(10, np.count_nonzero(slope)), replace=False):
            before, changed = value.flat[at], []
            for step in (1e-6, -1e-6):
                value.flat[at] = before + step
                changed.append(loss())
            value.flat[at] = before
            assert abs((changed[0] - changed[1]) / 2e-6 - slope.flat[at]) < 1e-4


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fit_languages(empty) is None
    asked = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r) for r in predict_languages(asked, None).collect()] == [(1, "und", 0.0)]
