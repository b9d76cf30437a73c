"""Budgets against a plain recursive sharing, and the documents that they buy."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from orderlens.llm import mixing
from orderlens.llm.mixing import mix_sources

LEVELS = ("domain", "lang", "source")


def plain_budgets(leaves: dict, weights: dict, given: float, depth: int = 0) -> dict:
    """Shares a budget among subtrees; the full ones take their capacity and the rest share again."""
    if depth == len(LEVELS):
        return {next(iter(leaves)): given}
    children = defaultdict(dict)
    for path, capacity in leaves.items():
        children[path[depth]][path] = capacity
    weight = {c: weights.get(LEVELS[depth], {}).get(c, 1.0) for c in children}
    share, open_ = {}, set(children)
    while open_:
        level = max(0.0, given - sum(share.values())) / sum(weight[c] for c in open_)
        full = {c for c in open_ if sum(children[c].values()) <= weight[c] * level}
        share |= {c: sum(children[c].values()) for c in full} or {c: weight[c] * level for c in open_}
        open_ = open_ - full if full else set()
    return {k: v for c in children for k, v in plain_budgets(children[c], weights, share[c], depth + 1).items()}


@pytest.mark.parametrize("total", [None, 900.0, 1e9])
def test_budgets_are_met(spark, monkeypatch, total):
    monkeypatch.setattr(mixing, "_RANGE_DOCS", 7)
    draw = random.Random(9)
    docs = []
    for i in range(400):
        domain = draw.choice(["web", "web", "web", "books"])
        docs.append((i, "w " * draw.randint(0, 9), domain, draw.choice(["en", "en", "fr", None]), draw.choice("abc") if domain == "web" else "z", 5))
    docs += [(None, None, "web", "fr", "a", 1), (3, None, None, None, None, 1), docs[0], docs[0]]
    weights = {"domain": {"books": 4.0}, "lang": {"en": 2.0}}
    frame = spark.createDataFrame(docs, "doc_id long, text string, domain string, lang string, source string, tokens int")
    rows = mix_sources(frame, LEVELS, weights, total=total, epochs=2, seed=3).collect()
    tokens, taken = defaultdict(int), defaultdict(int)
    for d in docs:
        tokens[d[2:5]] += len((d[1] or "").split())
    for r in rows:
        taken[r.domain, r.lang, r.source] += len((r.text or "").split())
    budgets = plain_budgets({k: 2 * v for k, v in tokens.items()}, weights, total or sum(tokens.values()))
    for leaf, budget in budgets.items():
        assert budget - 28 <= taken[leaf] <= budget + 1e-6
    first = [(r.doc_id, r.text) for r in rows if r.epoch == 1]
    assert {(r.doc_id, r.text) for r in rows if r.epoch == 2} <= set(first)
    again = mix_sources(frame.repartition(3), LEVELS, weights, total=total, epochs=2, seed=3)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, domain string, lang string, source string")
    assert mix_sources(empty, LEVELS, {}).count() == 0
