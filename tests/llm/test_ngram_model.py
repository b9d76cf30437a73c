"""Scores of the n-gram model against exact counts, and its gain on held-out text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm.ngram_model import _count, _distinct_keys, score_texts


def tokens(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "</s>"]


@pytest.mark.parametrize("block_bytes,block_keys", [(1 << 30, 1 << 27), (3000, 10), (3000, 1 << 27)])
def test_scores(spark, block_bytes, block_keys):
    draw = random.Random(5)
    follow = {w: [draw.choice("abcdefgh") for _ in range(3)] for w in "abcdefgh"}

    def text(n: int) -> str:
        words = ["a"]
        for _ in range(n):
            words.append(draw.choice(follow[words[-1]]))
        return " ".join(w.upper() + "é" * 3 for w in words)

    train = [(i, text(draw.randint(1, 80))) for i in range(60)]
    docs = [(i, text(40)) for i in range(10)] + [(20, None), (21, ""), (22, "new " * 5 + "x" * 90), (1, "a"), (1, "a"), (None, "bééé a")]
    got = score_texts(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, score int"),
        spark.createDataFrame(train, "doc_id long, text string"), prior=5.0, block_bytes=block_bytes, block_keys=block_keys,
    ).collect()
    c = Counter(w for _, t in train for w in tokens(t))
    pairs = Counter(p for _, t in train for p in zip(["<s>", *tokens(t)], tokens(t), strict=False))
    n, v = sum(c.values()), len(c)

    def alone(w: str) -> float:
        return (c[w] + 0.5) / (n + 0.5 * (v + 1))

    def after(h: str, w: str) -> float:
        return (pairs[h, w] + 5 * alone(w)) / (c["</s>" if h == "<s>" else h] + 5)

    want = []
    for i, t in docs:
        own = tokens(t)
        exact = sum(math.log10(after(h, w)) for h, w in zip(["<s>", *own], own, strict=False))
        want.append((i, len(own), sum(c[w] > 0 for w in own), n, sum(math.log10(alone(w)) for w in own), exact))
    key = lambda r: (str(r[0]), r[1], r[4])
    assert len(got) == len(want)
    for g, w in zip(sorted([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got], key=key), sorted(want, key=key), strict=True):
        assert g[:4] == w[:4]
        assert g[4] == pytest.approx(w[4])
        assert g[5] == pytest.approx(w[5], abs=0.12 * g[1] + 0.2)
    assert sum(r.score for r in got if r.n_tokens == 42) > sum(r.base_score for r in got if r.n_tokens == 42)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert score_texts(docs.limit(0), docs).count() == 0


def test_distinct_words_and_pairs(spark):
    draw = random.Random(1)
    texts = [" ".join(str(int(draw.paretovariate(0.3)) % 20_000) for _ in range(400)) for _ in range(200)]
    exact = len({w for t in texts for w in tokens(t)}) + len({p for t in texts for p in zip(["<s>", *tokens(t)], tokens(t), strict=False)})
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert _distinct_keys(frame, 1) == exact
    assert _distinct_keys(frame, 20) == pytest.approx(exact, rel=0.1)


def test_counts_take_few_bytes_and_stay_exact(spark):
    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(5000)),), ("a " * 70_000,)], "text string")
    keys, count_bytes = _count(texts, 64, 1).agg(F.sum(F.octet_length("codes") / 8), F.sum(F.octet_length("counts"))).first()
    assert count_bytes < 2 * keys
    scored = score_texts(spark.createDataFrame([("a",)], "text string"), texts).first()
    n, v = 75_002, 5002
    assert scored.train_tokens == n
    assert scored.base_score == pytest.approx(math.log10(70_000.5 / (n + 0.5 * (v + 1))) + math.log10(2.5 / (n + 0.5 * (v + 1))))
