"""Common prefixes and repeating runs against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np

from orderlens.llm.common_prefixes import CommonPrefixes
from orderlens.llm.periodic_runs import collapse_runs


def test_common_prefixes():
    draw = np.random.default_rng(3)
    for n, kinds in ((1, 1), (2, 1), (40, 1), (300, 2), (2_000, 3), (900, 1), (3_000, 500)):
        words = np.append(draw.integers(0, kinds, n), kinds)
        if n > 100:
            words[n // 2 : n // 2 + n // 3] = words[: n // 3]
        i, j = draw.integers(0, n + 1, (2, 3_000))
        i, j = i[i != j], j[i != j]
        got = CommonPrefixes(words).between(i, j)
        for a, b, length in zip(i, j, got, strict=True):
            x, y = words[a:], words[b:]
            m = min(len(x), len(y))
            differ = np.flatnonzero(x[:m] != y[:m])
            assert length == (differ[0] if len(differ) else m)


def plain_runs(words):
    """Every stretch of each period, from the smallest one on."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q), q)
            at = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    gone = {i for a, length, q in runs for i in range(a + q, a + length)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_plain_version(spark):
    draw = random.Random(8)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", " a\na\ta a a a b", "A a A a A a A a", "A a A a A a a"]
    for _ in range(400):
        vocabulary = ["x", "É", "yy", "x ", "word" * 30][: draw.choice([1, 2, 2, 3, 5])] + [f"w{i}" for i in range(draw.choice([0, 0, 50]))]
        words = [draw.choice(vocabulary) for _ in range(draw.choice([5, 30, 120]))]
        for _ in range(draw.randrange(3)):
            at, q = draw.randrange(len(words)), draw.randint(1, 9)
            words[at:at] = (words[at : at + q] * 12)[: draw.randint(3 * q, 12 * q)]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    texts += [" ".join(f"w{i % 700}" for i in range(5_000)), texts[5], texts[5], "b " * 3_000]
    docs = [(None if i % 50 == 9 else i, t, i) for i, t in enumerate(texts)]
    got = collapse_runs(spark.createDataFrame(docs, "doc_id long, text string, runs int").coalesce(2)).collect()
    rows = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str)
    assert rows == sorted(((i, *plain(t)) for i, t, _ in docs), key=str)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
