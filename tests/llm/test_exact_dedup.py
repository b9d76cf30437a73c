"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm import exact_dedup
from orderlens.llm.exact_dedup import exact_duplicates


def plain_lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("clashing", [False, True])
def test_matches_plain_groups(spark, monkeypatch, clashing):
    if clashing:  # every block has one of three hashes
        monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda c: F.pmod(F.hash(c), F.lit(3)).cast("long"))
    draw = random.Random(6)
    texts = ["".join(draw.choice("aAbÉé\n ") for _ in range(n)) for n in (0, 1, 3, 4, 5, 8, 9, 40, 40, 41, 77)]
    texts += [None, "aaaabbbb", "bbbbaaaa", "aaaa", "AAAA" * 7, "aaaa" * 8]
    docs = [(i, draw.choice(texts)) for i in range(60)] + [(None, "only"), (None, "aaaa"), (7, "x"), (7, "x"), (7, "y"), (99, "é"), (98, "É")]
    got = exact_duplicates(spark.createDataFrame([(*d, "c") for d in docs], "doc_id long, text string, name string"), block_chars=4)
    groups: dict[str, list] = {}
    for i, t in docs:
        groups.setdefault(plain_lower(t), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        first = True
        for i in ids:
            want.append((i, keep, len(ids), i == keep and first, hashlib.sha256(text.encode()).hexdigest()))
            first = first and i != keep
    rows = got.collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep, r.group_size, r.kept, r.text_sha256)) for r in rows)
    assert len({r.identity for r in rows}) == len(groups)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
