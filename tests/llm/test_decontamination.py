"""Benchmark passages against a plain search through every window of every item."""

from __future__ import annotations

import random
import re

import pytest

from orderlens.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def plain(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        their = words(item)
        size = min(window, len(their))
        for i in range(len(their) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == their[i : i + size]:
                    hit.update(range(j, j + size))
                    found |= {str(item_id)} if item_id is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_windows", [1_000_000, 30, 7])
def test_matches_plain_search(spark, block_windows):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["a", "B", "c", "é", "d-e", "zz9"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 4, 6, 9, 14]))) for i in range(12)]
    items += [(3, text(8)), (None, text(5)), (50, None), (51, ""), (52, "...")]
    docs = [(i, text(draw.choice([0, 2, 5, 30, 60]))) for i in range(40)]
    docs += [(100, None), (101, ""), (1, docs[1][1]), (None, items[0][1]), (102, f"x {items[5][1].upper()}! y")]
    documents = spark.createDataFrame([(*d, "n") for d in docs], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(documents, benchmark, window=6, shingle=3, block_windows=block_windows).collect()
    want = [(i, *plain(t, items, 6)) for i, t in docs]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r.item_ids)) for r in got)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in find_benchmark_passages(documents, benchmark).collect()] == [(1, 2, 0, [])]
    assert find_benchmark_passages(documents.limit(0), documents.selectExpr("doc_id item_id", "text")).count() == 0
