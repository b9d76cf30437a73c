"""SimHash groups against all pairs, and the promise of the Golay keys."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from orderlens.llm.components import connected_components
from orderlens.llm.simhash import _linked, fingerprint_keys, near_duplicates


def plain_fingerprint(text: str | None, k: int) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    parent = {x: x for x in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {x: top(x) for x in nodes}


def test_close_fingerprints_share_a_key():
    draw = np.random.default_rng(1)
    a = draw.integers(0, 1 << 64, 4000, np.uint64, endpoint=False)
    b = a.copy()
    for i in range(len(b)):
        for bit in draw.choice(64, i % 4, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    keys = [set() for _ in range(2 * len(a))]
    for key, row in zip(*fingerprint_keys(np.concatenate([a, b])), strict=True):
        keys[row].add(int(key))
    assert all(keys[i] & keys[i + len(a)] for i in range(len(a)))
    assert max(map(len, keys)) <= 78


def test_groups_match_all_pairs(spark):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "x" * 80]
    docs = []
    for group in range(12):
        words = [draw.choice(vocabulary) for _ in range(draw.choice([1, 2, 3, 40, 400]))]
        for _ in range(6):
            if len(words) > 30:
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            docs.append((len(docs) * 7 % 101, draw.choice([" ", "\n ", "\t"]).join(words).title()))
    docs += [(200, None), (201, ""), (202, " \n "), (5, docs[0][1]), (5, docs[0][1])]
    got = near_duplicates(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, component int"))
    prints = [plain_fingerprint(t, 3) for _, t in docs]
    close = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 3]
    root = roots(set(prints), close)
    least = {r: min(i for (i, _), p in zip(docs, prints, strict=True) if root[p] == r) for r in root.values()}
    want = sorted((i, p, least[root[p]]) for (i, _), p in zip(docs, prints, strict=True))
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component) for r in got.collect()) == want


@pytest.mark.parametrize("largest", [2, 2_000])
def test_links_of_every_bit(spark, largest):
    """Chains and clusters of fingerprints that differ in up to three bits, the highest one included."""
    draw = random.Random(7)
    prints = {0, 1 << 63}
    for _ in range(60):
        base = draw.getrandbits(64)
        prints.add(base)
        for _ in range(draw.randrange(4)):
            base ^= (1 << 63) | sum(1 << b for b in draw.sample(range(63), draw.randrange(3)))
            prints.add(base)
    prints |= {(1 << 62) | (i << 7) for i in range(40)}
    prints = sorted(prints)
    keys, row = fingerprint_keys(np.array(prints, np.uint64))
    signed = np.array(prints, np.uint64).view(np.int64)
    keyed = spark.createDataFrame([(int(k), int(signed[r])) for k, r in zip(keys, row, strict=True)], "key long, fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in _linked(keyed, 3, largest).collect()]
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert any(a ^ b > 1 << 63 for a, b in close)
    assert roots(prints, links) == roots(prints, close)


def test_empty_table_and_bounds(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(empty, most_bits=4)


def test_components(spark):
    draw = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(40)] + [(300, 300)]
    edges += [(draw.randrange(400, 600), draw.randrange(400, 600)) for _ in range(90)]
    got = connected_components(spark.createDataFrame([*edges, edges[3], edges[4][::-1]], "a long, b long"))
    linked = [e for e in edges if e[0] != e[1]]
    assert {r.node: r.component for r in got.collect()} == roots({x for e in linked for x in e}, linked)
    assert got.count() == len({x for e in linked for x in e})
