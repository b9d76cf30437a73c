"""Moved middles against a plain version, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

from orderlens.llm.fill_middle import move_middles, restore_texts


def plain(key, text, percent, first):
    """The same by slicing text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_matches_slices_and_restores(spark):
    draw = random.Random(3)
    pieces = ["a", "Zoë ", "\n", "\n", "\r\n", "<", "<P", ">", "S>", "日本", "🙂", "M", "\x85", "\x00"]
    docs = [(i, "".join(draw.choice(pieces) for _ in range(draw.randrange(40)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "\n"), (403, "\n\n\n"), (404, "one line"), (405, "a<M>b\nc"), (None, "x\ny\nz")]
    docs += [(406, "long line\n" * 200_000), docs[5], docs[5]]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, moved string")
    for percent, first in ((100, 50), (60, 0), (0, 100)):
        got = restore_texts(move_middles(frame, percent=percent, percent_suffix_first=first)).collect()
        want = [(i, *plain(i, t, percent, first), t or "") for i, t in docs]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    moved = move_middles(spark.createDataFrame([], "id string, text string"), key="id")
    assert restore_texts(moved).columns == ["id", "n", "form", "prefix_chars", "middle_chars", "moved", "restored"]
    assert restore_texts(moved).count() == 0
