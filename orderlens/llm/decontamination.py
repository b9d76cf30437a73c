"""Finds passages of benchmark items in documents: a prefix-filtered set join with exact verification.

Every item is cut into windows of ``window`` consecutive words (a shorter item is one window). A
document contains a window only if it contains all of the window's shingles, so it is enough to look
for one necessary shingle per window: the one that occurs least often over all documents. A document
position that holds it is a candidate, which must lie far enough from both ends of the document for
the whole window to fit, and whose words must equal all words of the window.

Two passes read the documents: one counts the benchmark's shingles, one finds the windows. Neither
shuffles the documents. A benchmark of more than ``block_windows`` windows is dealt into blocks of items, each
read, counted and broadcast on its own with two passes, so no more than one block is held at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import ALPHANUMERIC, CodeSet, mix, split_words, text_column

_SPANS = "array<struct<start:int,end:int,item_id:string>>"
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: The words that ``ALPHANUMERIC`` tells apart, upper case included.
_WORD = r"[0-9A-Za-z[^\x00-\x7F]]+"


def _shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for every ``size`` consecutive words."""
    out = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size):
        out = out * _ODD + codes[i : i + len(out)]
    return mix(out)


@dataclass
class _Windows:
    """Windows of one length: their words' codes, their items and their shingles' length."""

    size: int
    shingle: int
    words: np.ndarray
    items: np.ndarray

    def shingles(self) -> np.ndarray:
        """One row for each window, one column for each place of a shingle in it."""
        flat = _shingles(self.words.reshape(-1), self.shingle)
        places = np.arange(len(self.words))[:, None] * self.size + np.arange(self.size - self.shingle + 1)
        return flat[places]


def _item_windows(benchmark: DataFrame, window: int, shingle: int) -> tuple[list[_Windows], list[str | None]]:
    rows = benchmark.collect()
    texts = pa.array([row[1] for row in rows], pa.large_string()).fill_null("")
    by_size: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
    for part in split_words(texts, ALPHANUMERIC):
        codes = part.codes()
        for row, (begin, end) in enumerate(zip(part.rows[:-1], part.rows[1:], strict=True), part.first):
            if size := min(window, int(end - begin)):
                found = np.lib.stride_tricks.sliding_window_view(codes[begin:end], size)
                words, items = by_size.setdefault(size, ([], []))
                words.append(found)
                items.append(np.full(len(found), row))
    groups = [
        _Windows(size, min(shingle, size), np.concatenate(words), np.concatenate(items))
        for size, (words, items) in sorted(by_size.items())
    ]
    return groups, [row[0] for row in rows]


def _count_shingles(documents: DataFrame, lookups: dict[int, CodeSet]) -> dict[int, np.ndarray]:
    """How often each shingle of the benchmark occurs over all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(lookups)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(lookup.codes), np.int64) for size, lookup in shared.value.items()}
        for batch in batches:
            for part in split_words(text_column(batch, "text"), ALPHANUMERIC):
                codes = part.codes()
                for size, lookup in shared.value.items():
                    found = lookup.find(_shingles(codes, size))[1]
                    totals[size] += np.bincount(found, minlength=len(lookup.codes))
        for size, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size)), pa.array(at), pa.array(total[at])], ["size", "rank", "n"])

    counts = documents.select("text").mapInArrow(count, "size long, rank long, n long")
    out = {size: np.zeros(len(lookup.codes), np.int64) for size, lookup in lookups.items()}
    for size, rank, n in counts.groupBy("size", "rank").agg(F.sum("n")).toLocalIterator():
        out[size][rank] = n
    return out


@dataclass
class _Prefixes:
    """The necessary shingle of every window of one length, grouped by shingle."""

    windows: _Windows
    lookup: CodeSet
    order: np.ndarray
    bounds: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(windows: _Windows, all_shingles: CodeSet, counts: np.ndarray) -> _Prefixes:
        codes = windows.shingles()
        rank = np.searchsorted(all_shingles.codes, codes)
        place = np.argmin(counts[rank], axis=1)
        rarest = np.take_along_axis(codes, place[:, None], axis=1)[:, 0]
        lookup, order = CodeSet(rarest), np.argsort(rarest, kind="stable")
        bounds = np.append(np.searchsorted(rarest[order], lookup.codes), len(order))
        return _Prefixes(windows, lookup, order, bounds, place)

    def find(self, codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence within one text."""
        at, rank = self.lookup.find(_shingles(codes, self.windows.shingle))
        many = self.bounds[rank + 1] - self.bounds[rank]
        at = np.repeat(at, many)
        ends = np.cumsum(many)
        window = self.order[np.arange(len(at)) - np.repeat(ends - many, many) + np.repeat(self.bounds[rank], many)]
        start = at - self.place[window]
        text = np.searchsorted(rows, at, "right") - 1
        fits = (start >= rows[text]) & (start + self.windows.size <= rows[np.minimum(text + 1, len(rows) - 1)])
        start, window = start[fits], window[fits]
        same = np.ones(len(start), bool)
        for i in range(self.windows.size):
            same &= codes[start + i] == self.windows.words[window, i]
        return start[same], window[same]


def _indexes(
    documents: DataFrame, benchmark: DataFrame, window: int, shingle: int, block_windows: int
) -> Iterator[tuple[list[_Prefixes], list[str | None]]]:
    """The benchmark's windows by their necessary shingles, with the item ids, in blocks of ``block_windows`` at most."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    # An item has no more windows than words.
    most = items.agg(F.sum(F.regexp_count("text", F.lit(_WORD)))).first()[0] or 0
    # Some room is left, as items are dealt by chance.
    parts = 1 if most <= block_windows else math.ceil(1.25 * most / block_windows)
    for part in range(parts):
        dealt = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        groups, item_ids = _item_windows(dealt, window, shingle)
        lookups = {
            size: CodeSet(np.concatenate([g.shingles().reshape(-1) for g in groups if g.shingle == size]))
            for size in {g.shingle for g in groups}
        }
        counts = _count_shingles(documents, lookups) if groups else {}
        block: list[_Prefixes] = []
        room = block_windows
        for group in groups:
            at = 0
            while at < len(group.words):
                if not room:
                    yield block, item_ids
                    block, room = [], block_windows
                own = slice(at, at + room)
                some = _Windows(group.size, group.shingle, group.words[own], group.items[own])
                block.append(_Prefixes.of(some, lookups[group.shingle], counts[group.shingle]))
                at, room = at + len(some.words), room - len(some.words)
        yield block, item_ids


def _find_windows(documents: DataFrame, index: Broadcast) -> DataFrame:
    names = [field.name for field in documents.schema if field.name != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, item_ids = index.value
        for batch in batches:
            n_words, spans = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for part in split_words(text_column(batch, "text"), ALPHANUMERIC):
                codes = part.codes()
                n_words[part.first : part.first + len(part.rows) - 1] = np.diff(part.rows)
                for prefixes in block:
                    start, window = prefixes.find(codes, part.rows)
                    item, size = prefixes.windows.items[window], prefixes.windows.size
                    order = np.lexsort((start, item))
                    start, item = start[order], item[order]
                    text = np.searchsorted(part.rows, start, "right") - 1
                    fresh = np.ones(len(start), bool)
                    fresh[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] > start[:-1] + size)
                    first = np.flatnonzero(fresh)
                    last = np.append(first[1:], len(start))[: len(first)] - 1
                    for a, b in zip(first, last, strict=True):
                        base = part.rows[text[a]]
                        spans[part.first + text[a]].append((int(start[a] - base), int(start[b] + size - base), item_ids[item[a]]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item_id", pa.string())]))
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words), pa.array(spans, kind)], [*names, "n_words", "matches"])

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema if field.name != "text"]
    return documents.mapInArrow(find, ", ".join([*fields, "n_words long", f"matches {_SPANS}"]))


def _covered(matches: Column) -> Column:
    """Words inside any of the spans, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))

    def add(done: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))
        return F.struct((done["n"] + more).alias("n"), F.greatest(done["upto"], span["end"]).alias("upto"))

    return F.aggregate(F.array_sort(matches), start, add, lambda done: done["n"])


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5, block_windows: int = 1_000_000
) -> DataFrame:
    """One row for each row of ``documents``, with the benchmark passages that it contains.

    documents: needs ``doc_id`` and ``text``; other columns are not used. benchmark: ``item_id``, ``text``.
    Returns doc_id, n_words, n_hit (words inside any occurrence of a window), item_ids (items with an
    occurring window, as sorted strings) and matches (first word, end and item of every passage).

    A null text has no words and contains nothing; a document or item without words matches nothing.
    Items that share an item_id count as one item. Hits of items without item_id count in n_hit only.
    Repeated document rows each get their own row. An empty benchmark hits nothing.
    """
    sc = documents.sparkSession.sparkContext
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    indexes = [sc.broadcast(index) for index in _indexes(docs, benchmark, window, shingle, block_windows)]
    if len(indexes) == 1:
        found = _find_windows(docs, indexes[0])
    else:
        keyed = docs.withColumn("_code", F.xxhash64("text"))
        parts = [_find_windows(keyed, index).withColumn("_block", F.lit(i)) for i, index in enumerate(indexes)]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        found = (
            whole.groupBy("doc_id", "_code", "n_words")
            .agg(F.flatten(F.collect_set("matches")).alias("matches"), F.count_if(F.col("_block") == 0).alias("_rows"))
            .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
        )
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", _covered(F.col("matches")).alias("n_hit"), ids.alias("item_ids"), "matches")
