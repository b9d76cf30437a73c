"""Bigram language model whose counts live in a log-frequency Bloom filter.

Counting: tasks count the words and word pairs of the training texts in bounded slices and send the
counts to segments of the code space. Each segment adds them up and stores the quantised count of a
key by inserting the key once for every level from 1 to 1 + log_base(count). Counting reads all
training texts, and a segment's size follows the text, so no task or group grows with the corpus.

Scoring: the filter is broadcast. A count is read back by asking for level 1, 2, ... until one is
missing. A pair's count is smoothed towards the word's own probability:
p(w | h) = (c(h, w) + prior * p(w)) / (c(h) + prior).

The broadcast holds the counts for at most ``block_bytes`` bytes of training text: a corpus has fewer
distinct words and pairs than bytes, so its size has a bound. A larger corpus is scored in several
passes, each with the counts of one class of words, and a text's score is the sum over the passes. There
is one pass for every ``block_keys`` distinct words and pairs, whose number grows far slower than the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.columns import extended, packed, unpacked
from orderlens.llm.words import NOT_BLANK, Words, mix, split_words, text_column

#: Codes of the end of a text and of the place before its first word.
_END, _BEGIN = np.uint64(0x656E64), np.uint64(0x626567696E)
_ODD, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)
#: Tokens that a task counts before it sends the counts on.
_COUNTED_AT_ONCE = 2 << 20
#: Bytes of text scored at once: each token takes some hundred bytes meanwhile.
_SCORED_BYTES = 512 << 10
_PROBES, _BITS_PER_ENTRY = 5, 10


def _tokens(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words and text ends, the code before each, and the bounds of the texts."""
    texts = len(part.rows) - 1
    bounds = part.rows + np.arange(texts + 1)
    codes = np.empty(bounds[-1], np.uint64)
    ends = np.zeros(len(codes), bool)
    ends[bounds[1:] - 1] = True
    codes[ends], codes[~ends] = _END, part.codes()
    before = np.concatenate([[_BEGIN], codes[:-1]])
    before[bounds[:-1]] = _BEGIN
    return codes, before, bounds


def _pair(before: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mix(before * _ODD + codes)


def _share(codes: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    """Deals codes to equal ranges: 0 to parts - 1, in the order of the codes."""
    return ((codes >> _HALF) * np.asarray(parts, np.uint64)) >> _HALF


def _block(codes: np.ndarray, blocks: int) -> np.ndarray:
    return (codes & _LOW) % np.uint64(blocks)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else order
    return codes[first], np.add.reduceat(counts[order], first) if len(codes) else counts


def _tally(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes and how often each occurs; sorts ``codes`` in place, which saves a copy."""
    codes.sort()
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, np.int64)
    return codes[first], np.diff(first, append=len(codes))


def _count_bytes(counts: np.ndarray) -> bytes:
    """Counts in the smallest integers that hold them: most pairs occur a few times only."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _read_counts(codes: bytes, counts: bytes) -> np.ndarray:
    """What ``_count_bytes`` wrote for as many codes."""
    return np.frombuffer(counts, f"u{len(counts) * 8 // len(codes)}")


def _levels(counts: np.ndarray, base: float) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / math.log(base) + 1e-9).astype(np.int64)


def _at_level(codes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes of each key at a level begin, and the step from one probe to the next."""
    code = mix(codes + np.uint64(level) * _STEP)
    return code, mix(code) | np.uint64(1)


def _distinct_keys(training: DataFrame, parts: int) -> int:
    """Distinct words and pairs of the texts, about: those whose codes fall in the first of ``parts`` equal ranges, times ``parts``."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_words(text_column(batch, "text"), NOT_BLANK):
                codes, before, _ = _tokens(part)
                keys = np.concatenate([codes, _pair(before, codes)])
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(keys[_share(keys, parts) == 0]).view(np.int64))], ["key"])

    return training.select("text").mapInArrow(chosen, "key long").distinct().count() * parts


def _count(training: DataFrame, segments: int, blocks: int) -> DataFrame:
    """Counts of words (kind 0) and pairs (kind 1), packed by segment and block."""

    # The least code of each segment.
    least = np.array([-(-(s << 32) // segments) << 32 for s in range(segments)], np.uint64)

    def packed(kind: int, block: int, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        bounds = np.append(np.searchsorted(codes, least), len(codes))
        full = np.flatnonzero(np.diff(bounds))
        # Sorted codes lie one segment after the other, so they are sent as they are, without a copy.
        offsets = (8 * np.append(bounds[full], len(codes))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(full), pa.array(np.full(len(full), block)), pa.array(np.full(len(full), kind)),
                pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]),
                pa.array([_count_bytes(counts[bounds[s] : bounds[s + 1]]) for s in full], pa.binary()),
            ],
            ["segment", "block", "kind", "codes", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            codes, pairs = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            for block in range(blocks):
                yield packed(1, block, *_tally(pairs[_block(codes, blocks) == block] if blocks > 1 else pairs))
            del pairs
            word, n = _tally(codes)
            for block in range(blocks):
                yield packed(0, block, word, n)

        for batch in batches:
            for part in split_words(text_column(batch, "text"), NOT_BLANK):
                codes, before, _ = _tokens(part)
                held.append((codes, _pair(before, codes)))
                if sum(len(codes) for codes, _ in held) >= _COUNTED_AT_ONCE:
                    yield from flush()
        if held:
            yield from flush()

    return training.select("text").mapInArrow(count, "segment long, block long, kind long, codes binary, counts binary")


def _build(counts: DataFrame, blocks: int, base: float) -> DataFrame:
    """One row for each segment and block: its part of the filter and the exact counts of its words."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        kind = table["kind"].to_numpy()
        whole = []
        for k in (0, 1):
            rows = [i for i in np.flatnonzero(kind == k)]
            sent = [(table["codes"][int(i)].as_py(), table["counts"][int(i)].as_py()) for i in rows]
            codes = np.frombuffer(b"".join(c for c, _ in sent), np.uint64)
            n = np.concatenate([np.zeros(0, np.int64), *[_read_counts(*x) for x in sent]], dtype=np.int64, casting="unsafe")
            whole.append(_summed(codes, n))
        (words, n), (pairs, m) = whole
        keys, levels = np.concatenate([words, pairs]), np.concatenate([_levels(n, base), _levels(m, base)])
        size = max(64, int(levels.sum()) * _BITS_PER_ENTRY)
        size += -size % 8
        bits = np.zeros(size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            code, step = _at_level(keys, level)
            for i in range(_PROBES):
                bits[_share(code + np.uint64(i) * step, size)] = True
        own = _block(words, blocks) == key[1].as_py()
        return pa.table({
            "segment": [key[0].as_py()], "block": [key[1].as_py()],
            "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()),
            "words": pa.array([words[own].tobytes()], pa.binary()), "counts": pa.array([n[own].tobytes()], pa.binary()),
            "n": [int(n[own].sum())], "v": [int(own.sum())],
        })

    kinds = "segment long, block long, bits binary, words binary, counts binary, n long, v long"
    return counts.groupBy("segment", "block").applyInArrow(build, kinds)


class _Counts:
    """The counts of one block, as broadcast."""

    def __init__(self, built: DataFrame, segments: int, base: float, most: int):
        """Reads the segments one partition at a time into arrays made for them, so that no second copy is held.

        No word has a count above ``most``.
        """
        self.base, self.segments = base, segments
        bits, words = np.full(segments, 8), np.zeros(segments, np.int64)
        for segment, n_bytes, v in built.select("segment", F.octet_length("bits"), "v").collect():
            bits[segment], words[segment] = n_bytes, v
        self.size = bits.astype(np.uint64) * np.uint64(8)
        self.at = np.cumsum(self.size) - self.size
        self.bits = np.zeros(bits.sum(), np.uint8)
        self.words, self.counts = np.empty(words.sum(), np.uint64), np.empty(words.sum(), np.min_scalar_type(most))
        first_byte, first_word = np.cumsum(bits) - bits, np.cumsum(words) - words
        for row in built.select("segment", "bits", "words", "counts").toLocalIterator():
            at = first_word[row["segment"]]
            own = slice(at, at + words[row["segment"]])
            self.words[own], self.counts[own] = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int64)
            at = first_byte[row["segment"]]
            self.bits[at : at + bits[row["segment"]]] = np.frombuffer(row["bits"], np.uint8)

    def exact(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at].astype(np.int64), 0)

    def _set(self, bit: np.ndarray) -> np.ndarray:
        # Signed places: numpy would first convert unsigned ones.
        byte = self.bits.take((bit >> np.uint64(3)).view(np.int64))
        return (byte >> (bit.astype(np.uint8) & np.uint8(7)) & np.uint8(1)).view(bool)

    def quantised(self, codes: np.ndarray) -> np.ndarray:
        """The middle of the range of counts that share a key's highest unbroken level; 0 if it has none."""
        level, left = np.zeros(len(codes), np.int64), np.arange(len(codes))
        segment = _share(codes, self.segments).astype(np.int64)
        at, size = self.at[segment], self.size[segment]
        asked = 1
        while len(left):
            code, step = _at_level(codes, asked)
            # The first probe rules out most keys that are not there; the others are few enough to ask the rest at once.
            there = np.flatnonzero(self._set(at + _share(code, size)))
            codes, left, at, size, code, step = (x[there] for x in (codes, left, at, size, code, step))
            there = np.ones(len(left), bool)
            for _ in range(1, _PROBES):
                code += step
                there &= self._set(at + _share(code, size))
            if not there.all():
                there = np.flatnonzero(there)
                codes, left, at, size = (x[there] for x in (codes, left, at, size))
            level[left] = asked
            asked += 1
        low = np.ceil(self.base ** np.maximum(level - 1, 0) - 1e-6)
        high = np.maximum(np.ceil(self.base ** np.maximum(level, 0) - 1e-6) - 1, low)
        return np.where(level > 0, (low + high) / 2, 0.0)


def score_texts(
    documents: DataFrame,
    training: DataFrame,
    prior: float = 500.0,
    base: float = 1.5,
    block_bytes: int = 2 << 30,
    block_keys: int = 128 << 20,
    segment_bytes: int = 8 << 20,
) -> DataFrame:
    """Adds the log10 probability of each text of ``documents`` under a model of the texts of ``training``.

    A text's tokens are its words between blanks, A-Z lower-cased, and one end. Returns the other columns
    of ``documents`` with n_tokens, n_known (tokens seen in training), train_tokens, base_score (words
    on their own, by exact counts) and score (each word after its predecessor, by the filter).

    A null text counts as empty: it has one token, its end. Without training texts every token is
    unknown. Repeated rows each get their score. Input columns named like a result are left out.
    """
    spark = documents.sparkSession
    kept_columns = unpacked(documents, "text", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = packed(documents, *results)
    texts = training.select(F.col("text").cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    blocks, segments = math.ceil(total / block_bytes), max(64, math.ceil(total / segment_bytes))
    if blocks > 1:
        # One range for every 16 MiB of text: small corpora are counted exactly, large ones to a few percent.
        blocks = min(blocks, math.ceil(_distinct_keys(texts, 1 + (total >> 24)) / block_keys) or 1)
    built = _build(_count(texts, segments, blocks), blocks, base).checkpoint()
    n_all, v_all = (int(x or 0) for x in built.agg(F.sum("n"), F.sum("v")).first())
    if blocks > 1:
        docs = docs.withColumn("_code", F.xxhash64("text"))
    kept = [f for f in docs.schema if f.name != "text"]
    names = [f.name for f in kept]
    kinds = extended(StructType(kept), "n_tokens long, n_known long, base_score double, score double")

    def scored(block: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(_Counts(built.where(F.col("block") == block), segments, base, n_all))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: _Counts = shared.value
            for batch in batches:
                out = np.zeros((4, batch.num_rows))
                for part in split_words(text_column(batch, "text"), NOT_BLANK, slice_bytes=_SCORED_BYTES):
                    codes, before, bounds = _tokens(part)
                    word, which = np.unique(np.concatenate([codes, before]), return_inverse=True)
                    known, context = counts.exact(word), counts.quantised(word)
                    context[word == _BEGIN] = context[word == _END].max(initial=0.0)
                    alone = (known + 0.5) / (n_all + 0.5 * (v_all + 1))
                    after, which = which[len(codes) :], which[: len(codes)]
                    pair, same = np.unique(_pair(before, codes), return_inverse=True)
                    p = (counts.quantised(pair)[same] + prior * alone[which]) / (context[after] + prior)
                    own = _block(codes, blocks) == block
                    values = np.stack([own, own & (known[which] > 0), own * np.log10(alone[which]), own * np.log10(np.minimum(p, 1.0))])
                    out[:, part.first : part.first + len(bounds) - 1] = np.add.reduceat(values, bounds[:-1], axis=1)
                columns = [batch.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(out[0].astype(np.int64)), pa.array(out[1].astype(np.int64)), pa.array(out[2]), pa.array(out[3])],
                    [*names, "n_tokens", "n_known", "base_score", "score"],
                )

        return docs.mapInArrow(score, kinds)

    if blocks == 1:
        return scored(0).select(*kept_columns, F.lit(n_all).alias("train_tokens"), *[c for c in results if c != "train_tokens"])
    whole = scored(0)
    for block in range(1, blocks):
        whole = whole.unionByName(scored(block))
    copies = F.count(F.lit(1)) / blocks
    sums = [(F.sum(c) / copies).cast(kind).alias(c) for c, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    return (
        whole.groupBy(*names)
        .agg(*sums, copies.cast("int").alias("_copies"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*kept_columns, F.lit(n_all).alias("train_tokens"), *[c for c in results if c != "train_tokens"])
    )
