"""Splits Arrow text columns into words and gives each word a 64-bit code, for whole batches at once.

Words are found on the UTF-8 bytes: every byte of a non-ASCII character is 128 or more, so a word
pattern over characters that only tells ASCII characters apart is the same pattern over bytes.
Texts are handled in slices of bounded size, so memory doesn't grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 2 << 20
#: Longer words are hashed one by one.
_LONG_WORD = 64
#: A CodeSet looks codes up in a table of this many bits first.
_FILTER_BITS = 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Letters (after lower-casing), digits and every non-ASCII character.
ALPHANUMERIC = np.array([c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 for c in range(256)])
#: Everything but the space and the control characters tab to carriage return.
NOT_BLANK = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some consecutive texts.

    ``data`` holds the bytes, lower-cased by default; word i is ``data[starts[i]:ends[i]]``; the words of text r
    are ``rows[r]`` to ``rows[r + 1]``; ``first`` is the index of the first text in its batch.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def stems(self, size: int) -> Words:
        """The same words cut to their first ``size`` bytes."""
        return Words(self.first, self.data, self.starts, np.minimum(self.ends, self.starts + size), self.rows)

    def codes(self) -> np.ndarray:
        """A 64-bit code for each word; equal words have equal codes."""
        length = (self.ends - self.starts).astype(np.int64)
        code = length.astype(np.uint64) * _STEP
        if not len(length):
            return code
        eight = np.lib.stride_tricks.sliding_window_view(np.concatenate([self.data, np.zeros(8, np.uint8)]), 8)
        todo, at = slice(None), 0
        while at < _LONG_WORD:
            part = np.ascontiguousarray(eight[self.starts[todo] + at]).view(np.uint64)[:, 0]
            left = np.minimum(length[todo] - at, 8).astype(np.uint64)
            part = part & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - left) * np.uint64(8)))
            code[todo] = mix(code[todo] ^ part)
            at += 8
            todo = np.flatnonzero(length > at)
            if not len(todo):
                break
        for i in np.flatnonzero(length > _LONG_WORD):
            code[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes())
        return code


class CodeSet:
    """Finds which of many codes are in a small sorted set, most by one look into a bit table."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.codes & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` that hold a member, and the members' ranks."""
        at = np.flatnonzero(self.seen[codes & np.uint64((1 << _FILTER_BITS) - 1)])
        rank = np.searchsorted(self.codes, codes[at])
        rank[rank == len(self.codes)] = 0
        true = self.codes[rank] == codes[at] if len(self.codes) else np.zeros(0, bool)
        return at[true], rank[true]


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column as large strings, nulls as empty texts."""
    return batch.column(name).cast(pa.large_string()).fill_null("")


def split_words(texts: pa.Array, kept: np.ndarray, lower: bool = True, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of each text of a ``text_column``; a word is a longest run of bytes that ``kept`` marks.

    Without ``lower``, ``data`` holds the bytes as they are. Whole texts of up to ``slice_bytes`` come together.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        part = _LOWER[part] if lower else part
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = kept[part]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        full = bounds[:-1][np.diff(bounds) > 0]
        opens[full] = inside[1:-1][full]
        closes[full[1:] - 1] = inside[1:-1][full[1:] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Words(first, part, starts, ends, np.searchsorted(starts, bounds))
        first = last
