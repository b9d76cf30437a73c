"""Moves the middle of texts to their end, so that a language model learns to fill gaps.

A text is cut at two line ends into prefix, middle and suffix. Each part gets a sentinel in front, and the
blocks then change places in the same buffer: two neighbouring blocks are exchanged by reversing each
of them and then both together. The same exchanges, made backwards, restore the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Marks of prefix, suffix and middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Orders of the blocks: the text as it was; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Bytes of text that one Arrow batch returns, unless a single text is longer.
_BATCH_BYTES = 8 << 20


def _exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Swaps the blocks ``start:cut`` and ``cut:end`` in place."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def _characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes: all bytes but the continuing ones."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def move_middle(text: bytes, first: int, last: int, form: str, sentinels: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text with the part between the byte positions ``first`` and ``last`` at the end."""
    prefix, suffix, middle = sentinels
    buffer = bytearray(text)
    buffer[last:last] = suffix
    buffer[first:first] = middle
    buffer[0:0] = prefix
    cut = len(prefix) + first
    _exchange(buffer, cut, cut + len(middle) + last - first, len(buffer))
    if form == SUFFIX_FIRST:
        _exchange(buffer, 0, cut, cut + len(suffix) + len(text) - last)
    return buffer


def restore_middle(moved: bytes, form: str, sentinels: tuple[bytes, bytes, bytes]) -> bytes:
    """The text from which ``move_middle`` made ``moved``."""
    if form == PLAIN:
        return moved
    prefix, suffix, middle = sentinels
    buffer, end = bytearray(moved), moved.index(middle)
    if form == SUFFIX_FIRST:
        _exchange(buffer, 0, moved.index(prefix), end)
    cut = buffer.index(suffix)
    _exchange(buffer, cut, end, len(buffer))
    last = cut + len(buffer) - end
    del buffer[last : last + len(suffix)], buffer[cut : cut + len(middle)], buffer[: len(prefix)]
    return bytes(buffer)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema.types, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=schema)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size_of: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows; column ``size_of`` holds the text whose length bounds a batch."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of])
        if size >= _BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_buffer().to_pybytes() if value.is_valid else b"" for value in column)


def move_middles(
    documents: DataFrame,
    key: str = "doc_id",
    seed: int = 7,
    percent: int = 100,
    percent_suffix_first: int = 50,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """Every row's ``text`` with its middle at the end. Other columns than ``key`` and ``text`` are not used.

    The cuts and the order of the parts follow from ``seed`` and the key alone, so a repeated run, or the repeat
    of a lost task, gives the same rows. Of all texts, about ``percent`` in a hundred are changed and
    ``percent_suffix_first`` of these start with the suffix. Cuts lie between lines; parts may be empty.

    Returns key, n (lines), form, prefix_chars and middle_chars (null if the form is plain) and moved, the new text.
    A null or empty text, or one that contains a sentinel, stays as it is; null becomes empty. A null key
    counts as an empty one. Repeated rows give repeated rows.
    """
    marks = tuple(mark.encode() for mark in sentinels)
    schema = pa.schema(
        [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("moved", pa.binary())]
    )

    def moved(name: str, text: bytes) -> tuple:
        data = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(data == 10) + 1
        if len(text) and text[-1:] != b"\n":
            ends = np.append(ends, len(text))
        digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
        one, two, changed, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or changed % 100 >= percent or any(mark in text for mark in marks):
            return len(ends), PLAIN, None, None, text
        bounds = np.concatenate([[0], ends])
        first, last = sorted(int(bounds[h % len(bounds)]) for h in (one, two))
        form = SUFFIX_FIRST if order % 100 < percent_suffix_first else PREFIX_FIRST
        return len(ends), form, _characters(data[:first]), _characters(data[first:last]), bytes(move_middle(text, first, last, form, marks))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            rows = (moved(name or "", text) for name, text in zip(batch["name"].to_pylist(), _texts(batch["text"]), strict=True))
            for part in _in_batches(rows, schema, 4):
                keys = batch["key"].slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([keys, *part.columns[:4], part.column(4).cast(pa.string())], ["key", *schema.names])

    rows = documents.select(F.col(key).alias("key"), F.col(key).cast("string").alias("name"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(move, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, moved string")
    return out.withColumnRenamed("key", key)


def restore_texts(moved: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Adds ``restored``, the original text, to rows with ``form`` and ``moved`` as ``move_middles`` returns them."""
    marks = tuple(mark.encode() for mark in sentinels)
    schema = pa.schema([("restored", pa.binary())])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            texts = zip(_texts(batch["moved"]), batch["form"].to_pylist(), strict=True)
            for part in _in_batches(((restore_middle(text, form, marks),) for text, form in texts), schema, 0):
                same = batch.slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([*same.columns, part.column(0).cast(pa.string())], [*batch.schema.names, "restored"])

    return moved.mapInArrow(restore, StructType([*moved.schema, StructField("restored", StringType())]))
