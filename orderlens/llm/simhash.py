"""SimHash near-duplicates, found through the codewords of a Golay code near parts of the fingerprints.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ in at most three bits,
then at least two segments differ in at most one bit, and either one segment is equal or all three
differ in exactly one bit. The binary Golay code of length 23 turns "differs in at most one bit" into
equality: every 23-bit word has exactly one codeword within three bits, which is then within four bits
of the other word. The codewords within four bits of a word are at most six, and their indices, joined
with the equal segment or with those of the other segments, are the keys of a fingerprint.

Fingerprints that share a key are compared bit by bit. Those of one key give a spanning forest, not all
their pairs, so a large group of near copies makes no more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.words import NOT_BLANK, Words, mix, split_words, text_column

#: First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the Golay code.
_GENERATOR = 0b110001110101
#: The most differing bits that the keys find for certain.
MOST_BITS = 3
_HASHED_AT_ONCE = 1 << 15


def _syndromes() -> np.ndarray:
    """The remainder of every 23-bit power of two when divided by the generator."""
    out, value = [], 1
    for _ in range(23):
        out.append(value)
        value <<= 1
        value ^= _GENERATOR if value >> 11 else 0
    return np.array(out)


def _nearby_errors() -> np.ndarray:
    """For each syndrome the up to six error patterns of at most four bits; the first has the fewest bits, -1 fills up."""
    single, table = _syndromes(), np.full((2048, 6), -1)
    used = np.zeros(2048, int)
    for size in range(5):
        for places in combinations(range(23), size):
            syndrome = int(np.bitwise_xor.reduce(single[list(places)], initial=0))
            table[syndrome, used[syndrome]] = sum(1 << i for i in places)
            used[syndrome] += 1
    return table


def _codewords(words: np.ndarray, errors: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each word, one row for each word; -1 where there is none."""
    syndrome = np.zeros(len(words), np.int64)
    for i in range(23):
        syndrome ^= ((words >> i) & 1) * single[i]
    near = errors[syndrome]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> 11)


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the position of the fingerprint that has each.

    Two fingerprints with at most three differing bits share a key.
    """
    errors, single = _nearby_errors(), _syndromes()
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    near = [_codewords(part, errors, single) for part in parts]
    keys = []
    for kind, (same, close) in enumerate(permutations(range(3), 2)):
        keys.append(np.where(near[close] < 0, -1, (kind << 40) | (parts[same][:, None] << 12) | near[close]))
    # One of each pair brings the nearest codeword of a segment and the other all near ones, in turn.
    a, b, c = near
    first = np.where(b < 0, -1, (6 << 40) | (a[:, :1] << 24) | (b << 12) | c[:, :1])
    wide = (a[:, :, None] << 24) | (b[:, :1, None] << 12) | c[:, None, :]
    second = np.where((a[:, :, None] < 0) | (c[:, None, :] < 0), -1, (6 << 40) | wide).reshape(len(a), -1)
    second[:, 0] = -1  # first has it already
    table = np.concatenate([*keys, first, second], axis=1)
    row, column = np.nonzero(table >= 0)
    return table[row, column], row


def _fingerprints(part: Words, shingle: int) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is set in more than half of its shingles' hashes."""
    lengths = part.ends - part.starts
    ends = np.cumsum(lengths + 1) - 1
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    blank = np.zeros(len(joined), bool)
    blank[ends] = True
    joined[~blank] = part.data[NOT_BLANK[part.data]]
    text, starts = joined.tobytes(), ends - lengths
    n_words = np.diff(part.rows)
    n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    votes = np.zeros((len(n), 64), np.int64)
    for at in range(0, int(bounds[-1]), _HASHED_AT_ONCE):
        each = np.arange(at, min(at + _HASHED_AT_ONCE, bounds[-1]))
        row = np.searchsorted(bounds, each, "right") - 1
        begin = part.rows[row] + each - bounds[row]
        end = np.minimum(begin + shingle, part.rows[row + 1]) - 1
        spans = zip(starts[begin].tolist(), ends[end].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        votes[row[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return np.packbits(votes * 2 > n[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def _forest(group: np.ndarray, most: int) -> np.ndarray:
    """Links (one row each) that connect all fingerprints of a group which steps of at most ``most`` bits connect.

    The fingerprints must be unsigned: for signed numbers numpy counts the bits of the absolute value.
    """
    links, rest = [np.zeros((0, 2), np.uint64)], group
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            close = np.bitwise_count(rest ^ here) <= most
            found, rest = rest[close], rest[~close]
            reached.extend(found)
            links.append(np.stack([np.full(len(found), here), found], axis=1))
    return np.concatenate(links)


def _compare(sorted_rows: DataFrame, most: int, largest: int | None = None) -> DataFrame:
    """Links among fingerprints with equal keys; the rows come sorted by key.

    Groups of more than ``largest`` fingerprints are not compared but returned row by row, with their key.
    """

    def links(key: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        pairs = first[size == 2]
        pairs = np.stack([value[pairs], value[pairs + 1]], axis=1)
        found = [pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= most]]
        for at, n in zip(first[size > 2], size[size > 2], strict=True):
            if largest is None or n <= largest:
                found.append(_forest(value[at : at + n], most))
            else:
                yield crowded_rows(key[at : at + n], value[at : at + n])
        a, b = np.concatenate(found).T
        yield link_rows(a, b)

    def link_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        ends = [pa.array(np.ascontiguousarray(end).view(np.int64)) for end in (a, b)]
        return pa.RecordBatch.from_arrays([*ends, pa.nulls(len(a), pa.int64())], ["a", "b", "key"])

    def crowded_rows(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.nulls(len(key), pa.int64()), pa.array(key)], ["a", "b", "key"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, crowded = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, value = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            if crowded is not None:
                more = int(np.searchsorted(key, crowded, "right"))
                yield crowded_rows(key[:more], value[:more])
                key, value = key[more:], value[more:]
                if not len(key):
                    continue
                crowded = None
            keys, values = np.concatenate([keys, key]), np.concatenate([values, value])
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield from links(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
            if largest is not None and len(keys) > largest:
                crowded = keys[0]
                yield crowded_rows(keys, values)
                keys, values = keys[:0], values[:0]
        if len(keys):
            yield from links(keys, values)

    return sorted_rows.mapInArrow(link, "a long, b long, key long")


def _narrower(keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four narrower keys for each row of a crowded group, and the position of the row that has each.

    Each key adds one half of one of two segments that the group's key doesn't hold as they are. At most three bits
    differ there, so at least one of the four halves is equal.
    """
    same = np.array([*(pair[0] for pair in permutations(range(3), 2)), 2])[keys >> 40]
    out = []
    for segment, (at, size) in enumerate(SEGMENTS):
        row = np.flatnonzero(same != segment)
        for half, (start, length) in enumerate(((at, size // 2), (at + size // 2, size - size // 2))):
            part = (fingerprints[row] >> np.uint64(start)) & np.uint64((1 << length) - 1)
            name = np.uint64(2 * segment + half) << np.uint64(32)
            out.append((mix(mix(keys[row].view(np.uint64)) ^ part ^ name).view(np.int64), row))
    return np.concatenate([k for k, _ in out]), np.concatenate([r for _, r in out])


def _linked(keyed: DataFrame, most: int, largest: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``keyed`` (key, fingerprint) with equal keys and close bits.

    A key that more than ``largest`` fingerprints share is split into narrower ones, which other tasks can take.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["a"].to_numpy()
            keys, row = _narrower(batch["key"].to_numpy(), values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[row])], ["key", "fingerprint"])

    found = _compare(keyed.repartition("key").sortWithinPartitions("key"), most, largest).checkpoint()
    links, crowded = found.where("key is null").select("a", "b"), found.where("key is not null")
    if crowded.isEmpty():
        return links
    narrow = crowded.select("key", "a").mapInArrow(split, "key long, fingerprint long")
    return links.unionByName(_compare(narrow.repartition("key").sortWithinPartitions("key"), most).select("a", "b"))


def near_duplicates(
    documents: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, key: str = "doc_id", largest_group: int = 2_000
) -> DataFrame:
    """The group of near-duplicates of each row of ``documents``, which needs ``text`` and the integer column ``key``.

    Texts are lower-cased (A-Z) and cut into words at blanks and into shingles of ``shingle`` words, repeats
    included; a shorter text is one shingle. Two rows are linked if their fingerprints differ in at most
    ``most_bits`` bits (3 at most), and a group is everything that links connect.

    Returns key, fingerprint (long) and component (the smallest key of the group). Null and blank texts
    have fingerprint zero and are linked like any other. Repeated rows are in one group. A null key
    counts for a group only if all its keys are null. Other columns are not used. More than ``largest_group``
    different fingerprints with one key are spread over several tasks; this never changes the result.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(part, shingle) for part in split_words(text_column(batch, "text"), NOT_BLANK)]
            prints = pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("key"), prints], ["key", "fingerprint"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, row = fingerprint_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[row])], ["key", "fingerprint"])

    texts = documents.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(fingerprint, "key long, fingerprint long").checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    keyed = distinct.select("fingerprint").mapInArrow(spread, "key long, fingerprint long")
    edges = _linked(keyed, most_bits, largest_group)
    labels = connected_components(edges)
    grouped = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component"))
    found = grouped.join(smallest, "root").select("fingerprint", "component")
    return rows.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")
