"""Finds stretches of text that repeat the same words over and over, and collapses them to one copy.

A run is a longest stretch of words with period q: words q apart are identical. One of at least four periods
holds three neighbouring multiples of q at which the words one period apart agree. So for each period
only the words at its multiples are compared, which makes n/1 + n/2 + n/3 + ... comparisons for n words. Texts in which
this finds something get an index of common prefixes, which gives the exact ends of each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common_prefixes import CommonPrefixes
from orderlens.llm.words import NOT_BLANK, Words, split_words, text_column

#: A run has at least this many periods and words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Places that are looked up in the index of common prefixes at once, unless one period has more.
_PLACES_AT_ONCE = 1 << 18


def _grid(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each period, up to a quarter of ``longest``, with its multiples from which a run may go on for three periods."""
    for period in range(1, longest // LEAST_PERIODS + 1):
        same = words[period::period] == words[:-period:period]
        places = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(places):
            yield period, places * period


def _runs_at(index: CommonPrefixes, place: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Start, end and period of the runs around the given multiples of their periods; all of a period come in order."""
    reach = index.between(place, place + period)
    goes_on = (place[1:] - place[:-1] == period[1:]) & (period[1:] == period[:-1]) & (reach[:-1] >= period[:-1])
    first = (reach > 2 * period) & ~np.concatenate([[False], goes_on])
    place, period, reach = place[first], period[first], reach[first]
    low, high = np.maximum(place - period + 1, 0), place.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        equal = index.between(middle, middle + period[open_]) >= place[open_] - middle
        high[open_] = np.where(equal, middle, high[open_])
        low[open_] = np.where(equal, low[open_], middle + 1)
    runs = np.stack([low, place + reach + period, period], axis=1)
    return runs[runs[:, 1] - low >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of every run, by start and period.

    ``words`` are numbers from 0, the last of which occurs once; no run has more than ``longest`` words.
    """
    index, found = CommonPrefixes(words), [np.zeros((0, 3), np.int64)]
    places, periods, held = [], [], 0
    for period, at in _grid(words, longest):
        places.append(at)
        periods.append(np.full(len(at), period))
        held += len(at)
        if held >= _PLACES_AT_ONCE:
            found.append(_runs_at(index, np.concatenate(places), np.concatenate(periods)))
            places, periods, held = [], [], 0
    if held:
        found.append(_runs_at(index, np.concatenate(places), np.concatenate(periods)))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch with several periods is a run of the smallest one.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """The runs of each text: the number of its text and start, end and period, counted from the part's first word."""
    codes, sizes = part.codes(), np.diff(part.rows)
    n_texts = len(sizes)
    # A word that occurs nowhere else ends each text. Codes are 64-bit hashes, so a made-up code is as unlikely to be taken as two words are to share one.
    marked = np.insert(codes, part.rows[1:], np.arange(n_texts, dtype=np.uint64))
    text_of = np.repeat(np.arange(n_texts), sizes + 1)
    longest = int(sizes.max(initial=0))
    suspect = np.zeros(n_texts, bool)
    for _, at in _grid(marked, longest):
        suspect[text_of[at]] = True
    chosen = suspect[text_of]
    if not chosen.any():
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    words = np.unique(marked[chosen], return_inverse=True)[1]
    runs = find_runs(words, int(sizes[suspect].max()))
    text, position = text_of[chosen][runs[:, 0]], np.flatnonzero(chosen)[runs[:, 0]]
    start = position - text  # without the marks before it
    return text, np.stack([start, start + runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)


def _collapsed(part: Words, runs: np.ndarray) -> pa.Array:
    """The words that no run repeats, joined by blanks, for each text."""
    change = np.zeros(len(part.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    lengths, before = (part.ends - part.starts), np.concatenate([[0], np.cumsum(kept)])
    in_word = np.repeat(kept, lengths)
    # The blank stands before each kept word but the first of its text.
    blank = np.ones(int(before[-1]), np.int64)
    firsts = before[part.rows]
    blank[firsts[:-1][np.diff(firsts) > 0]] = 0
    ends = np.cumsum(lengths[kept] + blank)
    data = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    letters = np.ones(len(data), bool)
    letters[(ends - lengths[kept] - 1)[blank == 1]] = False
    data[letters] = part.data[NOT_BLANK[part.data]][in_word]
    offsets = np.concatenate([[0], ends])[firsts].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def collapse_runs(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The repeating runs of each row's ``text`` and the text without the repeats.

    A word is anything between blanks, case included. A run is a stretch of at least six words and four periods
    that can't be made longer; its first period stays and the rest goes. Runs may overlap; a word goes if any run
    repeats it.

    Returns key, n_words, runs (array of start, length and period in words, by start, then period) and
    collapsed, the words that stay joined by single blanks. Null and blank texts have no words and
    collapse to an empty text. Repeated rows and null keys are rows like any other; other columns are not used.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_words(text_column(batch, "text"), NOT_BLANK, lower=False):
                n = len(part.rows) - 1
                text, runs = _runs_of_texts(part)
                bounds = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                columns = [runs[:, 0] - part.rows[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
                rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].slice(part.first, n),
                        pa.array(np.diff(part.rows)),
                        pa.ListArray.from_arrays(pa.array(bounds), rows),
                        _collapsed(part, runs).cast(pa.string()),
                    ],
                    ["key", "n_words", "runs", "collapsed"],
                )

    rows = documents.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(collapse, schema).withColumnRenamed("key", key)
