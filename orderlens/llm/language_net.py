"""Tells the language of texts with a small convolutional network over their bytes.

A text is lower-cased and cut into windows of a fixed number of bytes. Each byte becomes a short vector, filters of
several widths slide over these, and each filter keeps its greatest value in the window. A softmax over those values
gives the probability of each language. The network is trained with numpy on a bounded sample of labelled texts; the workers
apply it to all windows of whole texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import text_column
from orderlens.operators.joins import broadcast_if_small

#: The language of texts that show none.
UNDETERMINED = "und"
WINDOW_BYTES = 192
#: Filters of each width, in bytes.
FILTERS = {2: 12, 3: 16, 4: 20, 5: 16}
_VECTOR, _WIDEST, _BLANK = 8, max(FILTERS), 32
_WINDOWS_AT_ONCE = 64
#: Labelled windows that training takes of each text and of each language, at most.
WINDOWS_OF_TEXT, WINDOWS_OF_LANGUAGE = 8, 1_500


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of each window, filled up with blanks."""
    at = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], _BLANK)


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of lower-cased texts; start and end of every window; number of windows of each text."""
    lower = pc.utf8_lower(texts)
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)
    count = -(-np.diff(offsets) // WINDOW_BYTES)
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(count)), count)
    starts = offsets[text] + (np.arange(len(text)) - first[text]) * WINDOW_BYTES
    return data, starts, np.minimum(starts + WINDOW_BYTES, offsets[text + 1]), count


@dataclass
class LanguageNet:
    """``vectors`` of the bytes, ``filters`` (one column each; narrow ones end in zeros), ``bias``, ``weights``, ``offset``."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def _seen(self, windows: np.ndarray) -> np.ndarray:
        """What each filter (last axis) sees at each place of each window."""
        vectors = np.take(self.vectors, windows, axis=0).reshape(len(windows), -1)
        slid = np.lib.stride_tricks.sliding_window_view(vectors, _WIDEST * _VECTOR, axis=1)[:, ::_VECTOR]
        return (slid.reshape(-1, _WIDEST * _VECTOR) @ self.filters).reshape(len(windows), -1, self.filters.shape[1])

    def _pooled(self, greatest: np.ndarray) -> np.ndarray:
        return np.maximum(greatest + self.bias, 0)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        power = pooled @ self.weights + self.offset
        power = np.exp(power - power.max(axis=1, keepdims=True))
        return power / power.sum(axis=1, keepdims=True)

    def values(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.weights, self.offset]

    def slopes(self, windows: np.ndarray, language: np.ndarray, share: np.ndarray) -> list[np.ndarray]:
        """Slope of the cross entropy, each window weighted by its share, for each of ``values``."""
        seen, row = self._seen(windows), np.arange(len(windows))
        place = seen.argmax(axis=1)
        pooled = self._pooled(np.take_along_axis(seen, place[:, None], axis=1)[:, 0])
        error = self._softmax(pooled)
        error[row, language] -= 1
        error *= share[:, None]
        back = (error @ self.weights.T) * (pooled > 0)
        # Only the bytes under each filter's greatest value count.
        under = windows[row[:, None, None], place[:, :, None] + np.arange(_WIDEST)]
        vectors = np.zeros_like(self.vectors)
        np.add.at(vectors, under, (back[:, :, None] * self.filters.T).reshape(*under.shape, _VECTOR))
        filters = np.einsum("nf,nfd->df", back, self.vectors[under].reshape(*place.shape, -1)) * (self.filters != 0)
        return [vectors, filters, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row for each text: the mean over its windows, each weighted by its bytes; zeros for an empty text."""
        data, starts, ends, count = _cut(texts)
        sums = np.zeros((len(count), len(self.languages)))
        text = np.repeat(np.arange(len(count)), count)
        for at in range(0, len(starts), _WINDOWS_AT_ONCE):
            now = slice(at, at + _WINDOWS_AT_ONCE)
            found = self._softmax(self._pooled(self._seen(_windows(data, starts[now], ends[now])).max(axis=1)))
            np.add.at(sums, text[now], found * (ends[now] - starts[now])[:, None])
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def train(windows: np.ndarray, language: np.ndarray, languages: list[str], epochs: int = 4, seed: int = 5) -> LanguageNet:
    """Fits the network to windows with known languages by Adam; all languages weigh the same."""
    draw = np.random.default_rng(seed)
    widths = np.repeat(list(FILTERS), list(FILTERS.values()))
    inside = (np.arange(_WIDEST * _VECTOR)[:, None] < widths * _VECTOR).astype(np.float32)
    normal = lambda *shape: draw.normal(size=shape).astype(np.float32)
    net = LanguageNet(
        languages,
        normal(256, _VECTOR),
        normal(_WIDEST * _VECTOR, len(widths)) * inside / np.sqrt(widths * _VECTOR, dtype=np.float32),
        np.zeros(len(widths), np.float32),
        normal(len(widths), len(languages)) * 0.1,
        np.zeros(len(languages), np.float32),
    )
    values = net.values()
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    share = len(language) / (len(languages) * np.bincount(language, minlength=len(languages)))
    for epoch in range(epochs):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), _WINDOWS_AT_ONCE):
            now = order[at : at + _WINDOWS_AT_ONCE]
            slopes = net.slopes(windows[now], language[now], share[language[now]] / len(now))
            step += 1
            rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return net


def fit_languages(labelled: DataFrame, windows: int = WINDOWS_OF_LANGUAGE, seed: int = 5) -> LanguageNet | None:
    """Learns the languages of ``labelled`` (text, lang) from at most ``windows`` different windows of each.

    Texts are drawn by a hash of their content, as many as a count of the rows of each language asks for, so copies of a
    text count once. Rows without a language or a letter are left out; None if there are no others.
    """
    known = labelled.where("lang is not null").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    counts = known.groupBy("lang").count()
    # Twice the texts needed if each gave one window, since copies share a hash.
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 40)) < (1 << 40) * (2.0 * windows / F.col("count"))
    texts = known.join(broadcast_if_small(counts), "lang").where(drawn & F.col("text").rlike(r"\p{L}")).select("lang", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, starts, ends, _ = _cut(text_column(batch.slice(i, 1), "text"))
                chosen = np.unique(np.linspace(0, len(starts) - 1, WINDOWS_OF_TEXT).astype(int))
                rows = [row.astype(np.uint8).tobytes() for row in _windows(data, starts[chosen], ends[chosen])]
                languages = pa.array([batch["lang"][i].as_py()] * len(rows), pa.string())
                yield pa.RecordBatch.from_arrays([languages, pa.array(rows, pa.binary())], ["lang", "bytes"])

    order = Window.partitionBy("lang").orderBy(F.xxhash64("bytes", F.lit(seed)), "bytes")
    sample = texts.mapInArrow(cut, "lang string, bytes binary").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= windows)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({(lang, window) for batch in batches for lang, window in zip(*(c.to_pylist() for c in batch.columns), strict=True)})
        if rows:
            languages = sorted({lang for lang, _ in rows})
            number = {lang: i for i, lang in enumerate(languages)}
            data = np.frombuffer(b"".join(window for _, window in rows), np.uint8).reshape(len(rows), WINDOW_BYTES)
            net = train(data, np.array([number[lang] for lang, _ in rows]), languages, seed=seed)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(net)])], ["net"])

    # The sample is small by now; a worker fits the network, so the driver's cores stay free.
    net = sample.select("lang", "bytes").coalesce(1).mapInArrow(fit, "net binary").first()
    return pickle.loads(net.net) if net else None


def predict_languages(documents: DataFrame, net: LanguageNet | None, key: str = "doc_id") -> DataFrame:
    """The language of each row's whole ``text`` by the network, which sees nothing but the text.

    Returns key, lang_pred and score, the probability of that language. Null texts and texts without a letter
    are ``und`` with score 0, and so are all texts without a network. Rows may repeat and keys may be null;
    other columns than ``key`` and ``text`` are not used.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(net.languages, object)
        for batch in batches:
            for part in _slices(text_column(batch, "text")):
                found = net.probabilities(part[1])
                best = found.argmax(axis=1)
                lettered = batch["lettered"].slice(part[0], len(best)).to_numpy(zero_copy_only=False)
                score = np.where(lettered, np.clip(found[np.arange(len(best)), best], 0, 1), 0)
                languages = pa.array(np.where(lettered, names[best], UNDETERMINED), pa.string())
                yield pa.RecordBatch.from_arrays([batch["key"].slice(part[0], len(best)), languages, pa.array(score)], ["key", "lang_pred", "score"])

    rows = documents.select(
        F.col(key).alias("key"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    if net is None:
        return rows.select(F.col("key").alias(key), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def _slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts of about ``most`` bytes, or one longer text, with the number of the first."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last
