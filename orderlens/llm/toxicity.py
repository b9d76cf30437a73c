"""Grades the severity of toxic language with a cumulative-link ordinal regression.

The features of a text are the stems of its words: short prefixes, which also catch inflected and
compounded forms of a word that was never seen whole, long words as a whole, and neighbouring characters in scripts
that don't put spaces between words. The regression has one weight for each stem and
one threshold for each step between grades, so all steps share the weights:
P(grade >= k) = logistic(sum of stem weights - threshold k). The expected severity is the sum of these
probabilities over all steps.

Stems are chosen by their counts over all labelled texts: they must occur in toxic texts more often than
chance explains, since a few labelled texts would otherwise bring mostly stems that tell nothing. The weights are fitted on at most
``sample_rows`` labelled texts, which only bring their few chosen stems to Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import extended, packed, unpacked
from orderlens.llm.words import ALPHANUMERIC, CodeSet, Words, split_words, text_column

#: Bytes of the prefixes that serve as stems; longer words are stems as a whole, too.
STEMS = (4, 6)
#: Neighbouring characters that serve as stems in scripts whose characters take three bytes; many of them have no spaces.
CHARACTERS = (2, 3)
_COUNTED_AT_ONCE = 1 << 19


@dataclass
class SeverityModel:
    """Chosen stems with their weights, and the ascending thresholds between grades."""

    stems: CodeSet
    weights: np.ndarray
    thresholds: np.ndarray

    def steps(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k from 1, one row for each text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def _stems(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Stem codes and the text of each."""
    row = np.repeat(np.arange(len(part.rows) - 1), np.diff(part.rows))
    codes, rows = [part.stems(n).codes() for n in STEMS], [row] * len(STEMS)
    long = np.flatnonzero(part.ends - part.starts > max(STEMS))
    codes.append(Words(part.first, part.data, part.starts[long], part.ends[long], part.rows).codes())
    rows.append(row[long])
    at = np.flatnonzero(part.data & 0xF0 == 0xE0)
    word = np.searchsorted(part.starts, at, "right") - 1
    for n in CHARACTERS if len(at) else ():
        inside = at + 3 * n <= part.ends[word]
        start = at[inside]
        codes.append(Words(part.first, part.data, start, start + 3 * n, part.rows).codes())
        rows.append(row[word[inside]])
    return np.concatenate(codes), np.concatenate(rows)


def _choose_stems(labelled: DataFrame, most: int, least_texts: int, least_surplus: float) -> np.ndarray:
    """The stems that tell graded texts from clean ones best, over all labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            codes, toxic = np.concatenate(held, axis=1)
            held.clear()
            stem, which = np.unique(codes, return_inverse=True)
            texts = np.bincount(which, minlength=len(stem))
            bad = np.bincount(which, toxic.astype(np.float64), minlength=len(stem)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(stem.view(np.int64)), pa.array(texts), pa.array(bad)], ["stem", "texts", "toxic"])

        for batch in batches:
            toxic = batch["grade"].to_numpy() > 0
            for part in split_words(text_column(batch, "text"), ALPHANUMERIC):
                codes, row = _stems(part)
                order = np.lexsort((codes, row))
                codes, row = codes[order], row[order]
                new = np.ones(len(codes), bool)
                new[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
                held.append(np.stack([codes[new], toxic[part.first + row[new]].astype(np.uint64)]))
                if sum(x.shape[1] for x in held) >= _COUNTED_AT_ONCE:
                    yield flush()
        if held:
            yield flush()

    share = labelled.agg(F.avg((F.col("grade") > 0).cast("double"))).first()[0] or 0.0
    if not 0 < share < 1:
        return np.zeros(0, np.uint64)
    counts = labelled.mapInArrow(count, "stem long, texts long, toxic long").groupBy("stem").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    surplus = (F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    best = counts.where((F.col("toxic") >= least_texts) & (surplus >= least_surplus)).orderBy(surplus.desc(), "stem").limit(most)
    return np.array([row["stem"] for row in best.select("stem").collect()], np.int64).view(np.uint64)


def _uses(part: Words, stems: CodeSet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, stem and weight log2(1 + uses) for every chosen stem that a text uses."""
    codes, row = _stems(part)
    at, stem = stems.find(codes)
    pairs, uses = np.unique(row[at] * max(1, len(stems.codes)) + stem, return_counts=True)
    return pairs // max(1, len(stems.codes)), pairs % max(1, len(stems.codes)), np.log2(1 + uses)


def _fit(texts: np.ndarray, stems: np.ndarray, uses: np.ndarray, grades: np.ndarray, n_stems: int, penalty: float, rounds: int = 600):
    """Weights and thresholds of least penalised loss, by Adam over all texts at once."""
    top = int(grades.max())
    shares = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    first = -np.log(shares / (1 - shares))
    x = np.concatenate([np.zeros(n_stems), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    every = np.arange(len(grades))
    for i in range(1, rounds + 1):
        gaps = np.exp(x[n_stems + 1 :])
        thresholds = np.concatenate([[-np.inf], x[n_stems] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(texts, x[stems] * uses, minlength=len(grades))
        under = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -50, 50)))
        under[:, 0], under[:, -1] = 0, 1
        low, high = under[every, grades], under[every, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        by_text = (1 - high - low) / len(grades)
        by_threshold = np.bincount(grades + 1, -high * (1 - high) / chance, minlength=top + 2) + np.bincount(grades, low * (1 - low) / chance, minlength=top + 2)
        by_threshold = by_threshold[1:-1] / len(grades)
        from_end = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([np.bincount(stems, by_text[texts] * uses, minlength=n_stems) + penalty * x[:n_stems] / len(grades), from_end[:1], from_end[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x - 0.1 * mean / (1 - 0.9**i) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return x[:n_stems], x[n_stems] + np.concatenate([[0.0], np.cumsum(np.exp(x[n_stems + 1 :]))])


def fit_severity(
    labelled: DataFrame, sample_rows: int = 20_000, stems: int = 1_000, least_texts: int = 3, least_surplus: float = 2.0, penalty: float = 0.1
) -> SeverityModel:
    """Fits the model on ``labelled`` (text, grade from 0 for clean text upwards).

    At most ``stems`` stems are used. Each occurs in ``least_texts`` toxic texts or more, and its toxic texts
    exceed their expected number by at least ``least_surplus`` standard deviations.

    Rows without a grade are not used; null texts count as empty. With no labelled rows, or all of one
    kind, there is nothing to learn, and the model finds every text clean.
    """
    labelled = labelled.where("grade >= 0").select(F.col("text").cast("string").alias("text"), F.col("grade").cast("int").alias("grade"))
    chosen = CodeSet(_choose_stems(labelled, stems, least_texts, least_surplus))
    if not len(chosen.codes):
        return SeverityModel(chosen, np.zeros(0), np.array([50.0]))
    shared = labelled.sparkSession.sparkContext.broadcast(chosen)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems: list[list[int]] = [[] for _ in range(batch.num_rows)]
            uses: list[list[float]] = [[] for _ in range(batch.num_rows)]
            for part in split_words(text_column(batch, "text"), ALPHANUMERIC):
                for text, stem, use in zip(*_uses(part, shared.value), strict=True):
                    stems[part.first + text].append(int(stem))
                    uses[part.first + text].append(float(use))
            yield pa.RecordBatch.from_arrays(
                [batch["grade"], pa.array(stems, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.float64()))], ["grade", "stems", "uses"]
            )

    order = F.xxhash64("text", "grade")
    cut = labelled.select(order.alias("order")).orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]
    rows = labelled.where(order <= cut).mapInArrow(used, "grade int, stems array<int>, uses array<double>").limit(sample_rows).collect()
    texts = np.repeat(np.arange(len(rows)), [len(r["stems"]) for r in rows])
    stem = np.array([s for r in rows for s in r["stems"]], np.int64)
    use = np.array([u for r in rows for u in r["uses"]])
    grades = np.array([r["grade"] for r in rows])
    if not grades.any():
        return SeverityModel(chosen, np.zeros(len(chosen.codes)), np.array([50.0]))
    return SeverityModel(chosen, *_fit(texts, stem, use, grades, len(chosen.codes), penalty))


def grade_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Adds toxic_probability (of any grade above 0), severity (expected grade) and grade to ``documents``.

    ``documents`` needs ``text``; its other columns stay, but for those named like a result. Null and
    empty texts use no stem and are clean as far as the thresholds say. Every row is graded alone.
    """
    added = ["toxic_probability", "severity", "grade"]
    docs = packed(documents, *added)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for part in split_words(text_column(batch, "text"), ALPHANUMERIC):
                text, stem, use = _uses(part, shared.value.stems)
                np.add.at(score, part.first + text, shared.value.weights[stem] * use)
            steps = shared.value.steps(score)
            columns = [pa.array(steps[:, 0]), pa.array(steps.sum(axis=1)), pa.array((steps > 0.5).sum(axis=1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    graded = docs.mapInArrow(grade, extended(docs.schema, "toxic_probability double, severity double, grade int"))
    return graded.select(*unpacked(documents, *added), *added)
