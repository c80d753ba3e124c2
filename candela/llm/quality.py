"""Document quality: kernel ridge regression on text statistics, calibrated to probabilities.

Each text becomes a few statistics of its characters, words and lines. Random Fourier features
turn them into a vector whose inner products approximate a Gaussian kernel, so that a
linear fit is a kernel fit. The fit needs only the sums of products of these vectors; every task
adds up its own rows and Spark adds up the tasks. Isotonic regression then maps raw
scores to the share of good documents among rows with such scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.folds import in_fold
from candela.llm.tables import Stage
from candela.llm.words import hash_ranges, shingles, slices, split_words, text_bytes
from candela.sources.landed import landed_table

FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000
ACCEPT = 0.3

STATISTICS = [
    "log_bytes",
    "upper",
    "digit",
    "mark",
    "bar",
    "not_ascii",
    "line_feed",
    "word_bytes",
    "word_bytes_spread",
    "no_letter_words",
    "distinct_words",
    "same_as_before",
    "distinct_pairs",
    "top_word",
    "line_words",
    "distinct_lines",
]


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_UPPER, _DIGIT = _table(range(65, 91)), _table(range(48, 58))
_MARK = _table(b"!\"#$%&*+/<=>?@[\\]^_{}~")
_LETTER = _table([*range(65, 91), *range(97, 123), *range(128, 256)])


def text_statistics(column: pa.Array) -> np.ndarray:
    """``STATISTICS`` of each text, mostly shares from 0 to 1; all 0 for null and empty ones."""
    data, at = text_bytes(column)
    n, sizes = len(at) - 1, np.diff(at)
    out = np.zeros((n, len(STATISTICS)))

    def share(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)

    out[:, 0] = np.log1p(sizes) / 10
    for k, table in enumerate((_UPPER, _DIGIT, _MARK, _table(b"|"), _table(range(128, 256)), _table(b"\n")), 1):
        out[:, k] = share(table[data], at)
    starts, ends, first = split_words(data, at)
    words, length = hash_ranges(data, starts, ends), np.minimum(ends - starts, 50)
    out[:, 7] = share(length, first) / 10
    out[:, 8] = np.sqrt(np.maximum(share(length**2, first) - 100 * out[:, 7] ** 2, 0)) / 10
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    out[:, 9] = share(letters[ends] == letters[starts], first)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[first[:-1][np.diff(first) > 0]] = False
    out[:, 11] = share(same, first)
    pairs, pair_at = shingles(words, first, 2)
    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([at[:-1][sizes > 0], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    lines, line_at = hash_ranges(data, line_start, line_end), np.searchsorted(line_start, at)
    for d in np.flatnonzero(np.diff(first)):
        count = np.unique(words[first[d] : first[d + 1]], return_counts=True)[1]
        total = first[d + 1] - first[d]
        out[d, 10], out[d, 13] = len(count) / total, count.max() / total
        out[d, 12] = len(np.unique(pairs[pair_at[d] : pair_at[d + 1]])) / (pair_at[d + 1] - pair_at[d])
        own = lines[line_at[d] : line_at[d + 1]]
        out[d, 14], out[d, 15] = np.log1p(total / len(own)) / 5, len(np.unique(own)) / len(own)
    return out


@dataclass
class QualityModel:
    """Everything that a score needs: a few hundred numbers."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.spread) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.knots, self.chances)


def fourier_features(x: np.ndarray, features: int = FEATURES, width: float = WIDTH) -> np.ndarray:
    """Vectors whose inner products approximate exp(-|x - y|^2 / (2 width^2)), and a constant."""
    random = np.random.default_rng(7)
    direction = random.normal(size=(x.shape[1], features)) / width
    shift = random.uniform(0, 2 * np.pi, features)
    return np.hstack([np.sqrt(2 / features) * np.cos(x @ direction + shift), np.ones((len(x), 1))])


def isotonic(scores: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising fit to smoothed shares of good rows at ascending scores, by pooling violators."""

    def chance(block: list[float]) -> float:
        return (block[1] + 0.5) / (block[2] + 1)

    blocks: list[list[float]] = []
    for s, g, n in zip(scores, good, count):
        blocks.append([s * n, g, n])
        while len(blocks) > 1 and chance(blocks[-2]) >= chance(blocks[-1]):
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([chance(b) for b in blocks])


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit to rows of ``statistics`` and ``quality`` (0 or 1). Without any, every score is 0.5."""
    wide = labelled.select(
        F.count(F.lit(1)).alias("n"),
        *(F.avg(F.col("statistics")[k]) for k in range(len(STATISTICS))),
        *(F.stddev_pop(F.col("statistics")[k]) for k in range(len(STATISTICS))),
    ).first()
    k = len(STATISTICS)
    if not wide["n"]:
        one = np.ones(k)
        return QualityModel(one, one, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, spread = np.array(wide[1 : k + 1]), np.maximum(np.array(wide[k + 1 :]), 1e-3)
    size = FEATURES + 2

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = fourier_features((_vectors(batch) - mean) / spread)
            x = np.hstack([x, batch.column("quality").to_numpy()[:, None].astype(float)])
            total += x.T @ x
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array((i * size + j).astype(np.int32)), pa.array(total[i, j])], ["cell", "value"]
        )

    sums = np.zeros(size * size)
    for cell, value in (
        labelled.select("statistics", "quality")
        .mapInArrow(products, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .collect()
    ):
        sums[cell] = value
    sums = sums.reshape(size, size)
    sums = sums + np.triu(sums, 1).T
    inner, target = sums[:-1, :-1], sums[:-1, -1]
    weights = np.linalg.solve(inner + RIDGE * wide["n"] / FEATURES * np.eye(size - 1), target)
    model = QualityModel(mean, spread, weights, np.zeros(1), np.zeros(1))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, count = np.zeros(BINS + 1), np.zeros(BINS + 1)
        for batch in batches:
            place = np.rint((np.clip(model.raw(_vectors(batch)), -0.5, 1.5) + 0.5) / 2 * BINS).astype(int)
            np.add.at(good, place, batch.column("quality").to_numpy())
            np.add.at(count, place, 1)
        full = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), pa.array(good[full]), pa.array(count[full])],
            ["bin", "good", "count"],
        )

    table = (
        labelled.select("statistics", "quality")
        .mapInArrow(binned, "bin int, good double, count double")
        .groupBy("bin")
        .agg(F.sum("good"), F.sum("count"))
        .orderBy("bin")
        .collect()
    )
    place, good, count = np.array([tuple(r) for r in table], float).T
    model.knots, model.chances = isotonic(place / BINS * 2 - 0.5, good, count)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[QualityModel, DataFrame]:
    """A model of all labelled documents outside the held-out fifth, and every document's statistics."""
    stage = Stage(docs.sparkSession, "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = text_statistics(batch.column("text")).astype(np.float32)
            at = pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(x.reshape(-1)))],
                ["doc_id", "statistics"],
            )

    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, statistics array<float>"
    )
    measured = stage.keep(measured, "statistics")
    known = labels.where(F.col("quality").isin(0, 1) & ~in_fold(5, 0)).select("doc_id", "quality")
    return fit_quality(stage.keep(measured.join(known.distinct(), "doc_id"), "labelled")), measured


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A quality score for every document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null).
    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``. Null and
    empty texts are scored like any other, by statistics that are all 0.
    """
    model, measured = learn_quality(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(_vectors(batch)))], ["doc_id", "score"]
            )

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every landed document."""
    return score_quality(landed_table(spark, root, "documents"), landed_table(spark, root, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those whose predicted quality is poor.

    The model goes to the documents, so that no text is shuffled.
    """
    model, _ = learn_quality(docs, landed_table(spark, root, "labels"))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            statistics = text_statistics(batch.column("text")).astype(np.float32)
            yield batch.filter(pa.array(model.score(statistics) >= ACCEPT))

    return docs.mapInArrow(good, docs.schema)
