"""Language of a text: sparse multinomial logistic regression on character n-grams.

Runs of one to three characters are hashed and weighted by term frequency and inverse document
frequency. The weights follow the regularised leader with an elastic-net penalty, which leaves
most of them at exactly zero. Every language is learned from as many texts as the others, if it has
them, so that a rare one isn't lost in a sample. The languages' true shares come in afterwards, with a
temperature fitted on rows that the weights haven't seen, which makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.folds import in_fold
from candela.llm.words import slices
from candela.sources.landed import landed_table

SAMPLE = 6000
LEAST = 50
BITS = 16
ROUNDS = 3
UNKNOWN = "und"


def character_grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed runs of 1, 2 and 3 characters at every place, and where each text begins.

    Texts stand one after another with a space before, between and two after them.
    """
    parts = [" " + t.lower() for t in texts]
    at = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    code = np.frombuffer("".join([*parts, "  "]).encode("utf-32-le", "surrogatepass"), np.uint32)
    total, out = np.zeros(len(code) - 2, np.uint32), []
    for k in range(3):
        total = (total + code[k : len(code) - 2 + k] + np.uint32(k + 1)) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
        out.append((total >> np.uint32(32 - BITS)).astype(np.int32))
    return out, at


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    target: np.ndarray,
    classes: int,
    rate: float = 0.5,
    lasso: float = 0.02,
    ridge: float = 0.01,
) -> np.ndarray:
    """Weights (feature, class) from rows of (features, values), one update per row and round."""
    size = 1 << BITS
    lead, square = np.zeros((size, classes)), np.zeros((size, classes))

    def current(own: np.ndarray | slice) -> np.ndarray:
        z, n = lead[own], np.sqrt(square[own])
        return np.where(np.abs(z) > lasso, -(z - np.sign(z) * lasso) / ((1 + n) / rate + ridge), 0)

    random = np.random.default_rng(3)
    for _ in range(ROUNDS):
        for k in random.permutation(len(rows)):
            own, value = rows[k]
            weight = current(own)
            miss = softmax(value @ weight)
            miss[target[k]] -= 1
            slope = value[:, None] * miss
            more = square[own] + slope**2
            lead[own] += slope - (np.sqrt(more) - np.sqrt(square[own])) / rate * weight
            square[own] = more
    return current(slice(None))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def temperature(margins: np.ndarray, target: np.ndarray, prior: np.ndarray) -> float:
    """The divisor of the margins that makes the true classes likeliest.

    ``prior`` has by class the log of how much more common it is than in the rows.
    """
    if not len(target):
        return 1.0
    grid = np.exp(np.linspace(-3, 3, 121))
    row, weight = np.arange(len(target)), np.exp(prior - prior.max())[target]
    loss = [-(weight * np.log(softmax(margins / t + prior)[row, target] + 1e-12)).sum() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each hashed run stands, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(1 << BITS, np.int64), 0
        for batch in slices(batches, "text", 1 << 19):
            grams, at = character_grams(batch.column("text").to_pylist())
            for i, j in zip(at, at[1:]):
                seen = np.zeros(1 << BITS, bool)
                for own in grams:
                    seen[own[i:j]] = True
                total += seen
            count += len(batch)
        full = np.append(np.flatnonzero(total), -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), pa.array(np.append(total[full[:-1]], count))], ["gram", "seen"]
        )

    out, count = np.zeros(1 << BITS), 0
    for gram, seen in texts.select("text").mapInArrow(run, "gram int, seen long").groupBy("gram").agg(F.sum("seen")).collect():
        if gram < 0:
            count = seen
        else:
            out[gram] = seen
    return out, count


def _sample(training: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Equally many texts of each language, or all where there are fewer, and the number of texts by language.

    A first draw by hash leaves few more texts than are needed; only those are ranked.
    """
    counts = dict(training.groupBy("lang").count().collect())
    quota = max(LEAST, SAMPLE // max(len(counts), 1))
    rates = [(lang, min(1.0, (1.2 * quota + 50) / n)) for lang, n in counts.items()]
    rates = training.sparkSession.createDataFrame(rates, "lang string, rate double")
    draw = F.xxhash64("doc_id", "text")
    drawn = training.select("lang", "text", draw.alias("draw")).join(F.broadcast(rates), "lang")
    drawn = drawn.where(F.pmod("draw", F.lit(1 << 30)) < F.col("rate") * (1 << 30))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return drawn.withColumn("rank", rank).where(F.col("rank") <= quota).select("lang", "text", "rank"), counts


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The language of each text of ``docs``, by the values of ``lang`` in ``training``.

    ``docs`` has ``doc_id`` and ``text``, ``training`` also ``lang``; rows without text or language teach
    nothing. Document frequencies and the languages' shares count all training texts, weights are fitted to
    about ``SAMPLE`` of them, at least ``LEAST`` of each language that has so many. Returns ``doc_id``, ``lang_pred`` and ``score``, its probability. Texts
    that are null or have no letter get ``und`` with score 0.
    """
    training = training.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    seen, count = _document_frequencies(training)
    rarity = np.log((count + 1) / (seen + 1)) + 0.1
    sample, counts = _sample(training)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            grams, at = character_grams(batch.column("text").to_pylist())
            own = [np.unique(np.concatenate([g[i:j] for g in grams]), return_counts=True) for i, j in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang"),
                    batch.column("rank"),
                    pa.array([k for k, _ in own], pa.list_(pa.int32())),
                    pa.array([n / n.sum() for _, n in own], pa.list_(pa.float64())),
                ],
                ["lang", "rank", "grams", "share"],
            )

    table = sample.mapInArrow(
        measure, "lang string, rank int, grams array<int>, share array<double>"
    ).toArrow().combine_chunks()
    spoken = table.column("lang").to_pylist()
    names = sorted(set(spoken))
    weights, heat, prior = np.zeros((1 << BITS, max(len(names), 1))), 1.0, np.zeros(max(len(names), 1))
    if names:
        grams, share = table.column("grams").combine_chunks(), table.column("share").combine_chunks()
        at, grams, share = np.append(0, np.cumsum(grams.value_lengths())), grams.flatten().to_numpy(), share.flatten().to_numpy()
        value = 10 * share * rarity[grams]
        rows = [(grams[i:j], value[i:j]) for i, j in zip(at, at[1:])]
        target = np.array([names.index(s) for s in spoken])
        prior = np.log([counts[name] for name in names]) - np.log(np.bincount(target))
        apart = table.column("rank").to_numpy() % 5 == 0
        weights = follow_the_leader([r for r, a in zip(rows, apart) if not a], target[~apart], len(names))
        margins = np.array([v @ weights[k] for (k, v), a in zip(rows, apart) if a]).reshape(-1, len(names))
        heat = temperature(margins, target[apart], prior)
    table = (10 * rarity[:, None] * weights / heat).astype(np.float32).T.copy()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            grams, at = character_grams(texts)
            margins = np.stack(
                [sum(np.add.reduceat(own[g], at[:-1], dtype=np.float64) for g in grams) for own in table], 1
            ) / (3 * np.diff(at))[:, None]
            chance = softmax(margins + prior)
            best = chance.argmax(1)
            clear = [bool(names) and any(map(str.isalpha, t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([names[b] if c else UNKNOWN for b, c in zip(best, clear)], pa.string()),
                    pa.array(np.where(clear, chance.max(1), 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every landed document, learned from those outside the held-out quarter."""
    docs = landed_table(spark, root, "documents")
    found = identify_languages(docs, docs.where(~in_fold(4, 2)))
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")
