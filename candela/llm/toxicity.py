"""Toxic documents, learned from confirmed ones and unlabelled text.

Unlabelled text holds toxic documents too, so it can't stand for clean text. The risk estimator
uses the share of toxic documents to subtract their part from the risk on unlabelled text, and never
lets what remains go below zero, which would reward overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.folds import in_fold
from candela.llm.words import hash_ranges, slices, split_words, text_bytes
from candela.sources.landed import landed_table

CONFIRMED = 6000
UNLABELLED = 12000
BITS = 20
#: Words count whose shares in toxic and other texts differ by so many standard errors. Letting all words count
#: lowers the recall on held-out texts.
CLEAR = 5.0
STEPS = 400
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_sets(column: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of each text without marks around them, and where each text's begin.

    ``keep`` has a flag for each hash; others are left out.
    """
    data, at = text_bytes(column)
    starts, ends, first = split_words(data, at)
    letters = np.append(np.flatnonzero(LETTER[data]), len(data))
    begin = letters[np.searchsorted(letters, starts)]
    # A word of marks alone stays whole.
    starts = np.where(begin < ends, begin, starts)
    ends = np.where(begin < ends, letters[np.searchsorted(letters, ends) - 1] + 1, ends)
    words = (hash_ranges(data, starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    if keep is not None:
        owner, words = owner[keep[words]], words[keep[words]]
    both = np.unique((owner << BITS) | words)
    return both & ((1 << BITS) - 1), np.searchsorted(both >> BITS, np.arange(len(column) + 1))


def fit_non_negative(
    row: np.ndarray, column: np.ndarray, confirmed: np.ndarray, columns: int, prior: float, steps: int = STEPS
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model from confirmed (1) and unlabelled (0) rows.

    ``row`` and ``column`` have the places of the ones in a sparse matrix. Minimises
    ``prior * R+(confirmed) + max(0, R-(unlabelled) - prior * R-(confirmed))`` with the logistic
    loss; where the second part is negative, the step goes up instead.
    """
    yes = confirmed.astype(bool)
    share = np.where(yes, 1 / max(yes.sum(), 1), 1 / max((~yes).sum(), 1))
    weights, speed, size = np.zeros(columns + 1), np.zeros(columns + 1), np.zeros(columns + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], len(yes)) + weights[-1]
        chance, cost = 1 / (1 + np.exp(-margin)), np.logaddexp(0, margin)
        rest = (share * cost)[~yes].sum() - prior * (share * cost)[yes].sum()
        pull = np.where(yes, -prior * share * chance, share * chance)
        pull = np.where(yes, -prior * share * (1 - chance), 0) + pull if rest >= 0 else -pull
        slope = np.append(np.bincount(column, pull[row], columns), pull.sum()) + 1e-5 * np.append(weights[:-1], 0)
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score for every document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null). Learns from
    at most ``CONFIRMED`` toxic and ``UNLABELLED`` other documents outside the held-out fifth.
    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic) and ``predicted``. Null and
    empty texts get the score of a text without any known word.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~in_fold(5, 0)).select(F.col("doc_id").cast("long"), "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 0.999)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def some(ids: DataFrame, most: int) -> DataFrame:
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    toxic = some(known.where("toxic = 1").select("doc_id").distinct(), CONFIRMED)
    other = some(texts.where(~in_fold(5, 0)).select("doc_id").distinct(), UNLABELLED)
    sample = toxic.withColumn("confirmed", F.lit(1)).unionByName(other.withColumn("confirmed", F.lit(0)))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own, at = word_sets(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(own.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("confirmed"), lists], ["confirmed", "words"])

    table = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("confirmed", "text")
        .mapInArrow(words, "confirmed int, words array<int>")
        .toArrow()
        .combine_chunks()
    )
    keep, weight, intercept = np.zeros(1 << BITS, bool), np.zeros(1 << BITS), float(np.log(prior / (1 - prior)))
    if len(table):
        confirmed, lists = table.column("confirmed").to_numpy(), table.column("words").combine_chunks()
        column, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
        yes, no = (np.bincount(column[confirmed[row] == k], minlength=1 << BITS) for k in (1, 0))
        share_yes, share_no = yes / max(confirmed.sum(), 1), no / max((1 - confirmed).sum(), 1)
        pooled = (yes + no + 1) / len(table)
        error = np.sqrt(pooled * (1 - np.minimum(pooled, 0.999)))
        error *= np.sqrt(1 / max(confirmed.sum(), 1) + 1 / max((1 - confirmed).sum(), 1))
        keep = np.abs(share_yes - share_no) >= CLEAR * error
        place = np.cumsum(keep) - 1
        row, column = row[keep[column]], place[column[keep[column]]]
        learned, intercept = fit_non_negative(row, column, confirmed, int(keep.sum()), prior)
        weight[keep] = learned

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own, at = word_sets(batch.column("text"), keep)
            margin = np.bincount(np.repeat(np.arange(len(batch)), np.diff(at)), weight[own], len(batch)) + intercept
            chance = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every landed document."""
    return score_toxicity(landed_table(spark, root, "documents"), landed_table(spark, root, "labels"))
