"""Draw the documents that look most like a target text set, by importance resampling.

Each document is a bag of its runs of one to three words, hashed into ``BUCKETS`` buckets. A bucket's gain tells how
much more frequent it is in the target than in the corpus; the gains of all buckets are one array, which
every task holds, and a document's weight is the sum of the gains that its runs look up there. With Gumbel noise added, the
documents of highest score are a sample drawn by weight without replacement.

The last score that is drawn is found without sorting the corpus: a few random documents serve as pivots, one
pass counts exactly how many documents lie above, at and below each, and the search goes on between
the two pivots around the place that is sought. Only the documents drawn are then sorted and ranked.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import Stage, placed
from candela.llm.words import LOWER, hash_ranges, slices, split_words, text_bytes
from candela.sources.landed import landed_table

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
PIVOTS = 31

#: Everything in ASCII but digits and letters parts words.
_PARTS = np.zeros(256, bool)
_PARTS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

_SHIFTS: dict[int, np.ndarray] = {}


def _shift_table(size: int) -> np.ndarray:
    """What ``size`` more bytes do to a CRC-32, as a table for each of its four bytes.

    The checksum is linear: that of two strings in a row is the first one's, shifted by the length of the second, xor the
    second one's.
    """
    if size not in _SHIFTS:
        if len(_SHIFTS) > 4096:
            _SHIFTS.clear()
        zeros, none = bytes(size), zlib.crc32(bytes(size))
        bits = np.array([zlib.crc32(zeros, 1 << k) ^ none for k in range(32)], np.uint32)
        table = np.zeros((4, 256), np.uint32)
        for k in range(32):
            with_bit = np.arange(256) >> (k % 8) & 1 == 1
            table[k // 8, with_bit] ^= bits[k]
        _SHIFTS[size] = table
    return _SHIFTS[size]


def _joined(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of pairs of strings in a row, from both checksums and the second one's sizes."""
    sizes, kind = np.unique(size, return_inverse=True)
    tables = np.stack([_shift_table(int(s)) for s in sizes]) if len(sizes) else np.zeros((1, 4, 256), np.uint32)
    out = second.copy()
    for k in range(4):
        out ^= tables[kind, k, first >> np.uint32(8 * k) & np.uint32(255)]
    return out


def text_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of one to three words in a string column, and each text's number of words."""
    data, at = text_bytes(column)
    starts, ends, first = split_words(data, at, _PARTS)
    words = np.diff(first)
    _, one, kind = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
    low = LOWER[data].tobytes()
    own = [low[i:j] for i, j in zip(starts[one].tolist(), ends[one].tolist())]
    plain = np.array([zlib.crc32(w) for w in own], np.uint32)[kind] if own else np.zeros(0, np.uint32)
    spaced = np.array([zlib.crc32(b" " + w) for w in own], np.uint32)[kind] if own else plain
    text, size = np.repeat(np.arange(len(words)), words), ends - starts + 1
    runs, texts = [plain], [text]
    for k in range(1, LONGEST):
        if len(text) > k:
            within = text[k:] == text[:-k]
            runs.append(_joined(runs[-1][: len(text) - k], spaced[k:], size[k:]))
            # A run that leaves its text is kept until here, so that runs stay in step with words.
            texts.append(np.where(within, text[k:], -1))
    bucket, text = np.concatenate(runs), np.concatenate(texts)
    return (bucket[text >= 0] % np.uint32(BUCKETS)).astype(np.int64), text[text >= 0], words


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many runs of words each bucket holds, over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(text_buckets(batch.column("text"))[0], minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    # At most BUCKETS rows.
    for row in counts.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the corpus, rounded down."""
    corpus, target = corpus.astype(float), target.astype(float)
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight and noise) of every row of ``docs``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bucket, text, words = text_buckets(batch.column("text"))
            features = np.bincount(text, minlength=len(batch))
            # Sums of whole numbers below 2^53 are exact.
            weight = np.bincount(text, gains[bucket], minlength=len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    return rows.withColumn("score", F.col("weight") + noise)


def _key(score: Column, doc_id: Column) -> Column:
    """Sorts rows in the order of drawing: high scores first, then small ids, of which null is the smallest."""
    return F.struct((-score).alias("fall"), F.coalesce(doc_id, F.lit(-(1 << 63))).alias("id"))


def select_key(rows: DataFrame, k: int) -> Column:
    """The key of the ``k``-th row (from 1) of ``rows`` (``score``, ``doc_id``) in the order of drawing.

    Every round takes ``PIVOTS`` random rows between the bounds found so far and counts, exactly and in
    one pass, the rows before and at each. The row sought is at a pivot, or between two that are the next bounds.
    """
    rows = rows.select(_key(F.col("score"), F.col("doc_id")).alias("key"))
    between, turn = rows, 0
    while True:
        turn += 1
        drawn = between.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS)
        pivots = sorted({tuple(row.key) for row in drawn.collect()})
        pivots = [F.struct(F.lit(fall).alias("fall"), F.lit(i).alias("id")) for fall, i in pivots]
        before = [F.count_if(F.col("key") < p) for p in pivots]
        upto = [F.count_if(F.col("key") <= p) for p in pivots]
        counts = rows.agg(F.array(*before).alias("before"), F.array(*upto).alias("upto")).first()
        at = sum(n < k for n in counts.upto)
        if at < len(pivots) and counts.before[at] < k:
            return pivots[at]
        if at:
            between = between.where(F.col("key") > pivots[at - 1])
        if at < len(pivots):
            between = between.where(F.col("key") < pivots[at])


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, by likeness to the texts of ``target``.

    Returns every row of ``docs`` (``doc_id`` bigint, ``text``) with ``n_words``, ``n_features`` (runs of words), ``weight``,
    ``score`` and ``rank``: 1, 2, 3 and so on for those drawn, by falling score and then rising id, null for the others.
    Texts that are null or have no words weigh 0 and are never drawn. A null id counts as the smallest. Rows
    that share an id are drawn one by one. Other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "resampling")
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    scored = stage.keep(score_documents(docs, gains), "scored")
    enough = F.col("n_words") >= least_words
    able = scored.where(enough)
    k = percent * able.count() // 100
    nobody = F.lit(None).cast("long")
    if not k:
        return scored.withColumn("rank", nobody)
    upto_last = _key(F.col("score"), F.col("doc_id")) <= select_key(able, k)
    drawn = able.where(upto_last).withColumn("fall", -F.col("score"))
    drawn = placed(drawn, [], ["fall", "doc_id", "n_features"], stage, "drawn")
    # Several rows can have the last key; those beyond k stay undrawn.
    drawn = drawn.withColumn("rank", F.when(F.col("place") < k, F.col("place") + 1))
    others = scored.where(~(enough & upto_last)).withColumn("rank", nobody)
    return drawn.select(others.columns).unionByName(others)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every landed document's likeness to the ``benchmark`` texts, and the rank of those drawn."""
    out = resample(landed_table(spark, root, "documents"), landed_table(spark, root, "benchmark"))
    return out.select("doc_id", "n_features", "weight", "score", "rank")
