"""Text likelihood: the total probability of all ways to spell a text with subword pieces.

The pieces and their first scores come from an existing vocabulary. One pass over the training
texts counts how often each piece stands on the best spelling of a word, which makes the
pieces' probabilities. A word's probability adds up all of its spellings, by a forward recursion
in log space; a text's is the product over its words and an end symbol. A word-count model
with add-one smoothing is scored beside it for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.folds import in_fold
from candela.llm.lattice import Vocabulary, solve, total_score
from candela.llm.subwords import CHUNK, _chunks, _gather, _long_ids, load_vocabulary
from candela.llm.tables import Stage
from candela.llm.words import LOWER, hash_ranges, slices, split_words, text_bytes
from candela.sources.landed import landed_table

FREQUENT = 200_000
HELD = 4_000_000
LONGEST = 200
#: Cost of a step over all words, and of a word's own blocks, in bytes that are spelled in blocks.
STEP, OWN = 20, 750
END = np.uint64(0x1234567)


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words in lower case, each after a space, and where each begins."""
    bounds = np.stack([starts, ends], 1).reshape(-1)
    text, at = _gather(LOWER[data], bounds, np.arange(0, len(bounds), 2))
    text = np.insert(text, at[:-1], 32)
    return text, at + np.arange(len(at))


def _long(sizes: np.ndarray) -> np.ndarray:
    """Which words are better spelled in blocks than step by step with all others.

    There are as many steps as the longest of the other words has bytes, so a few very long words
    would be slow that way, but not many of similar length.
    """
    longest = np.append(np.sort(sizes)[::-1], 0)
    cost = STEP * longest + np.append(0, np.cumsum(longest[:-1] + OWN))
    return sizes > max(LONGEST, longest[np.argmin(cost)])


def word_scores(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-probability of each word, the total over all of its spellings."""
    long, out = _long(ends - starts), np.zeros(len(starts))
    out[~long] = solve(vocabulary, *_spelled(data, starts[~long], ends[~long]), total=True)[0]
    for k in np.flatnonzero(long):
        word = np.append(np.uint8(32), LOWER[data[starts[k] : ends[k]]])
        out[k] = total_score(vocabulary, _chunks(word, CHUNK, vocabulary.width))
    return out


def _add(total: tuple[np.ndarray, ...], keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([total[0], keys]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([total[1], values]), len(keys)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``seen``, over all texts and with one end symbol for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            starts, ends, _ = split_words(data, at)
            words, count = np.unique(hash_ranges(data, starts, ends), return_counts=True)
            total = _add(total, np.append(words, END), np.append(count, len(batch)))
            if len(total[0]) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(total[0].view(np.int64)), pa.array(total[1])], ["word", "seen"])
                total = total[0][:0], total[1][:0]
        yield pa.RecordBatch.from_arrays([pa.array(total[0].view(np.int64)), pa.array(total[1])], ["word", "seen"])

    return texts.select("text").mapInArrow(run, "word long, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))


def learn_pieces(texts: DataFrame, vocabulary: Vocabulary) -> tuple[Vocabulary, float]:
    """The vocabulary with natural log-probabilities from the best spellings of all words.

    Also returns the log-probability of the end symbol. Pieces never seen count as once seen.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.size_of), np.int64)
        for batch in slices(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            starts, ends, _ = split_words(data, at)
            _, first, count = np.unique(hash_ranges(data, starts, ends), return_index=True, return_counts=True)
            starts, ends = starts[first], ends[first]
            long = _long(ends - starts)
            for k in np.flatnonzero(long):
                ids = _long_ids(vocabulary, np.append(np.uint8(32), LOWER[data[starts[k] : ends[k]]]))
                total += count[k] * np.bincount(ids, minlength=len(total))
            text, text_at = _spelled(data, starts[~long], ends[~long])
            pieces = np.flatnonzero(solve(vocabulary, text, text_at, total=False)[1])
            ids = vocabulary.ids(text, pieces, np.diff(np.append(pieces, len(text))))
            weight = count[~long][np.searchsorted(text_at, pieces, "right") - 1]
            total += np.bincount(ids, weight, len(total)).astype(np.int64)
            total[-1] += len(batch)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(total[full])], ["id", "seen"])

    seen = np.ones(len(vocabulary.size_of))
    counted = texts.select("text").mapInArrow(run, "id int, seen long").groupBy("id").agg(F.sum("seen"))
    for number, count in counted.collect():
        seen[number] += count
    score = np.log(seen / seen.sum())
    pieces, single, _ = vocabulary.given
    learned = {p: (i, float(score[i])) for p, (i, _) in pieces.items()}
    for b in range(256):
        learned.setdefault(bytes([b]), (int(single[b]), float(score[single[b]])))
    return Vocabulary(learned, single), float(score[-1])


def score_texts(docs: DataFrame, training: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Log10 probability of each text of ``docs`` under models learned from ``training``.

    Both have ``text``, ``docs`` also ``doc_id``. Returns ``doc_id``, ``n_tokens`` (words and the
    end), ``n_known`` (those that training texts have), ``train_tokens``, ``base_score`` (the
    word-count model) and ``score`` (the pieces). Null and empty texts are an end symbol alone.

    Counts of the ``FREQUENT`` most frequent words go to every task, so that only rarer words
    are shuffled to meet their counts.
    """
    stage = Stage(docs.sparkSession, "likelihood")
    counts = stage.keep(count_words(training), "counts")
    size, kinds = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.orderBy(F.desc("seen"), "word").limit(FREQUENT).toArrow().sort_by("word").combine_chunks()
    known, seen = frequent.column("word").to_numpy(), frequent.column("seen").to_numpy()
    pieces, end = learn_pieces(training, vocabulary)
    base = np.log10(size + kinds + 1)
    every = len(known) == kinds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            starts, ends, first = split_words(data, at)
            words = hash_ranges(data, starts, ends)
            kind, one, which = np.unique(words, return_index=True, return_inverse=True)
            spelled = word_scores(pieces, data, starts[one], ends[one])
            kind = np.append(kind, END).view(np.int64)
            place = np.minimum(np.searchsorted(known, kind), max(len(known) - 1, 0))
            count = np.where(known[place] == kind, seen[place], 0) if len(known) else np.zeros(len(kind), np.int64)
            owner = np.repeat(np.arange(len(batch)), np.diff(first))
            total = np.bincount(owner, spelled[which], len(batch)) + end
            log = np.log10(count + 1)
            logs = np.bincount(owner, log[which], len(batch)) + log[-1]
            found = np.bincount(owner, count[which] > 0, len(batch)) + (count[-1] > 0)
            rare = np.flatnonzero((count[which] == 0) & (not every))
            order = np.lexsort([words[rare], owner[rare]])
            rare = rare[order]
            new = np.flatnonzero(
                np.append(True, (words[rare][1:] != words[rare][:-1]) | (owner[rare][1:] != owner[rare][:-1]))[: len(rare)]
            )
            times = np.diff(np.append(new, len(rare))).astype(np.int32)
            rare = rare[new]
            pairs = pa.StructArray.from_arrays([pa.array(words[rare].view(np.int64)), pa.array(times)], ["word", "times"])
            rare_at = np.searchsorted(owner[rare], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(first) + 1),
                    pa.array(found.astype(np.int64)),
                    pa.array(logs),
                    pa.array(total / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(rare_at), pairs),
                ],
                ["doc_id", "n_tokens", "found", "logs", "score", "rare"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(
        run,
        "doc_id long, n_tokens long, found long, logs double, score double, rare array<struct<word: long, times: int>>",
    )
    if every:
        scored = scored.select("*", F.lit(0).cast("long").alias("more"), F.lit(0.0).alias("more_logs"))
    else:
        scored = stage.keep(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
        rare = scored.select("row", F.inline("rare")).join(counts, "word")
        rare = rare.groupBy("row").agg(
            F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("seen") + 1)).alias("more_logs")
        )
        scored = scored.drop("rare").join(rare, "row", "left").na.fill(0, ["more", "more_logs"])
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("found") + F.col("more")).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * float(base)).alias("base_score"),
        "score",
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every landed document, learned from those outside the held-out seventh."""
    docs = landed_table(spark, root, "documents")
    scored = score_texts(docs, docs.where(~in_fold(7, 2)), load_vocabulary())
    return scored.select("doc_id", in_fold(7, 2).alias("held_out"), *scored.columns[1:])
