"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over consecutive words that ignores some of them: two passages share the
seed's hash although the ignored words differ. The hashes of all benchmark items are looked up
in every document. Each hit puts the item beside the document, and the words around it are
compared one by one. The masks are chosen so that wherever the replaced words stand, up to the share
allowed, one of the masks fits between them: no such passage is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.words import _BASE, mix, slices, word_hashes
from candela.sources.landed import landed_table

SPAN = 13
EQUAL = 0.75
#: Masks by the number of words of an item, the last for all items of ``SPAN`` words and more.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("111", "1101", "1011"),
    5: ("111", "1101"),
    6: ("1111", "11011"),
    7: ("11111", "111011", "110111"),
    8: ("11011", "1111", "1100011"),
    9: ("111011", "1001111", "11010011", "111101"),
    10: ("111011", "11010011", "11111"),
    11: ("1111011", "110001111", "1101100011"),
    12: ("111011", "110100011", "11001011", "110111"),
    13: ("11010111", "1110010011", "111111", "11001010011", "1101100011", "110001010101"),
}
BLOCK_WORDS = 2_000_000
PLACES = 1 << 21

_FACTORS = [np.uint64(pow(_BASE, 5 * k + 3, 1 << 64)) for k in range(SPAN)]


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the mask laid on each run of words; runs may cross into the next text."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.zeros(n, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total += words[k : k + n] * _FACTORS[k]
    return mix(total)


class SeedIndex:
    """The seeds of some benchmark items, with a bit table that rejects most other hashes at once."""

    def __init__(self, items: np.ndarray, texts: pa.Array):
        self.items = items
        self.words, self.first = word_hashes(texts)
        self.masks = []
        sizes = np.minimum(np.diff(self.first), SPAN)
        present = np.unique(sizes[sizes > 0]).tolist()
        for mask in sorted({mask for size in present for mask in MASKS[size]}):
            seeds = _seeds(self.words, mask)
            place = np.arange(len(seeds))
            item = np.searchsorted(self.first, place, "right") - 1
            inside = place + len(mask) <= self.first[item + 1]
            inside &= np.isin(sizes[item], [size for size in present if mask in MASKS[size]])
            order = np.argsort(seeds[inside], kind="stable")
            seeds, place = seeds[inside][order], place[inside][order]
            bits = np.zeros(1 << 22, bool)
            bits[seeds >> np.uint64(42)] = True
            self.masks.append((mask, seeds, place, bits))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Pairs of a document word and an item word that begin equal seeds, one per alignment and item."""
        out = [np.zeros((0, 2), np.int64)]
        for mask, seeds, place, bits in self.masks:
            own = _seeds(words, mask)
            at = np.flatnonzero(bits[own >> np.uint64(42)])
            lo, hi = (np.searchsorted(seeds, own[at], side) for side in ("left", "right"))
            count = hi - lo
            which = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(lo, count)
            out.append(np.stack([np.repeat(at, count), place[which]], 1))
        return np.concatenate(out)

    def overlaps(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text number, item number, equal words and length of the best stretch of each verified hit."""
        hits = self.hits(words)
        text = np.searchsorted(first, hits[:, 0], "right") - 1
        item = np.searchsorted(self.first, hits[:, 1], "right") - 1
        shift = hits[:, 0] - hits[:, 1]
        text, item, shift = np.unique(np.stack([text, item, shift], 1), axis=0).T
        lo = np.maximum(self.first[item], first[text] - shift)
        size = np.minimum(self.first[item + 1], first[text + 1] - shift) - lo
        span = np.minimum(SPAN, self.first[item + 1] - self.first[item])
        fits = size >= span
        text, item, shift, lo, size, span = (x[fits] for x in (text, item, shift, lo, size, span))
        block = np.cumsum(size) // PLACES
        for cut in np.split(np.arange(len(size)), np.flatnonzero(np.diff(block)) + 1):
            at = np.concatenate([[0], np.cumsum(size[cut])]).astype(np.int64)
            own = np.repeat(cut, size[cut])
            place = np.arange(at[-1]) - np.repeat(at[:-1], size[cut])
            word = place + lo[own]
            equal = np.concatenate([[0], np.cumsum(self.words[word] == words[word + shift[own]])])
            begin = np.flatnonzero(place + span[own] <= size[own])
            stretch = equal[begin + span[own[begin]]] - equal[begin]
            found = np.unique(own[begin[stretch >= EQUAL * span[own[begin]]]])
            total = (equal[at[1:]] - equal[at[:-1]]).astype(np.int64)[found - cut[0]] if len(found) else found
            yield from zip(text[found].tolist(), item[found].tolist(), total.tolist(), size[found].tolist())


def seed_indexes(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes of all items of ``benchmark`` (``item_id``, ``text``), each of about ``BLOCK_WORDS`` words."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (5 * BLOCK_WORDS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        part = part.combine_chunks()
        texts = part.column("text").combine_chunks() if len(part) else pa.array([], pa.string())
        yield SeedIndex(part.column("item_id").to_numpy(), texts)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents quote, a row for each document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. A document quotes
    an item if, side by side, at least ``EQUAL`` of some ``SPAN`` words in a row are equal (of
    all words, for shorter items, so that an item of one word is quoted wherever that word stands).
    Returns ``doc_id``, ``item_id``, ``equal_words`` and ``aligned_words``. Null and empty texts quote
    nothing. The benchmark goes to the tasks in blocks, each held against all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for index in seed_indexes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                rows = list(index.overlaps(*word_hashes(batch.column("text"))))
                if rows:
                    text, item, equal, aligned = np.array(rows, np.int64).T
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(pa.array(text)),
                            pa.array(index.items[item]),
                            pa.array(equal),
                            pa.array(aligned),
                        ],
                        ["doc_id", "item_id", "equal_words", "aligned_words"],
                    )

        rows = texts.mapInArrow(search, "doc_id long, item_id long, equal_words long, aligned_words long")
        found = rows if found is None else found.unionByName(rows)
    best = F.max(F.struct("equal_words", "aligned_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that quote landed benchmark items, with the items."""
    return find_contamination(
        landed_table(spark, root, "documents"), landed_table(spark, root, "benchmark")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that quote a benchmark item; no text is shuffled."""
    schema = docs.schema
    for index in seed_indexes(landed_table(spark, root, "benchmark")):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                keep = np.ones(len(batch), bool)
                for text, *_ in index.overlaps(*word_hashes(batch.column("text"))):
                    keep[text] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, schema)
    return docs
