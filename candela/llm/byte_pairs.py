"""Encode texts to the ids of a byte-level merge vocabulary and back, exactly as its tokenizer file says.

Texts are first cut into words by the kinds of their characters. The most frequent words of the corpus are encoded
once and compiled, with their ids, into a minimal automaton that every task maps into memory. The distinct words of
a batch walk through it together; words that it doesn't know are merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.automaton import Lexicon
from candela.llm.repeats import _BYTE
from candela.llm.tables import Stage, share_file
from candela.llm.words import hash_ranges, slices, spans, text_bytes
from candela.sources.landed import landed_table

MODEL = "byte_bpe_50k.json"
FREQUENT = 1 << 16

OTHER, LETTER, NUMBER, SPACE = range(4)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


@dataclass
class Merges:
    """A byte-level merge vocabulary: ids of bytes, the rank and id of each pair, and the bytes of each id.

    ``kinds`` tells whether a character is a letter, a number, white space or something else. ``whole`` are
    strings that are never cut, with their ids.
    """

    single: list[int]
    pairs: dict[tuple[int, int], tuple[int, int]]
    spelled: list[bytes]
    kinds: np.ndarray
    whole: dict[bytes, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | None = None) -> Merges:
        """Read a tokenizer file (default: ``MODEL`` in the folder that ``TOKENIZER_DIR`` names)."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        letters, vocabulary = _byte_letters(), model["model"]["vocab"]
        added = {a["content"]: a["id"] for a in model["added_tokens"]}
        spelled = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for text, i in vocabulary.items():
            spelled[i] = bytes(letters[c] for c in text)
        for text, i in added.items():
            spelled[i] = text.encode()
        pairs = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            pairs[vocabulary[a], vocabulary[b]] = rank, vocabulary[a + b]
        single = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        return cls(single, pairs, spelled, character_kinds(), {t.encode(): i for t, i in added.items()})

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the pair of lowest rank is joined, the first of equal ones first, until none is left."""
        ids = [self.single[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*self.pairs[p], k, *p) for k, p in enumerate(zip(ids, ids[1:])) if p in self.pairs]
        heap = [(rank, k, a, b, new) for rank, new, k, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, k, a, b, new = heapq.heappop(heap)
            n = after[k]
            if ids[k] != a or n >= len(ids) or ids[n] != b:
                continue
            ids[k], ids[n], after[k] = new, -1, after[n]
            if after[n] < len(ids):
                before[after[n]] = k
            for i, j in ((before[k], k), (k, after[k])):
                if i >= 0 and j < len(ids) and (ids[i], ids[j]) in self.pairs:
                    rank, made = self.pairs[ids[i], ids[j]]
                    heapq.heappush(heap, (rank, i, ids[i], ids[j], made))
        return [i for i in ids if i >= 0]

    @cached_property
    def _spelling(self) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(self.spelled), np.uint8)
        return data, np.concatenate([[0], np.cumsum([len(s) for s in self.spelled])])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that many ids spell, and where each one's begin."""
        return gather(*self._spelling, ids)


def gather(values: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``rows`` of ``values`` one after another, and where each begins."""
    sizes = at[rows + 1] - at[rows]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(out[-1]) + np.repeat(at[rows] - out[:-1], sizes)], out


def character_kinds() -> np.ndarray:
    """The kind of every character as the tokenizers library sees it, since versions of Unicode differ."""
    from tokenizers import Regex
    from tokenizers.normalizers import Replace, Sequence

    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    marks = {r"\p{L}": "a", r"\p{N}": "1", r"\s": " ", "[^a1 ]": "!"}
    marked = Sequence([Replace(Regex(p), mark) for p, mark in marks.items()]).normalize_str("".join(map(chr, points)))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for mark, kind in (("a", LETTER), ("1", NUMBER), (" ", SPACE)):
        kinds[points[np.frombuffer(marked.encode(), np.uint8) == ord(mark)]] = kind
    return kinds


def _byte_kinds(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 belongs to."""
    out = kinds[data & 0x7F]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        point = data[lead].astype(np.int64) & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
            out[lead[more] + k] = 0
        own = kinds[point]
        out[lead] = own
        for k in range(1, 4):
            out[lead[size > k] + k] = own[size > k]
    return out


def cut_words(data: np.ndarray, at: np.ndarray, merges: Merges) -> np.ndarray:
    """Where the words of many texts begin.

    A word is a run of letters, of numbers or of other characters, with the one blank before it; or
    white space up to the last character before such a run. An apostrophe and s, t, re, ve, m, ll or d after it are a word
    if the apostrophe doesn't follow a blank or belong to a longer run.
    """
    edges = np.unique(at[at < len(data)])
    inner = []
    if merges.whole:
        text = data.tobytes()
        for whole in merges.whole:
            k = text.find(whole)
            while k >= 0:
                if at[np.searchsorted(at, k, "right")] >= k + len(whole):
                    inner.append((k, k + len(whole)))
                k = text.find(whole, k + len(whole))
    kind = _byte_kinds(data, merges.kinds)
    for lo, hi in inner:
        kind[lo:hi] = OTHER
    edges = np.unique(np.concatenate([edges, [x for pair in inner for x in pair if x < len(data)]])).astype(np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[edges] = edge[-1] = True
    begin = edge[:-1].copy()
    begin[1:] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(begin)
    after = np.append(runs[1:], len(data))
    # White space before a run of something else gives its last character away.
    given = after[(kind[runs] == SPACE) & ~edge[after]] - 1
    while len(wide := np.flatnonzero((data[given] & 0xC0) == 0x80)):
        given[wide] -= 1
    begin[given] = True
    blank = given[data[given] == 0x20]
    begin[blank + 1] = False
    quote = runs[(data[runs] == 0x27) & (after == runs + 1) & begin[runs] & ~edge[after]]
    quote = quote[kind[quote + 1] == LETTER]
    one = data[quote + 1]
    end = np.append(data, 0)[quote + 2]
    end = np.where(edge[quote + 2], 0, end)
    short = np.isin(one, list(b"stmd"))
    long = np.zeros(len(one), bool)
    for a, b in (b"re", b"ve", b"ll"):
        long |= (one == a) & (end == b)
    for found, size in ((quote[short], 2), (quote[long], 3)):
        begin[found + 1] = False
        begin[found[found + size < len(data)] + size] = True
    return np.flatnonzero(begin)


def _distinct_words(column: pa.Array, merges: Merges) -> tuple:
    """Bytes, starts and ends of all words, where each text's begin, one example of each distinct word, and which each is."""
    data, at = text_bytes(column)
    starts = cut_words(data, at, merges) if len(data) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, one, kind = np.unique(hash_ranges(data, starts, ends, _BYTE), return_index=True, return_inverse=True)
    return data, starts, ends, np.searchsorted(starts, at), one, kind


def encode_texts(merges: Merges, lexicon: Lexicon, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text of a column, and where each text's begin."""
    data, starts, ends, first, one, kind = _distinct_words(column, merges)
    place = lexicon.find(data, starts[one], ends[one])
    known, new = place >= 0, np.flatnonzero(place < 0)
    text = data.tobytes()
    words = [text[i:j] for i, j in zip(starts[one[new]].tolist(), ends[one[new]].tolist())]
    made = [[merges.whole[w]] if w in merges.whole else merges.merge(w) for w in words]
    listed, listed_at = gather(lexicon.outputs, lexicon.at, place[known])
    ids = np.concatenate([listed, np.array([i for m in made for i in m], np.int64)])
    ids_at = np.concatenate([listed_at, listed_at[-1] + np.cumsum([len(m) for m in made], dtype=np.int64)])
    row = np.empty(len(one), np.int64)
    row[np.concatenate([np.flatnonzero(known), new])] = np.arange(len(one))
    out, out_at = gather(ids, ids_at, row[kind])
    return out, out_at[first]


def frequent_words(docs: DataFrame, merges: Merges, most: int = FREQUENT) -> list[bytes]:
    """Up to ``most`` words that are the most frequent over all texts of ``docs``.

    Counts are grouped into classes, eight for each doubling, and whole classes are taken while there is room. So no task sends
    more words than are used.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 22):
            data, starts, ends, _, one, kind = _distinct_words(batch.column("text"), merges)
            text, own = data.tobytes(), np.bincount(kind, minlength=len(one))
            words = [text[i:j] for i, j in zip(starts[one].tolist(), ends[one].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(own)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Long words are rare, and would make the list's size unbounded.
    counts = counts.where((F.octet_length("word") <= 64) & (F.col("n") > 1))
    counts = counts.select("word", F.floor(8 * F.log2("n")).cast("int").alias("often"))
    counts = Stage(docs.sparkSession, "frequent-words").keep(counts, "counts")
    room, least = most, 1 << 30
    for often, n in sorted(counts.groupBy("often").count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        least = often
    return [bytes(row.word) for row in counts.where(F.col("often") >= least).select("word").collect()]


def compile_lexicon(docs: DataFrame, merges: Merges, most: int = FREQUENT) -> str:
    """Share an automaton of the frequent words of ``docs`` with all tasks, and return the file's name."""
    lexicon = Lexicon.build({w: merges.merge(w) for w in frequent_words(docs, merges, most) if w not in merges.whole})
    return share_file(docs.sparkSession, "lexicon", lexicon.array.tobytes())


def encode(docs: DataFrame, merges: Merges, lexicon: str | None = None) -> DataFrame:
    """``doc_id`` and the ``ids`` of the text of every row of ``docs``; null and empty texts have none.

    ``lexicon`` names an automaton shared by :func:`compile_lexicon`, for use with many tables; by default one is made for ``docs``.
    It only saves time: the ids are the same with any. Other columns are ignored.
    """
    name = lexicon or compile_lexicon(docs, merges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(np.memmap(SparkFiles.get(name), np.int64, "r"))
        for batch in slices(batches, "text"):
            ids, at = encode_texts(merges, own, batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, merges: Merges) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they spell; no ids give an empty text, bytes that are no UTF-8 a replacement character."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            batch = batch.set_column(1, "ids", lists.fill_null([])) if lists.null_count else batch
            for i, j in spans(batch.column("ids").offsets.to_numpy(), 1 << 18):
                part = batch.slice(i, j - i)
                at = part.column("ids").offsets.to_numpy()
                data, ends = merges.decode(part.column("ids").values.to_numpy()[at[0] : at[-1]])
                whole, ends = data.tobytes(), ends[at - at[0]].tolist()
                texts = [whole[lo:hi].decode(errors="replace") for lo, hi in zip(ends, ends[1:])]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(
        run, "doc_id long, ids array<int>, text string"
    )


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Number of ids of every landed document, with digests of the ids and of the text that they decode to."""
    merges = Merges.load()
    out = decode(encode(landed_table(spark, root, "documents"), merges), merges)
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
