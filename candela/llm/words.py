"""Words and word shingles of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Words are known by
64-bit hashes. Texts that are null count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C17
_powers = np.ones(0, np.uint64), np.ones(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(LOWER.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, text after text, and where each text starts (and the end)."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        for i, j in spans(text_bytes(batch.column(column))[1], limit):
            yield batch.slice(i, j - i)


def spans(at: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """First and end row of groups of rows that hold at most ``limit`` values, or of one row; ``at`` tells where each row's begin."""
    i = 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield i, j
        i = j


def split_words(
    data: np.ndarray, at: np.ndarray, blank: np.ndarray = BLANK
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text; ``blank`` bytes part words."""
    word = ~blank[data]
    begin, last = word.copy(), word.copy()
    begin[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = at[:-1][at[1:] > at[:-1]]
    begin[full] = word[full]
    full = at[1:][at[1:] > at[:-1]] - 1
    last[full] = word[full]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, _STEP) + 1, base, np.uint64)
            table[0] = 1
            made.append(np.cumprod(table, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray = _CODE
) -> np.ndarray:
    """Hash of each byte range; the ranges are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _STEP, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        power, inverse = _power_tables(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(code[data[lo:hi]] * power[: hi - lo], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the number of the first word of each text."""
    data, at = text_bytes(column)
    starts, ends, first = split_words(data, at)
    return hash_ranges(data, starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` words in a row, and the number of each text's first one.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    total = np.zeros(len(words), np.uint64)
    counts = np.diff(first)
    for k in range(size):
        factor = np.uint64(pow(_BASE, 3 * k + 1, 1 << 64))
        n = len(words) - k
        if n > 0:
            total[:n] += words[k:] * factor
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    start = np.concatenate([[0], np.cumsum(made)])
    pick = np.arange(start[-1]) + np.repeat(first[:-1] - start[:-1], made)
    out = total[pick]
    short = np.flatnonzero((counts > 0) & (counts < size))
    own = counts[short].astype(np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        own[more] = own[more] * np.uint64(_BASE) + words[first[:-1][short[more]] + k]
    out[start[:-1][short]] = own
    return mix(out), start


def distinct(values: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and where each text's begin."""
    out = [np.unique(values[start[d] : start[d + 1]]) for d in range(len(start) - 1)]
    at = np.concatenate([[0], np.cumsum([len(x) for x in out], dtype=np.int64)]).astype(np.int64)
    return (np.concatenate(out) if out else values[:0]), at
