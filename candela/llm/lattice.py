"""Best and total scores over all ways to spell byte strings with the pieces of a vocabulary.

Pieces carry log-probabilities. A spelling is a path through the lattice of pieces that match
at each byte. Short strings (words) are solved many at a time, step by step over their
bytes. Long strings are cut into blocks at fixed places: for each number of bytes by which a
piece may reach into the block, and out of it, the block's best score forms a transfer matrix, and
such matrices combine associatively under maximum and plus. With sums of probabilities in place of the
maximum, they give the total score of all spellings.
"""

from __future__ import annotations

import functools

import numpy as np

from candela.llm.words import _power_tables, mix

BLOCK = 64
NEVER = np.float32(-1e30)
_BYTE = mix(np.arange(301, 557, dtype=np.uint64)) | np.uint64(1)


class Vocabulary:
    """Pieces with ids and scores; a single byte that is no piece itself has its own id."""

    def __init__(self, pieces: dict[bytes, tuple[int, float]], single: np.ndarray, penalty: float = 10.0):
        """``single`` has the ids of the 256 bytes, used where no piece matches."""
        self.given = pieces, single, penalty
        self.width = max(map(len, pieces))
        least = min(score for _, score in pieces.values()) - penalty
        self.byte_score = np.full(256, least, np.float32)
        self.byte_id = single.copy()
        self.spelled = {int(single[b]): bytes([b]) for b in range(256)}
        longer: dict[int, list[bytes]] = {}
        for piece, (number, score) in pieces.items():
            self.spelled[number] = piece
            if len(piece) == 1:
                self.byte_score[piece[0]], self.byte_id[piece[0]] = score, number
            else:
                longer.setdefault(len(piece), []).append(piece)
        self.tables = {}
        joined = np.ones(256, bool)
        for size, own in longer.items():
            data = np.frombuffer(b"".join(own), np.uint8)
            joined[data] = False
            keys = self._hash(data, np.arange(0, len(data), size), size)
            order = np.argsort(keys)
            bits = np.zeros(1 << 18, bool)
            bits[keys >> np.uint64(46)] = True
            scores = np.array([pieces[p][1] for p in own], np.float32)[order]
            ids = np.array([pieces[p][0] for p in own])[order]
            self.tables[size] = keys[order], scores, ids, bits
        #: Bytes that only ever stand alone, and whether a space can only begin a piece.
        self.alone = joined
        self.space_begins = not any(b" " in p.lstrip(b" ") for p in pieces)
        ids = sorted(self.spelled)
        self.bytes_of = np.frombuffer(b"".join(self.spelled[i] for i in ids), np.uint8)
        self.size_of = np.zeros(max(ids) + 2, np.int64)
        self.size_of[ids] = [len(self.spelled[i]) for i in ids]
        self.place_of = np.cumsum(self.size_of) - self.size_of

    def __reduce__(self):
        return Vocabulary, self.given

    @staticmethod
    def _hash(data: np.ndarray, starts: np.ndarray, size: int, sums: tuple | None = None) -> np.ndarray:
        total, inverse = sums or Vocabulary._sums(data)
        return mix((total[starts + size] - total[starts]) * inverse[starts])

    @staticmethod
    def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        power, inverse = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
        return total, inverse

    def scores(self, data: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Score of the piece of each size at each byte; ``left``: bytes up to the string's end."""
        out = np.full((self.width + 1, len(data)), NEVER, np.float32)
        out[1] = self.byte_score[data]
        sums, room = self._sums(data), np.arange(len(data))
        for size in range(2, self.width + 1):
            room = room[left[room] >= size]
            if size in self.tables and len(room):
                keys, scores, _, bits = self.tables[size]
                own = self._hash(data, room, size, sums)
                maybe = np.flatnonzero(bits[own >> np.uint64(46)])
                at = np.minimum(np.searchsorted(keys, own[maybe]), len(keys) - 1)
                hit = keys[at] == own[maybe]
                out[size, room[maybe[hit]]] = scores[at[hit]]
        return out

    def ids(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The id of the piece of the given size at each start."""
        out = self.byte_id[data[starts]].astype(np.int32) if len(starts) else np.zeros(0, np.int32)
        sums = self._sums(data)
        for size, (keys, _, ids, _) in self.tables.items():
            own = np.flatnonzero(sizes == size)
            if len(own):
                out[own] = ids[np.searchsorted(keys, self._hash(data, starts[own], size, sums))]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that pieces spell."""
        sizes = self.size_of[ids]
        shift = np.repeat(self.place_of[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.bytes_of[np.arange(len(shift)) + shift].tobytes()


def solve(vocabulary: Vocabulary, data: np.ndarray, at: np.ndarray, total: bool) -> tuple[np.ndarray, np.ndarray]:
    """Per string its score, and whether a piece of the best spelling begins at each byte.

    ``total`` adds up the probabilities of all spellings instead of taking the best one; there
    are no piece marks then.
    """
    sizes = np.diff(at)
    marks = np.zeros(len(data), bool)
    score = np.zeros(len(sizes), np.float64)
    if not len(data):
        return score, marks
    match = vocabulary.scores(data, np.repeat(at[1:], sizes) - np.arange(len(data)))
    order = np.argsort(-sizes, kind="stable")
    begin, ascending = at[:-1][order], -sizes[order]
    state = begin + order
    best = np.full(len(data) + len(sizes), float(NEVER), np.float64)
    back = np.zeros(len(best), np.uint8)
    best[state] = 0
    for p in range(1, int(sizes.max()) + 1):
        active = int(np.searchsorted(ascending, -p, "right"))
        own, text = state[:active] + p, begin[:active] + p
        now, step = best[own - 1] + match[1, text - 1], np.ones(active, np.uint8)
        for size in range(2, min(p, vocabulary.width) + 1):
            if size in vocabulary.tables:
                other = best[own - size] + match[size, text - size]
                if total:
                    now = np.logaddexp(now, other)
                else:
                    more = other > now
                    now[more], step[more] = other[more], size
        best[own], back[own] = now, step
    score[order] = best[state + sizes[order]]
    if not total:
        at_byte, at_state = begin + sizes[order], state + sizes[order]
        live = np.flatnonzero(sizes[order] > 0)
        while len(live):
            step = back[at_state[live]].astype(np.int64)
            at_byte[live] -= step
            at_state[live] -= step
            marks[at_byte[live]] = True
            live = live[at_byte[live] > begin[live]]
    return score, marks


def _blocks(vocabulary: Vocabulary, data: np.ndarray, ahead: int) -> tuple[np.ndarray, int]:
    """Scores by block, byte in the block and piece size; bytes beyond the end cost nothing."""
    n = len(data) - ahead
    blocks = max(1, -(-n // BLOCK))
    match = np.full((vocabulary.width + 1, blocks * BLOCK), NEVER, np.float32)
    match[:, :n] = vocabulary.scores(data, len(data) - np.arange(len(data)))[:, :n]
    match[1, n:] = 0
    return match.reshape(-1, blocks, BLOCK).transpose(1, 2, 0), blocks


def _forward(
    vocabulary: Vocabulary, match: np.ndarray, reach: np.ndarray, join: np.ufunc = np.maximum
) -> np.ndarray:
    """Fill ``reach`` (block, entry, byte): the joined score from an entry to each byte and beyond the end."""
    for p in range(BLOCK):
        for size in (1, *vocabulary.tables):
            other = reach[:, :, p] + match[:, p, size][:, None]
            join(reach[:, :, p + size], other, out=reach[:, :, p + size])
    return reach


def block_matrices(vocabulary: Vocabulary, match: np.ndarray) -> np.ndarray:
    """Transfer matrix of each block: best score by bytes reached into it and bytes reached out of it."""
    width = vocabulary.width
    reach = np.full((len(match), width, BLOCK + width), NEVER, np.float32)
    reach[:, np.arange(width), np.arange(width)] = 0
    return _forward(vocabulary, match, reach)[:, :, BLOCK:]


def total_score(vocabulary: Vocabulary, chunks: list[tuple[np.ndarray, int]]) -> float:
    """Total score of all spellings of a long string, given as chunks and the bytes of the next one in each."""
    width = vocabulary.width
    state = np.full(width, float(NEVER))
    state[0] = 0
    for data, ahead in chunks:
        match, blocks = _blocks(vocabulary, data, ahead)
        reach = np.full((blocks, width, BLOCK + width), float(NEVER))
        reach[:, np.arange(width), np.arange(width)] = 0
        for matrix in _forward(vocabulary, match, reach, np.logaddexp)[:, :, BLOCK:]:
            state = np.maximum(np.logaddexp.reduce(state[:, None] + matrix, axis=0), float(NEVER))
    return float(state[0])


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: the matrix of two stretches in a row."""
    return np.maximum((a[:, :, None] + b[None, :, :]).max(axis=1), NEVER)


def chunk_matrix(vocabulary: Vocabulary, data: np.ndarray, ahead: int) -> np.ndarray:
    """Transfer matrix of a chunk; its last ``ahead`` bytes belong to the next one.

    A chunk that another follows must be a whole number of blocks.
    """
    matrices = block_matrices(vocabulary, _blocks(vocabulary, data, ahead)[0])
    return functools.reduce(combine, matrices.astype(np.float64))


def route(matrices: list[np.ndarray], entry: int = 0, leave: int = 0) -> list[int]:
    """The entry state of each stretch on the best path, and last the state in which it leaves."""
    best, steps = np.full(len(matrices[0]), float(NEVER)), []
    best[entry] = 0
    for matrix in matrices:
        total = best[:, None] + matrix
        steps.append(total.argmax(axis=0))
        best = total.max(axis=0)
    states = [leave]
    for step in reversed(steps):
        states.append(int(step[states[-1]]))
    return states[::-1]


def chunk_marks(vocabulary: Vocabulary, data: np.ndarray, ahead: int, entry: int, leave: int) -> np.ndarray:
    """Where pieces begin in a chunk whose entry and leaving states are known, block by block at once."""
    match, blocks = _blocks(vocabulary, data, ahead)
    states = np.array(route(list(block_matrices(vocabulary, match).astype(np.float64)), entry, leave))
    width, row = vocabulary.width, np.arange(blocks)
    reach = np.full((blocks, 1, BLOCK + width), NEVER, np.float32)
    reach[row, 0, states[:-1]] = 0
    reach = _forward(vocabulary, match, reach)[:, 0]
    marks, place = np.zeros((blocks, BLOCK), bool), BLOCK + states[1:]
    live = row[place > states[:-1]]
    while len(live):
        step, best = np.zeros(len(live), np.int64), np.full(len(live), np.inf)
        for size in (1, *vocabulary.tables):
            from_ = place[live] - size
            good = (from_ >= states[live]) & (from_ < BLOCK)
            from_ = np.where(good, from_, 0)
            off = np.abs(reach[live, from_] + match[live, from_, size] - reach[live, place[live]])
            closer = good & (off < best)
            step[closer], best[closer] = size, off[closer]
        place[live] -= step
        marks[live, place[live]] = True
        live = live[place[live] > states[live]]
    return marks.reshape(-1)[: len(data) - ahead]
