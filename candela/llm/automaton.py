"""A minimal acyclic automaton over words, whose paths number the words in order.

Words with a common beginning share its states, and so do words with a common ending. Every edge knows how
many words come before those that it leads to, so that the sum along a word's path is its place in the sorted list;
outputs are stored by place. The automaton is one array of whole numbers that is read in place, as a memory map.
"""

from __future__ import annotations

import numpy as np


def _minimal_states(words: list[bytes]) -> tuple[list[tuple[bool, tuple]], int]:
    """States as (whether a word ends there, edges of byte and state), and the first one's number; words are sorted.

    Only the path of the last word is open. What the next word leaves behind of it can't change any more, and is
    merged with an equal state if there is one.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, edges = path.pop()
            state = ends, tuple(edges)
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((last[len(path) - 1], known[state]))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path.extend([False, []] for _ in range(len(word) - shared))
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    return states, len(states) - 1


class Lexicon:
    """Words with a list of numbers each, in one array: sizes, edges by state and byte, ends, outputs."""

    def __init__(self, array: np.ndarray):
        self.array = array
        states, edges, words, self.start = (int(x) for x in array[:4])
        ends = np.cumsum([4, edges, edges, edges, states, words + 1])
        self.edge, self.to, self.skipped, self.final, self.at = (array[i:j] for i, j in zip(ends, ends[1:]))
        self.outputs = array[ends[-1] :]

    @classmethod
    def build(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        words = sorted(entries)
        states, start = _minimal_states(words)
        below = np.zeros(len(states), np.int64)
        edge, to, skipped = [], [], []
        # A state comes after all that it leads to.
        for s, (ends, edges) in enumerate(states):
            count = int(ends)
            for byte, target in edges:
                edge.append(s << 8 | byte)
                to.append(target)
                skipped.append(count)
                count += int(below[target])
            below[s] = count
        sizes = [len(entries[w]) for w in words]
        parts = [
            [len(states), len(edge), len(words), start], edge, to, skipped, [ends for ends, _ in states],
            np.concatenate([[0], np.cumsum(sizes)]), [x for w in words for x in entries[w]],
        ]
        return cls(np.concatenate([np.asarray(p, np.int64) for p in parts]))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word, given as a range of bytes, or -1; all words take a step at a time."""
        place = np.zeros(len(starts), np.int64)
        state = np.full(len(starts), self.start)
        left = np.flatnonzero(ends > starts)
        step = 0
        while len(left) and len(self.edge):
            sought = state[left] << 8 | data[starts[left] + step]
            found = np.minimum(np.searchsorted(self.edge, sought), len(self.edge) - 1)
            known = self.edge[found] == sought
            state[left[~known]] = -1
            left, found = left[known], found[known]
            place[left] += self.skipped[found]
            state[left] = self.to[found]
            step += 1
            left = left[ends[left] - starts[left] > step]
        good = state >= 0
        good[good] = self.final[state[good]] == 1
        return np.where(good, place, -1)
