"""A minimal acyclic transducer that maps frequent words to their token ids.

Words share prefixes and suffixes in one automaton of byte transitions.  Each transition
carries how many words sort before those behind it, so a walk sums up to the word's number,
which points at its ids.  The transducer is three flat arrays, saved as ``.npy`` files and
memory-mapped by every process that uses them.
"""

from __future__ import annotations

import os

import numpy as np

_END = 0


class Lexicon:
    def __init__(self, transitions: np.ndarray, offsets: np.ndarray, ids: np.ndarray):
        #: Rows of (state * 256 + byte, next state, words skipped), sorted by the first.
        self.transitions, self.offsets, self.ids = transitions, offsets, ids
        self.start = int(transitions[-1, 0]) >> 8 if len(transitions) else 0

    @classmethod
    def build(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        """Compile words without a zero byte; equal sets of endings become one state."""
        words = sorted(word + bytes([_END]) for word in entries)
        states: dict[tuple, int] = {(): 0}
        sizes = [1]

        def state(low: int, high: int, depth: int) -> int:
            if depth == len(words[low]):
                return 0
            edges = []
            while low < high:
                byte, end = words[low][depth], low + 1
                while end < high and words[end][depth] == byte:
                    end += 1
                edges.append((byte, state(low, end, depth + 1)))
                low = end
            key = tuple(edges)
            if key not in states:
                states[key] = len(states)
                sizes.append(sum(sizes[child] for _, child in edges))
            return states[key]

        if words:
            state(0, len(words), 0)
        rows = []
        for edges, number in states.items():
            skipped = 0
            for byte, child in edges:
                rows.append((number << 8 | byte, child, skipped))
                skipped += sizes[child]
        ids = [entries[word[:-1]] for word in words]
        return cls(
            np.array(rows, np.int64).reshape(-1, 3),
            np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64),
            np.array([i for x in ids for i in x], np.uint32),
        )

    def save(self, folder: str) -> list[str]:
        paths = []
        for name in ("transitions", "offsets", "ids"):
            paths.append(os.path.join(folder, f"{name}.npy"))
            np.save(paths[-1], getattr(self, name))
        return paths

    @classmethod
    def open(cls, paths: list[str]) -> Lexicon:
        return cls(*(np.load(path, mmap_mode="r") for path in paths))

    def lookup(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, -1 for words that are not in the lexicon; all are walked together."""
        found = np.full(len(words), -1, np.int64)
        if not len(self.transitions) or not words:
            return found
        text = np.frombuffer(b"".join(word + bytes([_END]) for word in words), np.uint8)
        lengths = np.array([len(word) + 1 for word in words])
        at, ends = np.cumsum(lengths) - lengths, np.cumsum(lengths) - 1
        lane, state, number = np.arange(len(words)), np.full(len(words), self.start), np.zeros(len(words), np.int64)
        keys = self.transitions[:, 0]
        while len(lane):
            key = state << 8 | text[at]
            edge = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[edge] == key
            lane, at, edge = lane[known], at[known], edge[known]
            state, number = self.transitions[edge, 1], number[known] + self.transitions[edge, 2]
            over = at == ends[lane]
            found[lane[over]] = number[over]
            lane, at, state, number = lane[~over], at[~over] + 1, state[~over], number[~over]
        return found

    def ids_of(self, number: int) -> np.ndarray:
        return self.ids[self.offsets[number] : self.offsets[number + 1]]
