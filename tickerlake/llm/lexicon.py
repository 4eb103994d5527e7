"""A minimal acyclic transducer from words to token ids.

Words are compiled into an automaton in which equal endings share their states.
Every edge knows how many accepted words come before those behind it, so the
sum along a word's path is the word's number, and the number finds the word's
ids on one output tape. The whole transducer is one array of numbers in a file,
which readers map into memory: all workers of a machine share the same pages.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tickerlake.llm.tables import ragged


def _prefix(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def compile_words(words: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer of ``words`` (no empty word) as one array."""
    spelled = sorted(words)
    # A state is (accepts, ((byte, state), ...)); equal ones are kept once.
    states: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
    open_edges: list[list[tuple[int, int]]] = [[]]
    accepts = [False]

    def close(depth: int, word: bytes) -> None:
        while len(open_edges) > depth + 1:
            state = (accepts.pop(), tuple(open_edges.pop()))
            number = states.setdefault(state, len(states))
            open_edges[-1].append((word[len(open_edges) - 1], number))

    for before, word in pairwise([b"", *spelled]):
        close(_prefix(before, word), before)
        while len(open_edges) <= len(word):
            open_edges.append([])
            accepts.append(False)
        accepts[-1] = True
    close(0, spelled[-1] if spelled else b"")
    root = states.setdefault((accepts[0], tuple(open_edges[0])), len(states))

    below = np.zeros(len(states), np.int64)  # accepted words from each state on
    edges = []
    for (final, targets), number in states.items():  # targets were numbered before
        count = int(final)
        for byte, target in targets:
            edges.append((number << 8 | byte, target, count))
            count += below[target]
        below[number] = count
    table = np.array(sorted(edges), np.int64).reshape(-1, 3)
    outputs = [words[w] for w in spelled]
    ends = np.cumsum([0, *map(len, outputs)])
    tape = np.array([i for ids in outputs for i in ids], np.int64)
    return np.concatenate([[root, len(states), len(table), len(spelled)],
                           [final for final, _ in states], *table.T, ends, tape]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled transducer."""

    def __init__(self, array: np.ndarray):
        array = np.asarray(array)  # still mapped, without the cost of numpy.memmap objects
        self.root, states, edges, words = map(int, array[:4])
        parts = np.cumsum([4, states, edges, edges, edges, words + 1])
        self.final, self.keys, self.targets, self.skipped, self.ends = (
            array[a:b] for a, b in pairwise(parts))
        self.tape = array[parts[-1]:]

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words take a step at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        found = np.full(len(words), -1)
        at = np.flatnonzero(sizes > 0)
        state, number = np.full(len(at), self.root), np.zeros(len(at), np.int64)
        depth = 0
        while len(at) and len(self.keys):
            key = state << 8 | text[starts[at] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            at, edge = at[on], edge[on]
            state, number = self.targets[edge], number[on] + self.skipped[edge]
            depth += 1
            ended = sizes[at] == depth
            accepted = ended & (self.final[state] == 1)
            found[at[accepted]] = number[accepted]
            at, state, number = at[~ended], state[~ended], number[~ended]
        return found

    def ids(self, numbers: np.ndarray) -> list[bytes]:
        """The ids of words by their numbers, as int32 bytes each."""
        starts = self.ends[numbers]
        sizes = self.ends[numbers + 1] - starts
        joined = self.tape[ragged(starts, sizes)].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(sizes)).tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]
