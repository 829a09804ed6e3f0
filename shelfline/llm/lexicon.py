"""A lexicon of words with id lists as a minimal acyclic transducer in one file.

Words share their prefixes and their suffixes. Each arc holds how many words of
the lexicon come before those that go over it; summed along a word, that is the
word's number, which points to its ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _automaton(words: Sequence[bytes]) -> tuple[list[dict[int, int]], list[bool]]:
    """Arcs and finality of the minimal automaton of sorted distinct words; state 0 is the start."""
    arcs: list[dict[int, int]] = [{}]
    final = [False]
    known: dict[tuple, int] = {}
    path = [0]  # states of the last word

    def settle(depth: int) -> None:
        """Replace the states below `depth` by equal ones made before."""
        while len(path) > depth + 1:
            state = path.pop()
            same = known.setdefault((final[state], tuple(arcs[state].items())), state)
            if same != state:
                arcs[path[-1]][last[len(path) - 1]] = same

    last = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared)
        for byte in word[shared:]:
            arcs[path[-1]][byte] = len(arcs)
            path.append(len(arcs))
            arcs.append({})
            final.append(False)
        final[path[-1]] = True
        last = word
    settle(0)
    return arcs, final


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> bytes:
    """The file of a lexicon: sizes, then arcs by state and byte, then final states, then ids."""
    words = sorted(entries)
    arcs, final = _automaton(words)
    count = [-1] * len(arcs)
    stack = [0]
    while stack:  # words below each state, lower states first
        state = stack[-1]
        todo = [t for t in arcs[state].values() if count[t] < 0]
        if todo:
            stack.extend(todo)
        else:
            count[stack.pop()] = final[state] + sum(count[t] for t in arcs[state].values())
    keys, targets, skips = [], [], []
    for state, out in enumerate(arcs):
        if count[state] < 0:
            continue
        before = int(final[state])
        for byte, target in out.items():
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += count[target]
    ids = [np.asarray(entries[w], np.int32) for w in words]
    bounds = np.cumsum([0, *map(len, ids)])
    parts = [np.array(keys, np.int64), np.array(targets, np.int64), np.array(skips, np.int64),
             np.array(final, np.int64), bounds.astype(np.int64),
             np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int64)]
    return np.concatenate([np.array([len(p) for p in parts], np.int64), *parts]).tobytes()


class Lexicon:
    """A memory-mapped lexicon; workers on one machine share its pages."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.int64, mode="r").view(np.ndarray)
        edges = 6 + np.cumsum([0, *data[:6].tolist()])
        self.keys, self.targets, self.skips, self.final, self.bounds, self.ids = (
            data[a:b] for a, b in zip(edges[:-1], edges[1:]))

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's number, or -1."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(length) - length
        data = np.frombuffer(b"".join(words), np.uint8)
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        live = np.arange(len(words))
        for k in range(int(length.max(initial=0))):
            live = live[length[live] > k]
            if not len(live) or not len(self.keys):
                break
            key = state[live] << 8 | data[start[live] + k]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            state[live[~found]] = -1
            live, arc = live[found], arc[found]
            state[live] = self.targets[arc]
            number[live] += self.skips[arc]
        known = (state >= 0) & (self.final[np.maximum(state, 0)] == 1)
        if not len(self.keys):
            known &= length == 0
        return np.where(known, number, -1)
