"""What the text operators compute, one row and one pair at a time, to compare them with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def smallest_reachable(ids: list[int], linked: list[tuple[int, int]]) -> dict[int, int]:
    root = {i: i for i in ids}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i
    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def near_duplicates(docs: dict[int, str | None], size: int, percent: int) -> dict[int, tuple]:
    """doc: (set size, smallest reachable doc)."""
    sets = {}
    for doc, text in docs.items():
        w = words((text or "").translate(LOWER))
        sets[doc] = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    ids = sorted(sets)
    linked = []
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    linked.append((a, b))
    component = smallest_reachable(ids, linked)
    return {d: (len(sets[d]), component[d]) for d in ids}


def cut_passages(docs: dict[int, str | None], window: int) -> dict[int, tuple]:
    """doc: (words, words removed, digest of the rest)."""
    first: dict[tuple, int] = {}
    split = {d: words(t) for d, t in docs.items()}
    for d in sorted(split):
        for i in range(len(split[d]) - window + 1):
            first.setdefault(tuple(split[d][i:i + window]), d)
    out = {}
    for d, w in split.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()
    return out


def quality_counts(text: str | None) -> tuple:
    """(words, their characters, symbols, repeated lines, words in repeated five-word runs)."""
    w = words(text)
    runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    repeated = {k for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def unigram_scores(docs: dict[int, str | None], training: list[str | None]) -> dict[int, tuple]:
    """doc: (tokens, tokens that training has, tokens of training, log10 probability)."""
    def tokens(text: str | None) -> list[str | None]:
        return [*words((text or "").translate(LOWER)), None]
    count = Counter(t for text in training for t in tokens(text))
    n = sum(count.values())
    return {d: (len(t := tokens(text)), sum(count[x] > 0 for x in t), n,
                sum(math.log10((count[x] + 1) / (n + len(count) + 1)) for x in t)) for d, text in docs.items()}


def vector_links(vectors: dict[int, list | None], least: float) -> dict[int, tuple]:
    """vec: (links, smallest reachable vec)."""
    ids = sorted(vectors)
    usable = [i for i in ids if vectors[i] and all(x is not None and math.isfinite(x) for x in vectors[i]) and any(vectors[i])]
    links, linked = Counter(), []
    if usable:
        rows = np.array([vectors[i] for i in usable], np.float64)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        for k in range(0, len(rows), 1000):
            for a, b in zip(*np.nonzero(rows[k:k + 1000] @ rows.T >= least)):
                if a + k != b:
                    links[usable[a + k]] += 1
                    linked.append((usable[a + k], usable[b]))
    component = smallest_reachable(ids, linked)
    return {i: (links[i], component[i]) for i in ids}
