"""Variable-order byte models: one context tree shared by several classes.

A node of the tree stands for the bytes just before a symbol, read backwards.
Every class has its own symbol counts in every node, and a symbol unseen in a
context escapes to the next shorter one (method C of prediction by partial
matching, with the symbols already ruled out excluded).  After fitting, the
statistics are frozen into one table of code lengths in bits per class, so
scoring a text is a few table look-ups per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes scored at a time; bounds the memory of a call whatever the texts' lengths.
CHUNK = 1 << 19


@dataclass
class ContextTree:
    labels: list[str]
    order: int
    symbols: np.ndarray        # byte -> symbol; 0 separates texts and costs nothing
    steps: list[np.ndarray]    # for each order: node * width + symbol -> longer context
    costs: np.ndarray          # class, node * width + symbol -> bits

    @property
    def width(self) -> int:
        return int(self.symbols.max()) + 1

    def _positions(self, stream: np.ndarray) -> np.ndarray:
        """For each symbol from ``order`` on, its place in the cost tables."""
        node = np.zeros(len(stream) - self.order, dtype=np.int32)
        for back, step in enumerate(self.steps, 1):
            node = step[node * self.width + stream[self.order - back:len(stream) - back]]
        return node * self.width + stream[self.order:]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each class needs for each text: an array of texts x classes."""
        out = np.zeros((len(texts), len(self.labels)))
        if not texts:
            return out
        gap = b"\0" * self.order
        stream = np.frombuffer(gap + gap.join([b"", *texts]), dtype=np.uint8)
        # Text i begins with its separator, so that no text's range is empty.
        starts = np.cumsum([0, *(len(t) + self.order for t in texts[:-1])])
        for lo in range(0, len(stream) - self.order, CHUNK):
            at = self._positions(self.symbols[stream[lo:lo + CHUNK + self.order]])
            first = np.searchsorted(starts, lo, side="right") - 1
            last = np.searchsorted(starts, lo + len(at), side="left")
            cuts = np.maximum(starts[first:last] - lo, 0)
            for k in range(len(self.labels)):
                out[first:last, k] += np.add.reduceat(self.costs[k].take(at), cuts, dtype=np.float64)
        return out


def _bits(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of each symbol (columns) in each context (rows), given those of the shorter contexts."""
    total = counts.sum(axis=1, keepdims=True)
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    left = np.where(counts > 0, 0, shorter)
    rest = left.sum(axis=1, keepdims=True)
    escape = np.where(rest > 0, kinds / np.maximum(total + kinds, 1), 0)
    seen = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(total > 0, seen + escape * left / np.where(rest > 0, rest, 1), shorter)


def tally(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of ``texts`` and how often each occurs.

    A gram is a number: the lowest byte is a symbol, the next ones are up to
    ``order`` (6 at most) bytes before it, the nearest first.  Symbol 0 is the
    end of a text; contexts do not reach over it.
    """
    gap = b"\0" * order
    stream = np.frombuffer(gap + gap.join([*texts, b""]), dtype=np.uint8)
    found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo in range(0, len(stream) - order, CHUNK):
        part = stream[lo:lo + CHUNK + order].astype(np.int64)
        grams, inside = part[order:].copy(), np.ones(len(part) - order, dtype=bool)
        for back in range(1, order + 1):
            before = part[order - back:len(part) - back]
            inside &= before > 0
            grams |= np.where(inside, before, 0) << (8 * back)
        for into, values in zip((found, times), np.unique(grams, return_counts=True)):
            into.append(values)
    grams, at = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(at, np.concatenate(times), len(grams)).astype(np.int64)


def nearest(grams: np.ndarray, back: int) -> np.ndarray:
    """The grams with only the ``back`` nearest bytes of their contexts."""
    return grams & ((1 << (8 * (back + 1))) - 1)


def within(grams: np.ndarray, contexts: np.ndarray, order: int) -> np.ndarray:
    """The grams with their contexts shortened until they are among ``contexts``."""
    for back in range(order, 0, -1):
        grams = np.where(np.isin(grams >> 8, contexts), grams, nearest(grams, back - 1))
    return grams


def of_counts(labels: list[str], order: int, grams: np.ndarray, counts: np.ndarray, least: int) -> ContextTree:
    """The tree of counted grams (see ``tally``); ``counts`` has a row for each of ``labels``.

    ``least`` is how often a context must occur, over all classes, to get a node.
    """
    known = np.union1d(grams & 255, [0])
    # Symbol 1 stands for every byte that no text has.
    symbols = np.ones(256, dtype=np.int32)
    symbols[known] = np.where(known > 0, np.arange(len(known)) + 1, 0)
    width = len(known) + 1
    uniform = np.full((1, width), 1 / (width - 1))
    uniform[:, 0] = 0
    tables, steps = [[] for _ in labels], []
    contexts, first, n = np.zeros(1, np.int64), 0, 1  # the nodes of the last order, from `first` on
    for back in range(order + 1):
        seen = nearest(grams, back)
        inside = (seen >> (8 * back) > 0) if back else np.ones(len(seen), dtype=bool)
        parents = np.zeros(1, np.int64)
        if back:
            found, at = np.unique(seen[inside] >> 8, return_inverse=True)
            found = found[np.bincount(at, counts[:, inside].sum(axis=0), len(found)) >= least]
            parents = np.searchsorted(contexts, found & ((1 << (8 * (back - 1))) - 1))
            step = np.repeat(np.arange(first + n, dtype=np.int32), width)  # no longer context: stay
            step[(first + parents) * width + symbols[found >> (8 * (back - 1))]] = first + n + np.arange(len(found))
            steps.append(step)
            contexts, first, n = found, first + n, len(found)
        inside &= np.isin(seen >> 8, contexts) & (seen & 255 > 0)
        at = np.searchsorted(contexts, seen[inside] >> 8) * width + symbols[seen[inside] & 255]
        for k, table in enumerate(tables):
            here = np.bincount(at, counts[k, inside], n * width).reshape(n, width)
            table.append(_bits(here, table[-1][parents] if back else uniform))
    costs = np.zeros((len(labels), (first + n) * width), dtype=np.float32)
    for k, parts in enumerate(tables):
        p = np.concatenate(parts)
        p[:, 0] = 1
        costs[k] = -np.log2(np.maximum(p, 1e-12)).ravel()
    return ContextTree(labels, order, symbols, steps, costs)


def fit(samples: dict[str, list[bytes]], order: int = 3, least: int = 8) -> ContextTree:
    """Fit one model per class.

    ``least`` is how often a context must occur, over all classes, to get a
    node.  A class without samples, or no class at all, is allowed.
    """
    labels = sorted(samples)
    tallies = [tally(samples[x], order) for x in labels]
    grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(g for g, _ in tallies)]))
    counts = np.zeros((len(labels), len(grams)), dtype=np.int64)
    for k, (g, times) in enumerate(tallies):
        counts[k, np.searchsorted(grams, g)] = times
    return of_counts(labels, order, grams, counts, least)
