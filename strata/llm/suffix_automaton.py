"""Suffix automaton over words, for finding the longest known passage that ends at each word of a text."""

from __future__ import annotations

import numpy as np


class SuffixAutomaton:
    """All passages of the texts added, with how often each occurs."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]
        self.last = self.texts = 0
        self.ready = False

    def _state(self, follow: dict, link: int, length: int, count: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.count.append(count)
        return len(self.next) - 1

    def add(self, words: list[int]) -> None:
        """Add a text of non-negative word numbers."""
        self.texts += 1
        follow, link, length = self.next, self.link, self.length
        for word in (*words, -self.texts):  # a word of its own keeps passages within the text
            new, at = self._state({}, 0, length[self.last] + 1, 1), self.last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = link[at]
            if at >= 0:
                old = follow[at][word]
                if length[at] + 1 < length[old]:
                    split = self._state(dict(follow[old]), link[old], length[at] + 1, 0)
                    link[old] = split
                    while at >= 0 and follow[at].get(word) == old:
                        follow[at][word] = split
                        at = link[at]
                    old = split
                link[new] = old
            self.last = new
        self.ready = False

    def _count(self) -> None:
        for state in np.argsort(self.length)[:0:-1].tolist():
            self.count[self.link[state]] += self.count[state]
        self.ready = True

    def repeats(self, words: list[int], least: int, times: int) -> list[tuple[int, int]]:
        """Ranges of a text covered by passages of at least ``least`` words that occur ``times`` times; add no text afterwards."""
        if not self.ready:
            self._count()
        follow, link, lengths, count = self.next, self.link, self.length, self.count
        found: list[tuple[int, int]] = []
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in follow[state]:
                state = link[state]
                length = lengths[state]
            if word in follow[state]:
                state, length = follow[state][word], length + 1
            if length >= least:
                known, long = state, length
                while count[known] < times and known:
                    known = link[known]
                    long = lengths[known]
                if long >= least:
                    start = end - long
                    while found and found[-1][1] >= start:
                        start = min(start, found.pop()[0])
                    found.append((start, end))
        return found
