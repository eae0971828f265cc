"""Generalised suffix automaton over sequences of words.

Its states stand for all runs of consecutive words of the sequences added so far. Streaming
a text through it gives, at every word, the longest run ending there that occurs in one of
them: the text's matching statistics.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _split(self, parent: int, word: Hashable, child: int) -> int:
        """The state for the runs of `child` that are reached from `parent`, cut out of it
        where `child` also holds longer ones."""
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = len(self.next)
        self.next.append(dict(self.next[child]))
        self.link.append(self.link[child])
        self.length.append(self.length[parent] + 1)
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def add(self, words: Iterable[Hashable]) -> list[int]:
        """Adds one sequence; returns the state of each of its prefixes as it was reached."""
        at, path = 0, []
        for word in words:
            if word in self.next[at]:
                at = self._split(at, word, self.next[at][word])
            else:
                new = len(self.next)
                self.next.append({})
                self.length.append(self.length[at] + 1)
                self.link.append(0)
                parent = at
                while parent >= 0 and word not in self.next[parent]:
                    self.next[parent][word] = new
                    parent = self.link[parent]
                if parent >= 0:
                    self.link[new] = self._split(parent, word, self.next[parent][word])
                at = new
            path.append(at)
        return path

    def suffix_state(self, state: int, length: int) -> int:
        """The state of the last `length` words of the runs that `state` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def stream(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest known run that ends with it."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            yield state, matched
