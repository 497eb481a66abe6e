"""A generalised suffix automaton over the words of several short texts."""

from __future__ import annotations


class SuffixAutomaton:
    """Accepts every run of words of its texts and tells in which texts a run of a given size lies.

    Windows are all runs of `window` words of a text, or the whole text where it is shorter.
    Reading a stream word by word keeps the state of the longest run that ends there, so each
    word costs one step on average, however long the texts are.
    """

    def __init__(self, texts: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._mark(texts)

    def _add(self, size: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the runs of target that end here a state of their own."""
        if self.size[target] == self.size[state] + 1:
            return target
        part = self._add(self.size[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.size[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _mark(self, texts: list[tuple[object, list[bytes]]]) -> None:
        """Note the texts of each window at the state that holds it."""
        held: dict[int, set] = {}
        for name, words in texts:
            state, size = 0, min(self.window, len(words))
            for k, word in enumerate(words):
                state = self.next[state][word]
                while self.size[self.link[state]] >= size:
                    state = self.link[state]
                if size and k + 1 >= size:
                    held.setdefault(state, set()).add(name)
        # The state of a short text holds that text as its longest run, so its size is the text's.
        self._held = held
        by_size = sorted(range(len(self.size)), key=self.size.__getitem__)
        self.least = [0] * len(self.size)  # the match from which on a state has a window; 0: none
        self._above = [-1] * len(self.size)  # the nearest state above that has one
        for state in by_size[1:]:
            up = self.link[state]
            self._above[state] = up if up in held else self._above[up]
            own = min(self.window, self.size[state]) if state in held else 0
            self.least[state] = self.size[up] + 1 if self._above[state] >= 0 else own
        self._found: dict[tuple[int, bool], tuple[int, frozenset]] = {}

    def windows_at(self, state: int, matched: int) -> tuple[int, frozenset]:
        """Of the windows that end here: the length that the match covers, and their texts."""
        own = state in self._held and matched >= min(self.window, self.size[state])
        if (state, own) not in self._found:
            at, names, longest = (state if own else self._above[state]), set(), 0
            while at >= 0:
                names |= self._held[at]
                longest = max(longest, min(self.window, self.size[at]))
                at = self._above[at]
            self._found[state, own] = longest, frozenset(names)
        longest, names = self._found[state, own]
        return (matched if longest == self.window else longest), names

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The runs of words (begin, end) inside any occurring window, merged, and the texts met."""
        following, link, size, least = self.next, self.link, self.size, self.least
        state = matched = 0
        runs: list[tuple[int, int]] = []
        met: set = set()
        for k, word in enumerate(words):
            to = following[state].get(word)
            if to is None:
                while to is None and state:
                    state = link[state]
                    matched = size[state]
                    to = following[state].get(word)
                if to is None:
                    continue
            state = to
            matched += 1
            if least[state] and matched >= least[state]:
                covered, names = self.windows_at(state, matched)
                if covered:
                    met |= names
                    begin = k + 1 - covered
                    while runs and runs[-1][1] >= begin:
                        begin = min(begin, runs.pop()[0])
                    runs.append((begin, k + 1))
        return runs, met
