"""Look words up in a lexicon, misspelled ones too: a Levenshtein automaton walks a trie."""

from __future__ import annotations

from collections import Counter

_END = ""


class LevenshteinAutomaton:
    """States after reading part of a word: places in the pattern with the edits spent so far."""

    def __init__(self, pattern: str, edits: int):
        self.pattern, self.edits = pattern, edits

    def start(self) -> dict[int, int]:
        return self._skip({0: 0})

    def _skip(self, state: dict[int, int]) -> dict[int, int]:
        """Letters of the pattern may be left out, for an edit each."""
        for place in sorted(state):
            spent = state[place]
            while spent < self.edits and place < len(self.pattern):
                place, spent = place + 1, spent + 1
                if spent < state.get(place, self.edits + 1):
                    state[place] = spent
        return state

    def step(self, state: dict[int, int], letter: str) -> dict[int, int]:
        after: dict[int, int] = {}
        for place, spent in state.items():
            if place < len(self.pattern) and self.pattern[place] == letter:
                moves = ((place + 1, spent),)
            else:
                moves = ((place, spent + 1), (place + 1, spent + 1))
            for to, cost in moves:
                if cost <= self.edits and to <= len(self.pattern) and cost < after.get(to, self.edits + 1):
                    after[to] = cost
        return self._skip(after)

    def accepts(self, state: dict[int, int]) -> bool:
        return len(self.pattern) in state


class FuzzyLexicon:
    """Terms and stems with a weight each.

    A word matches a term itself, a stem that it begins with, or, a term of at least ``fuzzy_from``
    letters at one edit's distance. ``ordinary`` words misspell nothing. The more of them resemble a
    term, the less its misspellings weigh, because the next word like it is the likelier ordinary too.
    """

    def __init__(self, terms: dict[str, float], stems: dict[str, float], ordinary: frozenset[str] = frozenset(), fuzzy_from: int = 5):
        self.terms, self.stems, self.fuzzy_from = terms, stems, fuzzy_from
        self.stem_sizes = sorted({len(s) for s in stems})
        self.trie: dict = {}
        self.heads: set[str] = set()
        self.tails: set[str] = set()
        for term in terms:
            if len(term) >= fuzzy_from:
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[_END] = term
                # One edit leaves one half of the term as it is.
                self.heads.add(term[: len(term) // 2])
                self.tails.add(term[len(term) // 2 :])
        self.head_sizes = sorted({len(h) for h in self.heads})
        self.tail_sizes = sorted({len(t) for t in self.tails})
        self.ordinary = ordinary
        self.resembled = Counter(self.misspelled(word) for word in ordinary)

    def misspelled(self, word: str) -> str | None:
        """The term that ``word`` misspells by one letter, the first in order if there are several."""
        if len(word) < self.fuzzy_from - 1:
            return None
        if not any(word[:n] in self.heads for n in self.head_sizes) and not any(word[-n:] in self.tails for n in self.tail_sizes):
            return None
        automaton, found = LevenshteinAutomaton(word, 1), []
        stack = [(self.trie, automaton.start())]
        while stack:
            node, state = stack.pop()
            for letter, below in node.items():
                if letter == _END:
                    if automaton.accepts(state):
                        found.append(below)
                elif after := automaton.step(state, letter):
                    stack.append((below, after))
        return min(found, default=None)

    def weight(self, word: str) -> float:
        """The weight of the word's term or stem, 0 for any other word."""
        if (exact := self.terms.get(word)) is not None:
            return exact
        return next((self.stems[word[:n]] for n in self.stem_sizes if word[:n] in self.stems), 0.0)

    def misspelling_weight(self, word: str, share: float = 0.6) -> float:
        """The weight of a word that misspells a term, 0 for any other word."""
        term = None if word in self.ordinary else self.misspelled(word)
        return share * self.terms[term] / (1 + self.resembled[term]) if term else 0.0
