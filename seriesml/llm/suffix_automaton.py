"""Generalised suffix automaton (Blumer et al., 1987) that accepts every substring of its input word sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton with at most two states per word. A state represents substrings with the same end positions.

    For each state, ``moves`` holds its transitions, ``depth`` the length of its longest substring, and ``link`` its
    suffix link.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.depth = [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

    def matches(
        self, words: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` for the longest match at each exclusive ``end``, if at least ``min_length``."""
        transitions = self.moves
        suffix_links = self.link
        depth = self.depth
        state, length = ROOT, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = depth[state]
            if state := transitions[state].get(word, ROOT):
                length += 1
                if length >= min_length:
                    yield end, state, length

    def window_states(
        self, sequence: Iterable[Hashable], ngram_size: int
    ) -> Iterator[int]:
        """Yield the state of each n-gram in ``sequence``, which must be one of the automaton's input sequences."""
        state = ROOT
        for end, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.depth[self.link[state]] >= ngram_size:
                state = self.link[state]
            if end >= ngram_size:
                yield state

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, ROOT, self.depth[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the successor of ``state`` on ``word`` at ``depth[state] + 1``, cloning a deeper state if needed."""
        target = self.moves[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, depth: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.depth.append(depth)
        return len(self.depth) - 1
