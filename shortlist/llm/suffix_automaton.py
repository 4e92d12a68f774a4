"""A generalized suffix automaton (Blumer et al., 1985) over word sequences that tracks each phrase's earliest owner."""

from __future__ import annotations

import pickle
from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the added passages. Passages must be added in ascending owner order."""

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._owner = [0]

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        automaton = cls()
        vars(automaton).update(pickle.loads(data))
        return automaton

    def add(self, words: Iterable[Hashable], owner: int) -> None:
        transitions = self._moves
        link = self._link
        max_len = self._longest
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._extension(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            max_len.append(max_len[state] + 1)
            self._owner.append(owner)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = self._extension(state, word)

    def matching_statistics(self, words: Iterable[Hashable], before: int) -> list[int]:
        """Return the length of the longest match ending at each word, considering only owners less than ``before``."""
        transitions = self._moves
        link = self._link
        max_len = self._longest
        owner = self._owner
        lengths, state, length = [], 0, 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and owner[target] < before:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = max_len[state]
            lengths.append(length)
        return lengths

    def _extension(self, state: int, word: Hashable) -> int:
        """Return the state whose longest phrase is that of ``state`` plus ``word``, cloning a state if none exists."""
        transitions = self._moves
        link = self._link
        max_len = self._longest
        target = transitions[state][word]
        if max_len[target] == max_len[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        max_len.append(max_len[state] + 1)
        self._owner.append(self._owner[target])
        link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone
