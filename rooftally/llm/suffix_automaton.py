"""Word-level suffix automata (Blumer et al., 1985)."""

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Upper bound on serialized bytes per word, excluding the word itself. An automaton has fewer than two
# states and three transitions per word.
PACKED_BYTES_PER_WORD = 64

# Sentinel between passages. Words are never empty, so a match cannot cross a passage boundary.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every word-level substring of a set of passages. State 0 is the initial state.

    Each state represents substrings of up to ``lengths[state]`` words. ``links`` holds the suffix links,
    which point to the state of the next shorter suffixes, and ``moves`` holds the transitions.
    """

    lengths: list[int]
    links: list[int]
    moves: list[dict[bytes, int]]

    @classmethod
    def of(cls, passages: Iterable[list[bytes]]) -> "SuffixAutomaton":
        """Build an automaton from the given passages in linear time."""
        interned: dict[bytes, bytes] = {}
        words = [
            interned.setdefault(word, word)
            for passage in passages
            for word in (_SEPARATOR, *passage)
        ]
        lengths = [0]
        links = [-1]
        transitions = [{}]
        last = 0
        for word in words:
            state, last = last, len(lengths)
            lengths.append(lengths[state] + 1)
            links.append(0)
            transitions.append({})
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            links[last] = target = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                # Only the target's shorter substrings have recurred, so split them off into a cloned state.
                clone = len(lengths)
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                transitions.append(transitions[target].copy())
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        return cls(lengths, links, transitions)

    @classmethod
    def unpack(cls, packed: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of :meth:`pack`."""
        return cls(*pickle.loads(packed))

    def pack(self) -> bytes:
        """Serialize the automaton for broadcasting, at about a tenth of its in-memory size."""
        return pickle.dumps(tuple(self))

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest matching substring that ends at each word."""
        lengths, links, transitions = self
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = links[state]
                length = lengths[state]
            if target is not None:
                state, length = target, length + 1
            yield length
