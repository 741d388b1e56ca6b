"""A word-level generalised suffix automaton: the minimal automaton that recognises every substring of a set of texts.

Streaming a document through it gives the *matching statistics*: for each word, the longest substring ending there that
also occurs in an indexed text. This takes amortised constant time per word, regardless of the number of texts.
"""

from array import array
from bisect import bisect_left
from collections.abc import Container, Iterator
from itertools import accumulate

import numpy as np

from plyscope.llm.words import Words


class SuffixAutomaton:
    """Suffix automaton whose states represent substrings with the same end positions. State 0 is the empty string.

    ``longest[state]`` is the length of the state's longest substring. ``link[state]`` is its suffix link: the state of
    the longest suffix with more end positions. ``prefixes[text][i]`` is the state of the text's first ``i + 1`` words.
    """

    def __init__(self, texts: Words, min_length: int):
        """Build the automaton from ``texts``. Matches shorter than ``min_length`` words are not reported."""
        builder = _AutomatonBuilder()
        self.prefixes = [
            array("i", accumulate(text, builder.extend, initial=0))[1:]
            for text in texts.sequences()
        ]
        self.longest = array("i", builder.longest)
        self.link = array("i", builder.link)
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._edge_words = array(
            "Q", (word for edges in builder.edges for word in sorted(edges))
        )
        self._edge_targets = array(
            "i", (edges[word] for edges in builder.edges for word in sorted(edges))
        )
        self._shortest = min_length
        self._known = np.zeros(1 << (len(texts.hashes).bit_length() + 5), bool)
        self._known[self._slots(texts.hashes)] = True

    def suffix_states(self, state: int, min_length: int) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors while they contain substrings of ``min_length`` or more words."""
        while self.longest[state] >= min_length:
            yield state
            state = self.link[state]

    def nearest(self, marked_states: Container[int]) -> array:
        """Map each state to the nearest marked state on its suffix-link path, including itself, or 0 if there is none."""
        nearest_marked = array("i", [0]) * len(self.link)
        for state in np.argsort(self.longest)[1:].tolist():
            nearest_marked[state] = (
                state if state in marked_states else nearest_marked[self.link[state]]
            )
        return nearest_marked

    def matching_statistics(
        self, words: Words
    ) -> dict[int, list[tuple[int, int, int]]]:
        """Map each matching text's index to the (end, length, state) of the longest match at each exclusive ``end``."""
        positions = self._worth_reading(words)
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        ends = positions - words.bounds[text_indices] + 1
        reset_mask = (np.diff(positions, prepend=-2) > 1) | (ends == 1)
        first_edge = self._first_edge
        edge_words = self._edge_words
        link = self.link
        longest = self.longest
        matches, state, length = {}, 0, 0
        for word, text_index, end, should_reset in zip(
            *map(memoryview, (words.hashes[positions], text_indices, ends, reset_mask))
        ):
            if should_reset:
                state = length = 0
            while True:
                stop = first_edge[state + 1]
                edge = bisect_left(edge_words, word, first_edge[state], stop)
                if edge < stop and edge_words[edge] == word:
                    state = self._edge_targets[edge]
                    length = length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = longest[state]
            if length >= self._shortest:
                matches.setdefault(text_index, []).append((end, length, state))
        return matches

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the ``_known`` index of each bigram, or of each word if the minimum match length is 1."""
        keys = (
            hashes
            if self._shortest == 1
            else hashes[:-1] + (hashes[1:] >> np.uint64(32))
        )
        return keys.view(np.int64) & (len(self._known) - 1)

    def _worth_reading(self, words: Words) -> np.ndarray:
        """Return the word positions that could be part of a match.

        A match cannot contain an unknown bigram, so short spans between unknown bigrams can be skipped.
        """
        end_offset = min(self._shortest, 2) - 1
        boundaries = np.flatnonzero(
            np.diff(self._known[self._slots(words.hashes)], prepend=False, append=False)
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + end_offset
        is_long_enough = ends - starts >= self._shortest
        span_deltas = np.zeros(len(words.hashes) + 1, np.int8)
        span_deltas[starts[is_long_enough]] += 1
        span_deltas[ends[is_long_enough]] -= 1
        return np.flatnonzero(np.cumsum(span_deltas, dtype=np.int8))


class _AutomatonBuilder:
    """Online suffix automaton construction (Blumer et al., 1985), restarted from state 0 for each text."""

    def __init__(self):
        self.edges = [{}]
        self.longest = [0]
        self.link = [-1]

    def extend(self, state: int, word: int) -> int:
        """Append ``word`` to the longest substring of ``state`` and return the resulting state."""
        if word in self.edges[state]:
            return self._exact_target(state, word)
        new_state = self._add({}, self.longest[state] + 1, 0)
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Follow a transition, first cloning its target state if that also contains longer substrings."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.edges[target]), self.longest[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, edges: dict[int, int], max_length: int, suffix_link: int) -> int:
        self.edges.append(edges)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.link) - 1
