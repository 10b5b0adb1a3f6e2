"""Fuzzy matching of words against a lexicon by edit distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from reelcast.llm.arrays import lengths_to_offsets

# The trie nodes reachable from the input consumed so far, each with its minimum edit count.
# ``~node`` marks a pending transposition: the node's symbol was consumed, and its parent's must come next.
_State = frozenset[tuple[int, int]]

WILDCARD = "*"

_DEAD, _START = 0, 1
_UNEXPLORED = -1
_MAX_TRANSITIONS = 2**21
_WORDS_AT_ONCE = 2**14


def get_max_edit_distance(term: str) -> int:
    """Return the edit limit. Short terms and prefixes get 0, since almost any edit makes them a different word."""
    return 0 if len(term) < 5 or term.endswith(WILDCARD) else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with a trie of lexicon terms.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters.
    A term ending in ``*`` is a prefix pattern and matches all longer words that start with the prefix.

    The DFA is built lazily: each transition is computed on first use and cached in a transition table.
    The table is cleared and rebuilt when it grows too large.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        characters = sorted(set("".join(terms)))
        char_to_symbol = {
            character: symbol for symbol, character in enumerate(characters)
        }
        # The last entry is a sentinel for characters that do not occur in any term.
        self._alphabet = np.array(
            [*map(ord, characters), np.iinfo(np.uint32).max], np.uint32
        )
        self._children: list[dict[int, int]] = [{}]
        self._edits_below = [0]
        self._owed: dict[int, int] = {}
        self._ends: dict[int, tuple[int, int]] = {}
        # After a prefix, any symbol leads to a dedicated wildcard node that self-loops on all symbols.
        self._endings: dict[int, int] = {}
        for term_index, term in enumerate(terms):
            path = [0]
            for character in term.removesuffix(WILDCARD):
                path.append(
                    self._node(self._children[path[-1]], char_to_symbol[character])
                )
            self._owed.update(zip(path[2:], map(char_to_symbol.get, term)))
            if term.endswith(WILDCARD):
                path.append(self._node(self._endings, path[-1]))
                self._endings[path[-1]] = path[-1]
            self._ends.setdefault(path[-1], (term_index, get_max_edit_distance(term)))
            for node in path:
                self._edits_below[node] = max(
                    self._edits_below[node], get_max_edit_distance(term)
                )
        self._forget()

    def match(self, words: Sequence[str]) -> np.ndarray:
        """For each word, return the index and edit distance of the closest term within that term's edit limit.

        Both are -1 if no term matches. Ties go to the lowest term index.
        """
        matches = [np.empty((0, 2), np.int64)]
        for batch_start in range(0, len(words), _WORDS_AT_ONCE):
            if len(self._states) * len(self._alphabet) > _MAX_TRANSITIONS:
                self._forget()
            final_states = self._run(words[batch_start : batch_start + _WORDS_AT_ONCE])
            matches.append(self._accepts[final_states])
        return np.concatenate(matches).T

    def _node(self, edges: dict[int, int], label: int) -> int:
        """Return the target node of an edge, creating the edge and node if missing."""
        if label not in edges:
            edges[label] = len(self._children)
            self._children.append({})
            self._edits_below.append(0)
        return edges[label]

    def _run(self, words: Sequence[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = np.searchsorted(self._alphabet, code_points)
        symbols[self._alphabet[symbols] != code_points] = len(self._alphabet) - 1
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        cursor = offsets[:-1].copy()
        ends = offsets[1:]
        state = np.full(len(words), _START)
        active = np.flatnonzero(cursor < ends)
        while len(active):
            source = state[active]
            symbol = symbols[cursor[active]]
            is_uncached = self._table[source, symbol] == _UNEXPLORED
            for transition in set(
                zip(source[is_uncached].tolist(), symbol[is_uncached].tolist())
            ):
                target = self._number(self._step(*transition))
                self._table[transition] = target
            state[active] = self._table[source, symbol]
            cursor[active] += 1
            active = active[(cursor[active] < ends[active]) & (state[active] != _DEAD)]
        return state

    def _step(self, source: int, symbol: int) -> _State:
        """Compute the next state, treating ``symbol`` as an insertion, match, substitution or transposition."""
        candidates = []
        for node, edits in self._states[source]:
            if node < 0:
                if self._owed[~node] == symbol:
                    candidates.append((~node, edits))
                continue
            candidates.append((node, edits + 1))
            if node in self._endings:
                candidates.append((self._endings[node], edits))
            for label, child in self._children[node].items():
                candidates.append((child, edits + (label != symbol)))
                if symbol in self._children[child]:
                    candidates.append((~self._children[child][symbol], edits + 1))
        return self._closure(candidates)

    def _closure(self, candidates: list[tuple[int, int]]) -> _State:
        """Compute the epsilon closure over deletions, keeping the minimum edit count for each node."""
        min_edits: dict[int, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < min_edits.get(node, self._edits_below[max(node, ~node)] + 1):
                min_edits[node] = edits
                if node >= 0 and edits < self._edits_below[node]:
                    candidates.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        return frozenset(min_edits.items())

    def _number(self, state: _State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            if state_id == len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNEXPLORED)]
                )
                self._accepts = np.concatenate([self._accepts, self._accepts])
            terminals = [
                (edits, *self._ends[node])
                for node, edits in state
                if node in self._ends
            ]
            distance, term = min(
                ((edits, term) for edits, term, limit in terminals if edits <= limit),
                default=(-1, -1),
            )
            self._accepts[state_id] = term, distance
            self._states.append(state)
        return state_id

    def _forget(self) -> None:
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._table = np.full((2, len(self._alphabet)), _UNEXPLORED, np.int32)
        self._accepts = np.empty((2, 2), np.int64)
        self._number(frozenset())
        self._number(self._closure([(0, 0)]))
