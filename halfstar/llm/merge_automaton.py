"""A deterministic finite automaton that accepts exactly the token sequences a list of BPE merges can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state with a self-loop for
every symbol and applies two steps per merge ``u v``:

1. For every path ``u``, ``v``, add a transition ``uv`` to the target state of ``v``.
2. Redirect the ``u`` transitions to a copy of their target that has no ``v`` transition (nor ``uv``, if ``u = v``).

Stored explicitly, 50,000 merges need over a billion transitions. Two properties keep the tables small. First, all
transitions with the same label share a target state. Second, a state without ``v`` never gains the later tokens formed
by extending ``v`` to the right. These labels are assigned adjacent columns, so a state's missing transitions can be
stored as a short list of intervals.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets

START_STATE = 0
_MISSING = -1


class MergeAutomaton(NamedTuple):
    """The automaton's lookup tables. Tokens are represented by ID; symbols are base tokens that no merge produces."""

    # Indexed by token: the target state of its transitions, and its column in the transition table.
    target: np.ndarray
    column: np.ndarray
    # State s has no transitions in the columns [a, b), [c, d), ... listed in gaps[gap_offsets[s]:gap_offsets[s + 1]].
    gaps: np.ndarray
    gap_offsets: np.ndarray
    # Label trie: edge i, keyed by node * n_tokens + symbol, leads to node i + 1, which may complete a label.
    trie_edges: np.ndarray
    trie_labels: np.ndarray
    # Indexed by token: its length in symbols, and the longest label that is a proper prefix of it.
    length: np.ndarray
    shorter: np.ndarray

    def step(self, state: int, token: int) -> int | None:
        """Return the state reached from ``state`` on ``token``, or ``None`` if there is no such transition."""
        gaps = self.gaps[self.gap_offsets[state] : self.gap_offsets[state + 1]]
        has_transition = (
            self.length[token] > 0 and bisect_right(gaps, self.column[token]) % 2 == 0
        )
        return int(self.target[token]) if has_transition else None

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words delimited by ``offsets`` and return the token IDs with their per-word offsets.

        Tries the longest match first and backtracks. Each prefix of a word has only one accepting path, so no
        position is reached twice and the running time is linear in the input length.
        """
        longest_match = self._longest_labels(symbols, offsets).tolist()
        tables = (
            self.target,
            self.column,
            self.gaps,
            self.gap_offsets,
            self.length,
            self.shorter,
        )
        target, column, gaps, gap_offsets, length, longest_prefix = map(
            memoryview, tables
        )
        path, path_offsets = [], [0]
        for start, stop in pairwise(offsets.tolist()):
            position = start
            state = START_STATE
            token = longest_match[start]
            while position < stop:
                if token == _MISSING:
                    position -= length[path[-1]]
                    token = longest_prefix[path.pop()]
                    state = target[path[-1]] if position > start else START_STATE
                elif (
                    bisect_right(
                        gaps, column[token], gap_offsets[state], gap_offsets[state + 1]
                    )
                    % 2
                ):
                    token = longest_prefix[token]
                else:
                    path.append(token)
                    position += length[token]
                    state = target[token]
                    token = longest_match[position]
            path_offsets.append(len(path))
        return np.array(path, np.int32), np.array(path_offsets)

    def _longest_labels(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest label that matches at each position without crossing a word boundary."""
        longest_match = np.full(len(symbols) + 1, _MISSING)
        starts = np.arange(len(symbols))
        positions = starts
        stops = np.repeat(offsets[1:], np.diff(offsets))
        nodes = np.zeros_like(starts)
        while len(starts):
            keys = nodes * len(self.target) + symbols[positions]
            edges = np.searchsorted(self.trie_edges[:-1], keys)
            has_edge = self.trie_edges[edges] == keys
            is_terminal = has_edge & (self.trie_labels[edges] != _MISSING)
            longest_match[starts[is_terminal]] = self.trie_labels[edges[is_terminal]]
            active = np.flatnonzero(has_edge & (positions + 1 < stops))
            starts = starts[active]
            positions = positions[active] + 1
            stops = stops[active]
            nodes = edges[active] + 1
        return longest_match


def compile_merges(
    n_tokens: int, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> MergeAutomaton:
    """Build the automaton from ``(left, right, result)`` merges listed in priority order.

    Each merged token must be produced by exactly one merge of symbols or earlier results. Merges that can never apply
    get no transitions.
    """
    known_tokens = set(symbols)
    for left, right, result in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or result in known_tokens
        ):
            raise ValueError(
                f"The merge that makes token {result} repeats another or comes before its parts."
            )
        known_tokens.add(result)
    subtree_size = [1] * n_tokens
    for left, _, result in reversed(merges):
        subtree_size[left] += subtree_size[result]

    # Columns [column[t], column_end[t]) are reserved for t and its descendants that have not been created yet.
    column = [0] * n_tokens
    column_end = [0] * n_tokens
    bounds = lengths_to_offsets([subtree_size[symbol] for symbol in symbols]).tolist()
    for symbol, interval in zip(symbols, pairwise(bounds), strict=True):
        column[symbol], column_end[symbol] = interval
    start_gaps = array("i")
    gaps_after = [start_gaps] * n_tokens
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    for left, right, result in merges:
        new_gap = column[right], column_end[right]
        column_end[result] = column_end[left]
        column[result] = column_end[left] = column_end[left] - subtree_size[result]
        if (
            left in token_symbols
            and right in token_symbols
            and bisect_right(gaps_after[left], column[right]) % 2 == 0
        ):
            token_symbols[result] = token_symbols[left] + token_symbols[right]
            gaps_after[result] = gaps_after[right]
            gaps_after[left] = _copy_with_gap(gaps_after[left], *new_gap)

    state_ids = {start_gaps.tobytes(): START_STATE}
    target = [
        state_ids.setdefault(gaps.tobytes(), len(state_ids)) for gaps in gaps_after
    ]
    return MergeAutomaton(
        np.array(target, np.int32),
        np.array(column, np.int32),
        np.frombuffer(b"".join(state_ids), np.intc),
        lengths_to_offsets([len(gaps) // start_gaps.itemsize for gaps in state_ids]),
        *_build_label_tables(n_tokens, token_symbols),
    )


def _copy_with_gap(gaps: array, low: int, high: int) -> array:
    low_index = bisect_left(gaps, low)
    high_index = bisect_right(gaps, high)
    bounds = [
        bound
        for bound, index in ((low, low_index), (high, high_index))
        if index % 2 == 0
    ]
    return gaps[:low_index] + array("i", bounds) + gaps[high_index:]


def _build_label_tables(
    n_tokens: int, token_symbols: dict[int, tuple[int, ...]]
) -> tuple[np.ndarray, ...]:
    """Build the trie, token length and longest-prefix tables. Breadth-first node numbering keeps edge keys sorted."""
    labels = {sequence: token for token, sequence in token_symbols.items()}
    prefixes = {
        sequence[:size] for sequence in labels for size in range(len(sequence) + 1)
    }
    node_ids = {
        prefix: node for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
    }
    edges = [
        node_ids[prefix[:-1]] * n_tokens + prefix[-1] for prefix in node_ids if prefix
    ]
    length = np.zeros(n_tokens, np.int32)
    longest_prefix = np.full(n_tokens, _MISSING, np.int32)
    for token, sequence in token_symbols.items():
        proper_prefixes = (sequence[:size] for size in reversed(range(len(sequence))))
        length[token], longest_prefix[token] = len(sequence), next(
            (labels[p] for p in proper_prefixes if p in labels), _MISSING
        )
    return (
        np.array(edges),
        np.array([labels.get(prefix, _MISSING) for prefix in node_ids if prefix]),
        length,
        longest_prefix,
    )
