"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts with one state that has a self-loop for each byte token. Each merge ``u + v``,
in priority order, then adds a transition ``uv`` alongside every path ``u, v``, and redirects all
``u`` transitions to a copy of their target state that has no ``v`` transition.

All transitions with the same label lead to the same state, so the transition table stores a
``target`` per token and the disallowed tokens per state. Token columns are ordered so that each
merge disallows one contiguous interval, and a state's row is the sorted endpoints of its intervals.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

START_STATE = 0
_NONE = -1


class TokenAutomaton:
    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[Sequence[bytes]]
    ):
        """Build the DFA. Each merge must create a new token from byte tokens or earlier merge results."""
        vocab_size = max(vocabulary.values()) + 1
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        byte_tokens = [token for label, token in vocabulary.items() if len(label) == 1]
        _validate_merge_order(byte_tokens, rules)
        self._column, pending_descendants = _assign_token_columns(
            vocab_size, byte_tokens, rules
        )
        self._closed = [array("H" if vocab_size < 1 << 16 else "I")]
        self._target = [_NONE] * vocab_size
        for byte_token in byte_tokens:
            self._target[byte_token] = START_STATE

        for left, right, merged in rules:
            middle_state = self._target[left]
            if (
                middle_state != _NONE
                and (end_state := self.step(middle_state, right)) != _NONE
            ):
                # The copied state disallows ``right`` and every token later built by appending to it.
                start_column = self._column[right]
                self._closed.append(
                    _add_interval(
                        self._closed[middle_state],
                        start_column,
                        start_column + 1 + pending_descendants[right],
                    )
                )
                self._target[merged], self._target[left] = (
                    end_state,
                    len(self._closed) - 1,
                )
            pending_descendants[left] -= 1 + pending_descendants[merged]

        self._drop_unreachable_states()
        self._index_labels(
            {label: t for label, t in vocabulary.items() if self._target[t] != _NONE}
        )

    def step(self, state: int, token: int) -> int:
        """Return the next state from ``state`` on ``token``, or -1 if there is no such transition."""
        return (
            _NONE
            if bisect_right(self._closed[state], self._column[token]) & 1
            else self._target[token]
        )

    def path(self, word: bytes) -> list[int]:
        """Return the token IDs along the unique path from the start state that matches ``word``.

        Uses longest-match-first search with backtracking. Each prefix of the word has a unique path,
        so no position is entered twice and the running time is linear in the word's length.
        """
        token_lengths = self._length
        prefix_tokens = self._shorter
        step = self.step
        tokens, state, offset = [], START_STATE, 0
        while offset < len(word):
            token = self._longest_label(word, offset)
            while (next_state := step(state, token)) == _NONE:
                while (token := prefix_tokens[token]) == _NONE:
                    token = tokens.pop()
                    offset -= token_lengths[token]
                    state = self._target[tokens[-1]] if tokens else START_STATE
            tokens.append(token)
            state = next_state
            offset = offset + token_lengths[token]
        return tokens

    def _longest_label(self, word: bytes, offset: int) -> int:
        token, children = self._trie[word[offset]]
        for position in range(offset + 1, len(word)):
            if (node := children.get(word[position])) is None:
                break
            token, children = node
        return token

    def _drop_unreachable_states(self) -> None:
        reachable = sorted({START_STATE, *self._target} - {_NONE})
        new_state_ids = {_NONE: _NONE} | {
            state: index for index, state in enumerate(reachable)
        }
        self._closed = [self._closed[state] for state in reachable]
        self._target = [new_state_ids[state] for state in self._target]

    def _index_labels(self, labels: Mapping[bytes, int]) -> None:
        """Build a trie storing the longest matching token per node, and link each token to its longest prefix."""
        self._trie, self._length, self._shorter = (
            {},
            [0] * len(self._target),
            [_NONE] * len(self._target),
        )
        for label in sorted(labels, key=len):
            prefix_token = _NONE
            children = self._trie
            token = labels[label]
            for byte in label[:-1]:
                prefix_token, children = children.setdefault(byte, (prefix_token, {}))
            children[label[-1]] = (token, {})
            self._length[token], self._shorter[token] = len(label), prefix_token


def _validate_merge_order(
    byte_tokens: list[int], rules: list[tuple[int, int, int]]
) -> None:
    known_tokens = set(byte_tokens)
    for rank, (left, right, merged) in enumerate(rules):
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(f"merge {rank} must make a new token out of earlier ones")
        known_tokens.add(merged)


def _assign_token_columns(
    vocab_size: int, byte_tokens: list[int], rules: list[tuple[int, int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's column index and its number of descendants (tokens built by appending to it).

    Descendants occupy the columns directly after the token, latest merge first.
    """
    descendant_counts = [0] * vocab_size
    for left, _, merged in reversed(rules):
        descendant_counts[left] += 1 + descendant_counts[merged]
    columns, next_column = [0] * vocab_size, 0
    for byte_token in byte_tokens:
        columns[byte_token], next_column = (
            next_column,
            next_column + 1 + descendant_counts[byte_token],
        )
    unassigned_counts = descendant_counts.copy()
    for left, _, merged in rules:
        unassigned_counts[left] -= 1 + descendant_counts[merged]
        columns[merged] = columns[left] + 1 + unassigned_counts[left]
    return columns, descendant_counts


def _add_interval(endpoints: array, start: int, stop: int) -> array:
    """Merge ``[start, stop)`` into a set of disjoint intervals and return the new sorted endpoints."""
    low = bisect_left(endpoints, start)
    high = bisect_right(endpoints, stop)
    new_endpoints = [start] * (low % 2 == 0) + [stop] * (high % 2 == 0)
    return endpoints[:low] + array(endpoints.typecode, new_endpoints) + endpoints[high:]
