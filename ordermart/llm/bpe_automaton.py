"""Byte-pair encoding as a deterministic finite automaton (DFA) over tokens.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state with a self-loop for every byte. Each merge (left, right) then adds
an arc for the merged token parallel to every path `left`, `right`, and redirects the `left` arcs to a
copy of the intermediate state that has no `right` arc. In the final automaton exactly one path matches
any given word, and its labels are that word's encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ordermart.llm.ragged import lengths_to_offsets
from ordermart.llm.trie import NO_NODE, ROOT, ByteTrie, assign_node_ids

Merge = tuple[int, int, int]

_START_STATE = 0
_NO_TOKEN = -1
_PAGE_BITS = 1024
_FULL_PAGE = (1 << _PAGE_BITS) - 1
# Vectorization is not worth the overhead for this few words, so a chunk's longest words finish in a scalar loop.
_SCALAR_WORD_THRESHOLD = 16


class _ArcTable:
    """Paged bitmap of outgoing arcs, with a row per state and a column per token. Identical pages are shared."""

    def __init__(self, columns: int, num_states: int) -> None:
        self._pages = [0, _FULL_PAGE]
        self._page_numbers = {0: 0, _FULL_PAGE: 1}
        self._rows = np.ones((num_states, columns // _PAGE_BITS + 1), np.int32)
        self._newest = _START_STATE

    def has_arc(self, state: int, column: int) -> bool:
        return bool(
            self._pages[self._rows[state, column // _PAGE_BITS]] >> column % _PAGE_BITS
            & 1
        )

    def copy_without(self, state: int, start: int, stop: int) -> int:
        """Copy `state` without the arcs in columns [start, stop) and return the new state's id."""
        self._newest += 1
        row = self._rows[self._newest]
        row[:] = self._rows[state]
        for slot in range(start // _PAGE_BITS, (stop - 1) // _PAGE_BITS + 1):
            low = max(start - slot * _PAGE_BITS, 0)
            high = min(stop - slot * _PAGE_BITS, _PAGE_BITS)
            page = self._pages[row[slot]] & ~((1 << high) - (1 << low))
            if page not in self._page_numbers:
                self._page_numbers[page] = len(self._pages)
                self._pages.append(page)
            row[slot] = self._page_numbers[page]
        return self._newest

    def arrays(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the page indices for `states` and the referenced pages as a byte matrix."""
        used_page_ids, rows = np.unique(self._rows[states], return_inverse=True)
        pages = b"".join(
            self._pages[page_id].to_bytes(_PAGE_BITS // 8, "little")
            for page_id in used_page_ids
        )
        return rows.reshape(len(states), -1).astype(np.int32), np.frombuffer(
            pages, np.uint8
        ).reshape(len(used_page_ids), -1)


def _assign_columns(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's bitmap column and the number of columns that each merge clears.

    A merged token inherits the arcs of its left token. Placing it directly after that token, latest merge
    first, keeps a token and its future descendants in a contiguous range, so arcs are never added explicitly.
    """
    subtree_sizes = [1] * vocab_size
    columns = [0] * vocab_size
    cleared_widths = []
    for left, right, merged in reversed(merges):
        columns[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        cleared_widths.append(subtree_sizes[right])
    base_tokens = sorted(set(range(vocab_size)) - {merged for _, _, merged in merges})
    for token, column in zip(
        base_tokens,
        lengths_to_offsets([subtree_sizes[token] for token in base_tokens]).tolist(),
    ):
        columns[token] = column
    for left, _, merged in merges:
        columns[merged] += columns[left]
    return columns, cleared_widths[::-1]


class TokenAutomaton:
    """BPE tokenization DFA. `labels` holds the bytes of each token id, and `merges` are (left, right, merged).

    Every byte must be a token, and each merge must create a new token from two previously defined tokens.
    """

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]) -> None:
        reachable = {token for token, label in enumerate(labels) if len(label) == 1}
        _validate_merges(reachable, merges)
        columns, cleared_widths = _assign_columns(len(labels), merges)
        table = _ArcTable(len(labels), len(merges) + 1)
        # All arcs with the same label share a target state.
        targets = [_START_STATE] * len(labels)
        for (left, right, merged), width in zip(merges, cleared_widths):
            if (
                left in reachable
                and right in reachable
                and table.has_arc(targets[left], columns[right])
            ):
                reachable.add(merged)
                targets[merged] = targets[right]
                targets[left] = table.copy_without(
                    targets[left], columns[right], columns[right] + width
                )

        states = np.unique([_START_STATE, *targets])
        self._targets = np.searchsorted(states, targets).astype(np.int32)
        self._rows, self._pages = table.arrays(states)
        self._columns = np.array(columns, np.int32)
        self._lengths = np.array([len(label) for label in labels], np.int32)
        self._index_labels({labels[token]: token for token in reachable})

    def _index_labels(self, token_ids: dict[bytes, int]) -> None:
        """Build the trie and fallback links used to enumerate prefix matches, longest first."""
        nodes = assign_node_ids(token_ids)
        self._trie = ByteTrie(nodes)
        self._longest_token = np.full(self._trie.size, _NO_TOKEN, np.int32)
        self._shorter = np.full(len(self._lengths), _NO_TOKEN, np.int32)
        for prefix, node in nodes.items():
            fallback_token = self._longest_token[nodes[prefix[:-1]]]
            self._longest_token[node] = token_ids.get(prefix, fallback_token)
            if prefix in token_ids:
                self._shorter[token_ids[prefix]] = fallback_token

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        columns = self._columns[tokens]
        page_ids = self._rows[states, columns // _PAGE_BITS]
        return (
            self._pages[page_ids, columns % _PAGE_BITS // 8] >> columns % 8
        ) & 1 == 1

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of words and return the token ids with per-word offsets.

        The traversal is vectorized across words. Each follows the longest arc matching its next bytes and
        backtracks at a dead end. Only one path reaches any byte, so the runtime is linear in the word length.
        """
        tokens = self._longest_tokens(data, offsets)
        states = np.full(len(data), _START_STATE, np.int32)
        backpointers = np.zeros(len(data), np.int64)
        selected = np.zeros(len(data), bool)
        non_empty = np.diff(offsets) > 0
        positions = offsets[:-1][non_empty]
        ends = offsets[1:][non_empty]
        while len(positions) > _SCALAR_WORD_THRESHOLD:
            candidates = tokens[positions]
            exhausted = candidates == _NO_TOKEN
            can_advance = selected[positions] = ~exhausted & self.has_arc(
                states[positions], candidates
            )
            next_positions = positions + self._lengths[candidates]
            in_word = can_advance & (next_positions < ends)
            states[next_positions[in_word]], backpointers[next_positions[in_word]] = (
                self._targets[candidates[in_word]],
                positions[in_word],
            )
            positions = np.where(
                can_advance,
                next_positions,
                np.where(exhausted, backpointers[positions], positions),
            )
            tokens[positions[~can_advance]] = self._shorter[
                tokens[positions[~can_advance]]
            ]
            positions, ends = positions[positions < ends], ends[positions < ends]
        for position, end in zip(positions, ends):
            self._finish(position, end, tokens, states, backpointers, selected)
        return tokens[selected], lengths_to_offsets(selected)[offsets]

    def _finish(
        self,
        position: int,
        end: int,
        tokens: np.ndarray,
        states: np.ndarray,
        backpointers: np.ndarray,
        selected: np.ndarray,
    ) -> None:
        while position < end:
            token = tokens[position]
            selected[position] = token != _NO_TOKEN and self.has_arc(
                states[position], token
            )
            if selected[position]:
                previous = position
                position = position + self._lengths[token]
                if position < end:
                    states[position], backpointers[position] = (
                        self._targets[token],
                        previous,
                    )
            else:
                position = backpointers[position] if token == _NO_TOKEN else position
                tokens[position] = self._shorter[tokens[position]]

    def _longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte position that does not cross a word boundary."""
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[offsets] = True
        deepest_nodes = np.full(len(data), ROOT, np.int32)
        starts, depth = np.arange(len(data)), 0
        while len(starts):
            children = self._trie.step(deepest_nodes[starts], data[starts + depth])
            starts = starts[children != NO_NODE]
            depth = depth + 1
            deepest_nodes[starts] = children[children != NO_NODE]
            starts = starts[~is_word_boundary[starts + depth]]
        return self._longest_token[deepest_nodes]


def _validate_merges(byte_tokens: set[int], merges: Sequence[Merge]) -> None:
    if len(byte_tokens) != 256:
        raise ValueError("The vocabulary must have one token for every byte.")
    defined_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in defined_tokens
            or right not in defined_tokens
            or merged in defined_tokens
        ):
            raise ValueError(
                f"The merge that makes token {merged} is repeated or comes before its parts."
            )
        defined_tokens.add(merged)
