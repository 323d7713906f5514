"""Count WordPiece tokens in linear time without materialising them.

Greedy longest-match tokenization backtracks whenever a match fails. The automaton from Song et al., "Fast
WordPiece Tokenization" (2021), avoids this: each trie node stores a failure link to the node where matching
resumes, and the precomputed number of tokens emitted ("popped") when that link is followed.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ordermart.llm.ragged import flat_bytes
from ordermart.llm.tasks import apply_text_model, with_struct_fields
from ordermart.llm.trie import NO_NODE, ROOT, ByteTrie, assign_node_ids
from ordermart.llm.words import split_on_whitespace

_WORD_START = " "
_UNKNOWN = -1
# Vectorised steps are not worth the overhead for this few words, so a chunk's longest words finish in a scalar loop.
_SCALAR_WORD_THRESHOLD = 16


class PieceCounter:
    """Token-counting automaton for a vocabulary. Word-initial pieces are prefixed with a space."""

    def __init__(self, pieces: Iterable[str]) -> None:
        vocabulary = {piece.encode() for piece in pieces}
        node_ids = assign_node_ids([*vocabulary, _WORD_START.encode()])
        self._trie = ByteTrie(node_ids)
        self._start = node_ids[_WORD_START.encode()]
        self._failure = np.full(self._trie.size, NO_NODE, np.int32)
        self._popped = np.zeros(self._trie.size, np.int64)
        # Number of tokens left to emit if a word ends at each node.
        self._closing = np.full(self._trie.size, _UNKNOWN, np.int64)
        self._closing[ROOT] = 0

        prefixes = dict(zip(node_ids.values(), node_ids))
        for prefix, node in list(node_ids.items())[1:]:
            if prefix in vocabulary:
                failure_link, pop_count = ROOT, 1
            else:
                parent, label = node_ids[prefix[:-1]], prefix[-1:]
                failure_link = self._failure[parent]
                pop_count = self._popped[parent]
                while (
                    failure_link != NO_NODE
                    and prefixes[failure_link] + label not in node_ids
                ):
                    failure_link, pop_count = (
                        self._failure[failure_link],
                        pop_count + self._popped[failure_link],
                    )
                failure_link = (
                    NO_NODE
                    if failure_link == NO_NODE
                    else node_ids[prefixes[failure_link] + label]
                )
            self._failure[node], self._popped[node] = failure_link, pop_count
            if self._closing[failure_link] != _UNKNOWN:
                self._closing[node] = pop_count + self._closing[failure_link]

    @classmethod
    def from_wordpiece(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> PieceCounter:
        """Build a counter from a BERT-style vocabulary, which marks continuation pieces with a prefix."""
        return cls(
            (
                piece.removeprefix(continuation_prefix)
                if piece.startswith(continuation_prefix)
                else _WORD_START + piece
            )
            for piece in pieces
        )

    def count(self, texts: pa.Array) -> pa.StructArray:
        words = split_on_whitespace(texts)
        piece_counts = self._count_words(*flat_bytes(words.distinct))
        is_unknown = piece_counts == _UNKNOWN
        counts = [
            np.diff(words.offsets),
            words.totals(np.where(is_unknown, 1, piece_counts)),
            words.totals(is_unknown),
        ]
        return pa.StructArray.from_arrays(counts, ["n_words", "n_tokens", "n_unknown"])

    def _count_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count tokens per word, advancing each active word by one trie edge or failure link per iteration."""
        positions, ends = offsets[:-1].copy(), offsets[1:]
        nodes = np.full(len(positions), self._start, np.int32)
        counts = np.zeros(len(positions), np.int64)
        active = np.flatnonzero(positions < ends)
        while len(active) > _SCALAR_WORD_THRESHOLD:
            node = nodes[active]
            child = self._trie.step(node, data[positions[active]])
            is_mismatch = child == NO_NODE
            counts[active] += self._popped[node] * is_mismatch
            nodes[active] = np.where(is_mismatch, self._failure[node], child)
            positions[active] += ~is_mismatch
            active = active[
                (positions[active] < ends[active]) & (nodes[active] != NO_NODE)
            ]
        for word in active:
            nodes[word], counts[word] = self._finish(
                nodes[word], counts[word], data[positions[word] : ends[word]]
            )
        return np.where(
            self._closing[nodes] == _UNKNOWN, _UNKNOWN, counts + self._closing[nodes]
        )

    def _finish(
        self, node: np.int32, count: np.int64, remaining_bytes: np.ndarray
    ) -> tuple[np.int32, np.int64]:
        for label in remaining_bytes.tobytes():
            while (
                child := self._trie.step(node, label)
            ) == NO_NODE and node != NO_NODE:
                node, count = self._failure[node], count + self._popped[node]
            node = child
        return node, count


def load_sentencepiece_counter(path: str) -> PieceCounter:
    """Build a counter from a SentencePiece model, excluding control, unknown and byte pieces.

    SentencePiece marks word starts with U+2581.
    """
    model = SentencePieceProcessor(model_file=path)
    return PieceCounter(
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", _WORD_START)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    )


def count_tokens(documents_df: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` to every row, without a shuffle.

    Words are split on whitespace and have no length limit. A word that greedy matching cannot fully tokenize
    is unknown and counts as one token. All three counts are zero for null, empty and blank texts.
    """
    counts_schema = "n_words long, n_tokens long, n_unknown long"
    return with_struct_fields(
        documents_df,
        apply_text_model(
            documents_df.sparkSession, counter, PieceCounter.count, counts_schema
        ),
    )
