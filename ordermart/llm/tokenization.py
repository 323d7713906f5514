"""Byte-level BPE encoding and decoding of full texts, configured by a `tokenizers` JSON file.

Each batch of texts is pre-tokenized into words. Every distinct word is encoded once, and its token IDs
are reused for all occurrences.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.bpe_automaton import TokenAutomaton
from ordermart.llm.ragged import (
    flat_bytes,
    flat_values,
    list_array,
    lengths_to_offsets,
    slice_by_size,
    string_array,
    slice_texts,
)
from ordermart.llm.tasks import (
    broadcast,
    apply_text_model,
    sanitized_text,
    with_struct_fields,
)
from ordermart.llm.words import (
    WordBatch,
    build_char_class_table,
    classify_bytes,
    is_continuation_byte,
)

# Character classes and contraction suffixes from the byte-level pre-tokenizer regex:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
_CHARACTER_CLASSES = (r"\s", r"\p{L}", r"\p{N}")
_WHITESPACE_CLASS = 1
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_IDS_PER_CHUNK = 1 << 20
_LIBRARY_CALL_BYTES = 16 << 10
_WORD_CACHE_BYTES = 6 << 20


class ByteLevelTokenizer(ABC):
    """Base class for byte-level pre-tokenization from a tokenizer definition. Subclasses encode the words."""

    def __init__(self, definition: dict) -> None:
        _validate_tokenizer_definition(definition)
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(map(str.encode, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self._class_table = build_char_class_table(*_CHARACTER_CLASSES)
        self.vocabulary_size = (
            max(*definition["model"]["vocab"].values(), *self._added.values()) + 1
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flat_bytes(texts)
        word_starts = np.flatnonzero(self._word_edges(data, offsets))
        words = WordBatch.of(
            string_array(data, word_starts), np.searchsorted(word_starts, offsets)
        )
        encoded = self._encode_words(words.distinct).take(words.codes)
        return list_array(encoded.values, encoded.offsets.to_numpy()[words.offsets])

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> pa.ListArray: ...

    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a word boundary mask with one entry per byte, plus one for the end of the data."""
        text_spans = pairwise(offsets.tolist()) if self._added else ()
        added_spans = [
            match.span()
            for start, end in text_spans
            for match in self._added_pattern.finditer(data.data, start, end)
        ]
        is_forced_boundary = np.zeros(len(data) + 1, bool)
        is_forced_boundary[offsets] = is_forced_boundary[
            np.array(added_spans, np.int64)
        ] = True

        classes = classify_bytes(data, self._class_table)
        is_boundary = is_forced_boundary.copy()
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        # Split off the last whitespace character before a word: a space prefixes the word, others stay separate.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _WHITESPACE_CLASS)
            & (classes[1:] != _WHITESPACE_CLASS)
            & ~is_forced_boundary[1:-1]
        )
        while (is_continuation := is_continuation_byte(data[last_whitespace])).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_forced_boundary[matches + step]]
                matches = matches[data[matches + step] == letter]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary


class AutomatonTokenizer(ByteLevelTokenizer):
    """Tokenizer that encodes with a `TokenAutomaton` built from the BPE merges and decodes by token lookup."""

    def __init__(self, path: str) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        super().__init__(definition)
        vocabulary = definition["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        token_bytes = [b""] * self.vocabulary_size
        for token, token_id in vocabulary.items():
            if token not in self._added:
                token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._automaton = TokenAutomaton(token_bytes, merges)
        for content, token_id in self._added.items():
            token_bytes[token_id] = content.encode()
        self._labels = pa.array(token_bytes, pa.binary())

    def decode(self, token_lists: pa.ListArray) -> pa.BinaryArray:
        ids, offsets = flat_values(token_lists)
        data, byte_offsets = flat_bytes(
            self._labels.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
            )
        )
        return string_array(data, byte_offsets[offsets]).cast(pa.binary())

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        token_lists = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_lists, self.decode(token_lists)], ["token_ids", "decoded"]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = list_array(*self._automaton.encode(*flat_bytes(words)))
        added_indices = pc.index_in(words, pa.array(self._added, pa.string()))
        combined = pa.concat_arrays(
            [
                encoded,
                pa.array(
                    [[token_id] for token_id in self._added.values()], encoded.type
                ),
            ]
        )
        return combined.take(
            pc.coalesce(pc.add(added_indices, len(words)), np.arange(len(words)))
        )


class LibraryTokenizer(ByteLevelTokenizer):
    """Tokenizer that encodes distinct words with `tokenizers`, several times faster than passing full texts.

    The first `_WORD_CACHE_BYTES` of words seen are cached, which covers the common ones.
    """

    def __init__(self, path: str) -> None:
        super().__init__(json.loads(Path(path).read_text(encoding="utf-8")))
        self._library = tokenizers.Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._remembered = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._remembered
        positions = pc.index_in(cached_words, words)
        is_new = np.ones(len(words), bool)
        is_new[positions.drop_null().to_numpy()] = False
        new_ids = self._ask_library(new_words := words.filter(is_new))
        if cached_words.nbytes + new_words.nbytes <= _WORD_CACHE_BYTES:
            self._remembered = pa.concat_arrays(
                [cached_words, new_words]
            ), pa.concat_arrays([cached_ids, new_ids])
        order = np.argsort(
            np.concatenate([positions.drop_null().to_numpy(), np.flatnonzero(is_new)])
        )
        return pa.concat_arrays(
            [cached_ids.filter(positions.is_valid()), new_ids]
        ).take(order)

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        ids, word_indices = [], [np.zeros(0, np.int64)]
        for span in slice_texts(words, _LIBRARY_CALL_BYTES):
            chunk = words[span].to_numpy(zero_copy_only=False).tolist()
            encoding = self._library.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_indices.append(np.array(encoding.word_ids, np.int64) + span.start)
        lengths = np.bincount(np.concatenate(word_indices), minlength=len(words))
        return list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points, starting at U+0100, to their bytes. Printable Latin-1 needs no mapping."""
    unprintable = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return {0x100 + index: byte for index, byte in enumerate(unprintable)}


def _validate_tokenizer_definition(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type", "BPE") != "BPE"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE with the standard word pattern and no normalizer is supported."
        )


def encode(documents_df: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """Tokenize each text into a `token_ids` column, without truncation or a shuffle.

    Special tokens are not inserted, but any that appear in the text are mapped to their IDs. Null and
    empty texts produce no tokens.
    """
    token_ids = apply_text_model(
        documents_df.sparkSession, tokenizer, ByteLevelTokenizer.encode, "array<int>"
    )
    return documents_df.withColumn("token_ids", token_ids)


def decode(df: DataFrame, tokenizer: AutomatonTokenizer) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` text column.

    Null and unknown IDs are skipped, and a null array decodes to an empty string. Invalid UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_tokenizer = broadcast(df.sparkSession, tokenizer)

    def decode_batch(token_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_tokenizer.value.decode(chunk)
                for _, chunk in iter_id_chunks(token_lists, None)
            ]
        )

    return df.withColumn(
        "decoded", _as_text(F.arrow_udf(decode_batch, "binary")("token_ids"))
    )


def round_trip(documents_df: DataFrame, tokenizer: AutomatonTokenizer) -> DataFrame:
    """Encode and then decode each text, using one Python worker per task instead of two."""
    result_type = "token_ids array<int>, decoded binary"
    result = apply_text_model(
        documents_df.sparkSession,
        tokenizer,
        AutomatonTokenizer.encode_and_decode,
        result_type,
    )
    return with_struct_fields(documents_df, result).withColumn(
        "decoded", _as_text(F.col("decoded"))
    )


def _as_text(decoded_bytes: Column) -> Column:
    return F.make_valid_utf8(decoded_bytes.cast("string"))


def id_source_column(tokenizer: ByteLevelTokenizer | None) -> Column:
    """Return the input column for `iter_id_chunks`: `text` if a tokenizer is given, otherwise `token_ids`."""
    return sanitized_text() if tokenizer else F.col("token_ids").cast("array<int>")


def iter_id_chunks(
    source: pa.Array, tokenizer: ByteLevelTokenizer | None
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield (row slice, token IDs) pairs from `id_source_column` values, in chunks of a few megabytes."""
    if tokenizer:
        return ((span, tokenizer.encode(source[span])) for span in slice_texts(source))
    lengths = pc.fill_null(pc.list_value_length(source), 0).to_numpy()
    return ((span, source[span]) for span in slice_by_size(lengths, _IDS_PER_CHUNK))


def append_end_id(
    token_lists: pa.ListArray, end_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token IDs and offsets, appending `end_id` to each list if it is given."""
    ids, offsets = flat_values(token_lists)
    if end_id is None:
        return ids, offsets
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
