"""Split batches of texts into dictionary-encoded words, so each distinct word is processed only once."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ordermart.llm.ragged import lengths_to_offsets

# Unicode has no letters, digits or whitespace beyond its first four planes.
_CLASSIFIED_CODE_POINTS = (range(0xD800), range(0xE000, 0x40000))


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words for a batch of texts.

    The words of text `i` are `distinct[codes[offsets[i] : offsets[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> WordBatch:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    def respelled(self, replacements: pa.Array) -> WordBatch:
        """Return a batch with each distinct word replaced, merging any resulting duplicate dictionary entries."""
        merged = WordBatch.of(replacements, self.offsets)
        return WordBatch(merged.distinct, merged.codes[self.codes], self.offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which holds one integer per distinct word, over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.offsets])


def split_on_whitespace(texts: pa.Array) -> WordBatch:
    """Split texts on Unicode whitespace, dropping empty strings."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return WordBatch.of(
        words.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def build_char_class_table(*patterns: str) -> np.ndarray:
    """Build a lookup table from code point to one-based character class ID, with 0 for no match.

    The patterns are evaluated by the `tokenizers` library, so they follow its Unicode version.
    """
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for code_points in _CLASSIFIED_CODE_POINTS:
        characters = "".join(map(chr, code_points))
        for class_id, pattern in enumerate(patterns, 1):
            for run, _ in Split(
                Regex(f"{pattern}+"), "removed", invert=True
            ).pre_tokenize_str(characters):
                table[ord(run[0]) : ord(run[-1]) + 1] = class_id
    return table


def classify_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to its character's class, using a table from `build_char_class_table`."""
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_offsets]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii_offsets] = table[code_points][
        np.cumsum(~is_continuation_byte(non_ascii_bytes)) - 1
    ]
    return classes


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
