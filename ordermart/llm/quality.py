"""Document quality scoring with a weighted k-nearest-neighbours classifier in a latent semantic space.

Each word produces three terms: the word itself, its shape (`Word,` becomes `Aa,`) and a repetition feature.
A text is represented by the square roots of its counts of the terms with the highest document frequency,
projected onto the top singular vectors of a labelled sample (Deerwester et al., "Indexing by Latent Semantic
Analysis", 1990). There is no IDF weighting, since rare terms indicate topic rather than quality. The sample's
vectors are broadcast, and each block of documents is compared with all of them in one exact matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.ragged import (
    flat_bytes,
    flat_values,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    string_array,
)
from ordermart.llm.tasks import apply_text_model
from ordermart.llm.training import (
    count_document_frequencies,
    sample_labelled_documents,
    map_sample,
)
from ordermart.llm.words import (
    WordBatch,
    build_char_class_table,
    classify_bytes,
    split_on_whitespace,
)

THRESHOLD = 0.7
TRAINING_DOCUMENTS = 6000
MAX_TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
VOTE_WEIGHT_EXPONENT = 8

# Character classes and their symbols. In a word shape, each run of one class collapses to a single symbol.
_SHAPE_CLASSES = (r"[\p{L}\p{M}]", r"\p{Lu}", r"\p{N}")
_SHAPE_MARKS = np.frombuffer(b"?aA0", np.uint8)
# Words never contain spaces, so repetition and shape terms cannot collide with them.
_REPETITION_TERMS = pa.array(["new pair", "repeated pair", "repeated word"])
_TEXTS_PER_BLOCK = 128
_TIE_TOLERANCE = 1e-12


def _extract_word_shapes(words: pa.Array, char_class_table: np.ndarray) -> pa.Array:
    data, offsets = flat_bytes(words)
    classes = classify_bytes(data, char_class_table)
    keep_mask = classes == 0
    keep_mask[1:] |= classes[1:] != classes[:-1]
    keep_mask[offsets[:-1]] = True
    shapes = string_array(
        np.where(classes, _SHAPE_MARKS[classes], data)[keep_mask],
        lengths_to_offsets(keep_mask)[offsets],
    )
    return pc.binary_join_element_wise("shape", shapes.cast(pa.string()), " ")


def _classify_repetitions(words: WordBatch) -> np.ndarray:
    """Classify the bigram ending at each word within its text, returning indices into `_REPETITION_TERMS`."""
    text_indices = offsets_to_row_indices(words.offsets)
    codes = words.codes.astype(np.int64)
    previous_codes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(codes, 1), -1
    )
    bigram_keys = (text_indices * (len(words.distinct) + 1) + previous_codes + 1) * len(
        words.distinct
    ) + codes
    return np.where(codes == previous_codes, 2, pd.Index(bigram_keys).duplicated())


def extract_terms(texts: pa.Array, char_class_table: np.ndarray) -> WordBatch:
    words = split_on_whitespace(texts)
    terms = pa.concat_arrays(
        [
            pc.utf8_lower(words.distinct),
            _extract_word_shapes(words.distinct, char_class_table),
            _REPETITION_TERMS,
        ]
    )
    vocab_size = len(words.distinct)
    codes = np.column_stack(
        [
            words.codes,
            vocab_size + words.codes,
            2 * vocab_size + _classify_repetitions(words),
        ]
    )
    return WordBatch(terms, codes.ravel(), words.offsets * 3).respelled(terms)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class TermSpace:
    terms: pa.Array
    classes_of: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield L2-normalized vectors of square-root term counts, one block of texts at a time."""
        term_batch = extract_terms(texts, self.classes_of)
        width = len(self.terms) + 1
        columns = pc.fill_null(
            pc.index_in(term_batch.distinct, self.terms), width - 1
        ).to_numpy()
        for start in range(0, len(texts), _TEXTS_PER_BLOCK):
            offsets = term_batch.offsets[start : start + _TEXTS_PER_BLOCK + 1]
            flat_indices = (
                offsets_to_row_indices(offsets) * width
                + columns[term_batch.codes[offsets[0] : offsets[-1]]]
            )
            counts = np.bincount(
                flat_indices, minlength=(len(offsets) - 1) * width
            ).reshape(-1, width)
            yield _normalize_rows(np.sqrt(counts[:, :-1]))


@dataclass(frozen=True)
class QualityModel:
    space: TermSpace
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def judge(self, texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                self._vote(_normalize_rows(block @ self.basis))
                for block in self.space.vectors(texts)
            ]
        )
        return pc.if_else(pc.equal(pc.utf8_trim_whitespace(texts), ""), 0.0, scores)

    def _vote(self, latent: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(latent))
        cosines = latent @ self.examples.T
        k = min(self.neighbours, len(self.labels))
        cutoff = np.partition(cosines, -k, axis=1)[:, -k, None]
        rows, neighbours = np.divmod(
            np.flatnonzero(
                cosines >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
            ),
            len(self.labels),
        )
        weights = cosines[rows, neighbours] ** self.sharpness
        positive, total = (
            np.bincount(rows, votes, len(latent))
            for votes in (weights * self.labels[neighbours], weights)
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(latent), self.labels.mean()),
            where=total > 0,
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = TRAINING_DOCUMENTS,
    max_terms: int = MAX_TERMS,
    dimensions: int = DIMENSIONS,
    num_neighbours: int = NEIGHBOURS,
    weight_exponent: float = VOTE_WEIGHT_EXPONENT,
) -> QualityModel:
    """Fit a model on at most `sample_size` labelled documents; `labels` has `doc_id` and `label` (1 = high quality).

    The factorised matrix is at most `sample_size` by `max_terms`, and the model holds at most
    `sample_size + max_terms` vectors of size `dimensions`. Each neighbour's vote is weighted by its cosine
    similarity raised to `weight_exponent`.
    """
    sample = sample_labelled_documents(documents, labels, sample_size)
    char_class_table = build_char_class_table(*_SHAPE_CLASSES)
    doc_freqs = count_document_frequencies(
        sample, lambda texts: extract_terms(texts, char_class_table)
    )
    top_terms = (
        doc_freqs.selectExpr("term", "ones + zeros AS texts")
        .orderBy(F.desc("texts"), "term")
        .limit(max_terms)
        .toArrow()
    )
    space = TermSpace(top_terms["term"].combine_chunks(), char_class_table)

    def to_sparse_vectors(_: int, batch: pa.RecordBatch) -> dict:
        dense = np.concatenate(
            [block.astype(np.float32) for block in space.vectors(batch["text"])]
        )
        nonzero = np.nonzero(dense)
        offsets = lengths_to_offsets(np.count_nonzero(dense, axis=1))
        columns = list_array(nonzero[1].astype(np.int32), offsets)
        weights = list_array(dense[nonzero], offsets)
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "columns": columns,
            "weights": weights,
        }

    schema = "doc_id long, label int, columns array<int>, weights array<float>"
    vectors = map_sample(sample, to_sparse_vectors, schema).toArrow().sort_by("doc_id")
    (columns, offsets), (weights, _) = flat_values(vectors["columns"]), flat_values(
        vectors["weights"]
    )
    matrix = np.zeros((len(vectors), len(space.terms)), np.float32)
    matrix[offsets_to_row_indices(offsets), columns] = weights
    basis = _top_singular_vectors(matrix, dimensions)
    examples = _normalize_rows((matrix @ basis).astype(float))
    return QualityModel(
        space,
        basis.astype(float),
        examples,
        vectors["label"].to_numpy(),
        num_neighbours,
        weight_exponent,
    )


def _top_singular_vectors(
    matrix: np.ndarray, dimensions: int, num_iterations: int = 4
) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized SVD (Halko, Martinsson and Tropp, 2011)."""
    sketch = np.random.default_rng(0).standard_normal(
        (len(matrix), min(2 * dimensions, *matrix.shape)), np.float32
    )
    for _ in range(num_iterations):
        basis = np.linalg.qr(matrix.T @ sketch).Q
        sketch = matrix @ basis
    return basis @ np.linalg.svd(sketch, full_matrices=False).Vh[:dimensions].T


def _score_column(documents: DataFrame, model: QualityModel) -> Column:
    return apply_text_model(documents.sparkSession, model, QualityModel.judge, "double")


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column: the weighted fraction of a document's nearest neighbours labelled high quality.

    Scoring uses the full text and needs no shuffle. Examples tied with the k-th neighbour also vote. Null, empty
    or blank text scores 0. Text with no similar example gets the training sample's positive rate, or 1 if the
    sample was empty.
    """
    return documents.withColumn("score", _score_column(documents, model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose quality score is at least `threshold`, leaving their columns unchanged."""
    return documents.where(_score_column(documents, model) >= threshold)
