"""Toxicity classification based on the maximal-scoring segments of a text.

Each word is scored by its log-odds of appearing in toxic text, under a Dirichlet prior (Monroe, Colaresi
and Quinn, "Fightin' Words", 2008). A linear scan finds all maximal segments (Ruzzo and Tompa, 1999), so
short toxic passages are detected regardless of text length. In clean text the top score follows an extreme
value distribution (Karlin and Altschul, 1990), which gives each segment a p-value. Evidence is summed over
a text's significant passages and calibrated to a probability with logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.ragged import (
    flat_bytes,
    list_array,
    lengths_to_offsets,
    string_array,
)
from ordermart.llm.tasks import apply_text_model, with_struct_fields
from ordermart.llm.training import (
    count_document_frequencies,
    sample_labelled_documents,
    map_sample,
)
from ordermart.llm.words import (
    WordBatch,
    build_char_class_table,
    classify_bytes,
    is_continuation_byte,
)
from ordermart.session import stage_as_parquet

THRESHOLD = 0.5
TRAINING_DOCUMENTS = 50_000
LEXICON_TERMS = 100_000

# Each word's prefix (stem) is also a term, so rare forms share statistics with related words.
_STEM_LETTERS = 5
# Pseudocount added to every term, split between the classes in proportion to their size.
_PRIOR_PSEUDOCOUNT = 4
# Log-odds are set to 0 unless they meet both the minimum magnitude (in nats) and the minimum z-score.
_LEAST_NATS, _LEAST_Z = 1, 3
# Per-word penalty, in nats, that gives the cumulative score of clean text a negative drift.
_DRIFT = 0.03
# A word repeated within this many words of its last counted occurrence adds no evidence.
_REPEAT_WINDOW_WORDS = 100
# Scores are fixed-point integers (thousandths of a nat), so sums do not depend on batching.
_UNITS_PER_NAT = 1000
_SIGNIFICANCE_LEVEL = 0.01
_PREDICTION_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before and after it.

    `lower` is the index of the nearest preceding candidate with a lower starting score.
    """

    first: int
    last: int
    before: int
    after: int
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Find all maximal-scoring segments as (first, last, score) tuples, in linear time.

    `positive_scores` holds the position of each positive score and the cumulative sums before and after it.
    """
    candidates: list[_Candidate] = []
    for last, before, after in positive_scores:
        first, lower = last, len(candidates) - 1
        while lower >= 0 and not (
            candidates[lower].before < before and candidates[lower].after >= after
        ):
            previous = candidates[lower]
            if previous.before < before:
                first, before = previous.first, previous.before
                del candidates[lower:]
            lower = previous.lower
        candidates.append(_Candidate(first, last, before, after, lower))
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in candidates
    ]


class Segments(NamedTuple):
    """The segments found in a batch of texts, with the word count of each text."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    log_odds: np.ndarray
    text_words: np.ndarray

    def excess(self) -> np.ndarray:
        """Return each segment's score in excess of the minimum possible segment score."""
        return self.log_odds - (_LEAST_NATS - _DRIFT)


def _split_words(
    texts: pa.Array, word_characters: np.ndarray
) -> tuple[WordBatch, np.ndarray, np.ndarray]:
    """Split texts into lowercase words and return them with their start and end byte offsets."""
    data, offsets = flat_bytes(texts)
    in_word = classify_bytes(data, word_characters)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(in_word[boundaries[:-1]])
    words = WordBatch.of(
        string_array(data, boundaries).take(word_runs),
        np.searchsorted(boundaries[word_runs], offsets),
    )
    return (
        words.respelled(pc.utf8_lower(words.distinct)),
        boundaries[word_runs],
        boundaries[word_runs + 1],
    )


def _vocabulary_with_stems(words: WordBatch) -> pa.Array:
    """Return the distinct words followed by their stems."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LETTERS), "-", ""
    )
    return pa.concat_arrays([words.distinct, stems])


def _extract_terms(words: WordBatch) -> WordBatch:
    codes = np.column_stack([words.codes, len(words.distinct) + words.codes])
    vocabulary = _vocabulary_with_stems(words)
    return WordBatch(vocabulary, codes.ravel(), 2 * words.offsets).respelled(vocabulary)


def _find_recent_repeats(words: WordBatch, positions: np.ndarray) -> np.ndarray:
    """Return the positions whose word was already counted within the repeat window in the same text.

    Repeats are not counted, so they do not reset the window.
    """
    positions = positions[np.argsort(words.codes[positions], kind="stable")]
    text_indices = np.searchsorted(words.offsets, positions, "right")
    in_window = (
        (np.diff(words.codes[positions]) == 0)
        & (np.diff(text_indices) == 0)
        & (np.diff(positions) <= _REPEAT_WINDOW_WORDS)
    )
    repeats, last_counted = [], 0
    for previous, position in zip(
        positions[:-1][in_window].tolist(), positions[1:][in_window].tolist()
    ):
        if not repeats or repeats[-1] != previous:
            last_counted = previous
        if position - last_counted <= _REPEAT_WINDOW_WORDS:
            repeats.append(position)
    return np.array(repeats, np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of discriminative terms. A word uses its own score or its stem's, whichever has greater magnitude."""

    terms: pa.Array
    log_odds: np.ndarray
    word_characters: np.ndarray

    def scan(self, texts: pa.Array) -> Segments:
        words, starts, ends = _split_words(texts, self.word_characters)
        term_indices = pc.fill_null(
            pc.index_in(_vocabulary_with_stems(words), self.terms), len(self.terms)
        ).to_numpy()
        word_scores, stem_scores = (
            np.rint(np.append(self.log_odds, 0) * _UNITS_PER_NAT)
            .astype(np.int64)[term_indices]
            .reshape(2, -1)
        )
        scores = np.where(
            np.abs(word_scores) >= np.abs(stem_scores), word_scores, stem_scores
        )[words.codes]
        scores[_find_recent_repeats(words, np.flatnonzero(scores))] = 0
        scores -= round(_DRIFT * _UNITS_PER_NAT)
        prefix_sums = lengths_to_offsets(scores)
        positions = np.flatnonzero(scores > 0)
        positive_scores = zip(
            positions.tolist(),
            prefix_sums[positions].tolist(),
            prefix_sums[positions + 1].tolist(),
        )
        segments = [
            (text_index, *segment)
            for text_index, count in enumerate(
                np.diff(np.searchsorted(positions, words.offsets)).tolist()
            )
            for segment in find_maximal_segments(islice(positive_scores, count))
        ]
        text_indices, first, last, segment_scores = (
            np.array(segments, np.int64).reshape(-1, 4).T
        )
        return Segments(
            text_indices,
            starts[first],
            ends[last],
            segment_scores / _UNITS_PER_NAT,
            np.diff(words.offsets),
        )


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text.

    In a text of `n` words, the expected number of segments with an excess score of at least `s` is
    `n * rate * exp(-decay * s)`.
    """

    rate: float
    decay: float

    def p_values(self, segments: Segments) -> np.ndarray:
        expected = (
            segments.text_words[segments.texts]
            * self.rate
            * np.exp(-self.decay * segments.excess())
        )
        return np.maximum(-np.expm1(-expected), np.finfo(float).tiny)

    def evidence(self, segments: Segments) -> np.ndarray:
        """Return each text's log-scaled total surprisal over significant segments, falling back to its best segment."""
        p_values = self.p_values(segments)
        n_texts = len(segments.text_words)
        surprisal = np.bincount(
            segments.texts,
            -np.log(p_values) * (p_values <= _SIGNIFICANCE_LEVEL),
            n_texts,
        ).astype(float)
        np.maximum.at(surprisal, segments.texts, -np.log(p_values))
        return np.log1p(surprisal)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        segments = self.lexicon.scan(texts)
        p_values = self.chance.p_values(segments)
        data, offsets = flat_bytes(texts)
        continuation_offsets = np.flatnonzero(is_continuation_byte(data))
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                offsets[segments.texts],
                segments.starts,
                segments.ends,
            )
        )
        fields = {
            "start": starts - text_starts,
            "end": ends - text_starts,
            "log_odds": segments.log_odds,
            "p_value": p_values,
        }
        is_significant = p_values <= _SIGNIFICANCE_LEVEL
        passages = list_array(
            pa.record_batch(fields).to_struct_array().filter(is_significant),
            np.searchsorted(segments.texts[is_significant], np.arange(len(texts) + 1)),
        )
        score = _logistic(self.intercept + self.slope * self.chance.evidence(segments))
        return pa.StructArray.from_arrays([score, passages], ["score", "passages"])


def fit(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_terms: int = LEXICON_TERMS,
) -> ToxicityModel:
    """Train on up to `max_documents` labelled documents. `labels_df` has `doc_id` and `label` (1 = toxic).

    The model keeps up to `max_terms` of the most discriminative terms. Calibration uses leave-one-out
    lexicons that exclude each text's own counts. If the sample is empty or has no toxic examples, the
    model classifies no text as toxic.
    """
    sample_df = sample_labelled_documents(documents_df, labels_df, max_documents)
    word_characters = build_char_class_table(r"[\p{L}\p{M}\p{N}]")
    counts_df = count_document_frequencies(
        sample_df, lambda texts: _extract_terms(_split_words(texts, word_characters)[0])
    )
    term_scores = _select_discriminative_terms(counts_df, max_terms)
    lexicon = Lexicon(
        term_scores["term"].combine_chunks(),
        term_scores["log_odds"].to_numpy(),
        word_characters,
    )
    leave_one_out_lexicons = [
        replace(lexicon, log_odds=term_scores[name].to_numpy())
        for name in ("less_a_zero", "less_a_one")
    ]

    def summarize_segments(label: int, batch: pa.RecordBatch) -> dict:
        segments = leave_one_out_lexicons[label].scan(batch["text"])
        return {
            "words": [segments.text_words.sum()],
            "segments": [len(segments.texts)],
            "nats": [segments.excess().sum()],
        }

    clean_stats_df = map_sample(
        sample_df.filter("label = 0"),
        summarize_segments,
        "words long, segments long, nats double",
    )
    # Add-one smoothing (one segment of one nat) keeps the distribution defined if clean texts have no segments.
    n_words, n_segments, total_excess = (
        (total or 0) + 1 for total in clean_stats_df.groupBy().sum().first()
    )
    null_distribution = NullDistribution(
        rate=n_segments / n_words, decay=n_segments / total_excess
    )

    def compute_evidence(label: int, batch: pa.RecordBatch) -> dict:
        return {
            "label": batch["label"],
            "evidence": null_distribution.evidence(
                leave_one_out_lexicons[label].scan(batch["text"])
            ),
        }

    calibration_data = map_sample(
        sample_df, compute_evidence, "label int, evidence double"
    ).toArrow()
    calibration_data = calibration_data.sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    return ToxicityModel(
        lexicon,
        null_distribution,
        *_fit_logistic(
            calibration_data["evidence"].to_numpy(),
            calibration_data["label"].to_numpy(),
        ),
    )


def _select_discriminative_terms(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the top terms by z-score, with their log-odds and leave-one-out log-odds for each class."""
    counts_df = stage_as_parquet(counts_df, "term-counts")
    toxic_total, clean_total = (
        (total or 0) + 1 for total in counts_df.groupBy().sum("ones", "zeros").first()
    )
    toxic_prior, clean_prior = (
        _PRIOR_PSEUDOCOUNT * total / (toxic_total + clean_total)
        for total in (toxic_total, clean_total)
    )

    def compute_log_odds_and_z(
        held_out_toxic: int, held_out_clean: int
    ) -> tuple[Column, Column]:
        toxic_count = F.greatest(F.col("ones") - held_out_toxic, F.lit(0)) + toxic_prior
        clean_count = (
            F.greatest(F.col("zeros") - held_out_clean, F.lit(0)) + clean_prior
        )
        log_odds = F.log(toxic_count / toxic_total) - F.log(clean_count / clean_total)
        z = F.abs(log_odds) / F.sqrt(1 / toxic_count + 1 / clean_count)
        return log_odds, F.when(F.abs(log_odds) >= _LEAST_NATS, z)

    variants = {
        "log_odds": compute_log_odds_and_z(0, 0),
        "less_a_one": compute_log_odds_and_z(1, 0),
        "less_a_zero": compute_log_odds_and_z(0, 1),
    }
    max_z = F.greatest(*(z for _, z in variants.values()))
    top_terms_df = (
        counts_df.filter(max_z >= _LEAST_Z).orderBy(max_z.desc(), "term").limit(limit)
    )
    columns = (
        F.when(z >= _LEAST_Z, log_odds).otherwise(0.0).alias(name)
        for name, (log_odds, z) in variants.items()
    )
    return top_terms_df.select("term", *columns).toArrow()


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, n_iterations: int = 50
) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return the intercept and slope.

    The fit is regularized with a small L2 penalty and one synthetic clean example with zero evidence.
    """
    features = np.column_stack([np.ones(len(evidence) + 1), np.append(evidence, 0)])
    targets = np.append(labels, 0)
    weights, ridge = np.zeros(2), 0.1 * np.eye(2)
    for _ in range(n_iterations):
        probabilities = _logistic(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + ridge @ weights
        )
    return float(weights[0]), float(weights[1])


def _toxicity_prediction(documents_df: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_model(
        documents_df.sparkSession, model, ToxicityModel.judge, _PREDICTION_SCHEMA
    )


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the toxicity probability) and `passages` (the significant segments), without a shuffle.

    Each passage spans the zero-based character range `[start, end)`. Texts are not truncated, and identical
    texts get identical scores. Null or empty texts have no passages and get the zero-evidence baseline score.
    """
    return with_struct_fields(documents_df, _toxicity_prediction(documents_df, model))


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with a toxicity score below `threshold`, leaving their columns unchanged."""
    return documents_df.filter(
        _toxicity_prediction(documents_df, model)["score"] < threshold
    )
