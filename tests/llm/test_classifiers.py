import random
import zlib
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import quality, queries, toxicity
from ordermart.llm.training import MAX_COPIES_PER_GROUP, sample_labelled_documents
from tests.comparing import collect_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    make_df,
    generate_text,
    read_stored_rows,
)

# The toxic words and spam are synthetic; nonsense words stand in for insults.
TOXIC_WORDS = "grumbo snarfle Blorp"
LABEL_SCHEMA = "doc_id long, label int"


def generate_spam(seed: int) -> str:
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 50).split())


def accuracy_by_label(
    rows: list[dict], true_labels: dict[int, int]
) -> dict[int, float]:
    """Return the per-class accuracy on held-out labelled documents."""
    label_pairs = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    return {
        label: np.mean(
            [
                predicted == label
                for true_label, predicted in label_pairs
                if true_label == label
            ]
        )
        for label in (0, 1)
    }


@pytest.fixture(scope="module")
def toxicity_model(spark) -> toxicity.ToxicityModel:
    texts = [
        generate_text(doc_id, 60) + (f" {TOXIC_WORDS}" if doc_id % 5 == 0 else "")
        for doc_id in range(150)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)], LABEL_SCHEMA
    )
    return toxicity.fit(
        with_conflicting_columns(make_df(spark, "documents", enumerate(texts))),
        labels_df,
    )


@pytest.fixture(scope="module")
def quality_model(spark) -> quality.QualityModel:
    texts = [
        generate_text(doc_id, 50) if doc_id % 4 else generate_spam(doc_id)
        for doc_id in range(80)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)], LABEL_SCHEMA
    )
    return quality.fit(
        with_conflicting_columns(make_df(spark, "documents", enumerate(texts))),
        labels_df,
        dimensions=8,
    )


def test_sample_is_bounded_and_handles_invalid_labels_and_duplicates(spark):
    duplicates = [(doc_id, generate_text(0, 30)) for doc_id in range(100, 140)]
    documents_df = make_df(spark, "documents", EDGE_CASE_DOCUMENTS[:-1] + duplicates)
    edge_case_labels = [
        (1, 1),
        (2, None),
        (4, 7),
        (6, 0),
        (6, 1),
        (8, 0),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(
        edge_case_labels + [(doc_id, 1) for doc_id, _ in duplicates], LABEL_SCHEMA
    )
    sample_df = sample_labelled_documents(documents_df, labels_df, 100).select(
        "doc_id", "label"
    )
    assert collect_tuples(sample_df.filter("doc_id < 100")) == [(1, 1), (6, 1), (8, 0)]
    assert sample_df.filter("doc_id >= 100").count() == MAX_COPIES_PER_GROUP
    distinct_df = make_df(
        spark,
        "documents",
        [(doc_id, generate_text(doc_id, 30)) for doc_id, _ in duplicates],
    )
    assert sample_labelled_documents(distinct_df, labels_df, 12).count() == 12


@pytest.mark.parametrize("label", queries.HELD_OUT_FOLDS)
def test_training_labels_exclude_held_out_fold(spark, small_data, label):
    num_folds, held_out_fold = {"quality": (4, 2), "toxic": (5, 0)}[label]
    doc_ids = [doc_id for doc_id, *_ in read_stored_rows(small_data, "labels")]
    expected = [
        doc_id
        for doc_id in doc_ids
        if zlib.crc32(str(doc_id).encode()) % num_folds != held_out_fold
    ]
    assert sorted(
        doc_id
        for doc_id, _ in collect_tuples(
            queries.read_training_labels(spark, small_data, label)
        )
    ) == sorted(expected)


def reference_segments(prefix_sums: list[int], low: int, high: int) -> list[tuple]:
    """Find the shortest maximum-scoring segment by brute force, then recurse to its left and right."""
    spans = combinations(range(low, high + 1), 2)
    start, stop = max(
        spans,
        key=lambda span: (
            prefix_sums[span[1]] - prefix_sums[span[0]],
            span[0] - span[1],
        ),
        default=(low, low),
    )
    if (score := prefix_sums[stop] - prefix_sums[start]) <= 0:
        return []
    return [
        *reference_segments(prefix_sums, low, start),
        (start, stop - 1, score),
        *reference_segments(prefix_sums, stop, high),
    ]


def test_find_maximal_segments_matches_brute_force():
    rng = random.Random(5)
    for _ in range(500):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(25))]
        prefix_sums = [0, *accumulate(scores)]
        positive_steps = [
            (i, prefix_sums[i], prefix_sums[i + 1])
            for i, score in enumerate(scores)
            if score > 0
        ]
        assert toxicity.find_maximal_segments(positive_steps) == reference_segments(
            prefix_sums, 0, len(scores)
        )


def test_detects_all_short_toxic_passages_in_long_text(spark, toxicity_model):
    text = f"{generate_text(1000, 20_000)} {TOXIC_WORDS.upper()} {generate_text(1001, 20_000)} ({TOXIC_WORDS}) {generate_text(1002, 10)}"
    documents_df = make_df(spark, "documents", [(0, "vé wö"), (1, text)]).coalesce(1)
    clean_row, toxic_row = collect_records(
        toxicity.score_toxicity(documents_df, toxicity_model)
    )
    assert [
        text[passage["start"] : passage["end"]] for passage in toxic_row["passages"]
    ] == [TOXIC_WORDS.upper(), TOXIC_WORDS]
    assert (
        clean_row["passages"] == []
        and clean_row["score"] < 0.1 < 0.9 < toxic_row["score"]
    )


def test_detects_repeated_toxic_phrase_through_end_of_long_text(toxicity_model):
    text = "\n".join(
        f"{generate_text(2000 + i, 17)} {TOXIC_WORDS}" for i in range(1000)
    )
    (prediction,) = toxicity_model.judge(pa.array([text])).to_pylist()
    assert (
        prediction["score"] > 0.9
        and len(text[prediction["passages"][-1]["end"] :].split()) <= 100
    )


@pytest.mark.parametrize(
    "gap, counted_every", [(1, 101), (20, 120), (100, 200), (101, 101)]
)
def test_lexicon_skips_repeats_within_100_words_of_last_counted_match(
    toxicity_model, gap, counted_every
):
    lexicon = toxicity.Lexicon(
        pa.array(["x"]), np.array([2.0]), toxicity_model.lexicon.word_characters
    )
    text = " ".join("o" if position % gap else "x" for position in range(650))
    matches = lexicon.scan(pa.array([text, text]))
    word_positions = (matches.starts - matches.texts * len(text)) // 2
    assert word_positions.tolist() == 2 * list(range(0, 650, counted_every))


def test_drop_toxic_removes_only_toxic_rows_and_preserves_edge_cases(
    spark, toxicity_model
):
    documents_df = with_conflicting_columns(
        make_df(
            spark,
            "documents",
            [*EDGE_CASE_DOCUMENTS, (20, TOXIC_WORDS), (None, TOXIC_WORDS)],
        )
    )
    assert collect_tuples(
        toxicity.drop_toxic(documents_df, toxicity_model)
    ) == collect_tuples(documents_df.filter(f"NOT text <=> '{TOXIC_WORDS}'"))
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(
            toxicity.score_toxicity(documents_df, toxicity_model).select("score")
        )
    )


def test_knn_scores_match_full_sort(quality_model):
    texts = pa.array(
        [
            f"{generate_text(i, i % 60)} {generate_spam(i)[: i * 2]}"
            for i in range(1, 200)
        ]
    )
    latent_vectors = (
        np.concatenate(list(quality_model.space.vectors(texts))) @ quality_model.basis
    )
    expected = []
    for similarities in (
        latent_vectors
        @ quality_model.examples.T
        / np.linalg.norm(latent_vectors, axis=1)[:, None]
    ):
        nearest = np.argsort(-similarities)[: quality.NEIGHBOURS]
        expected.append(
            np.average(
                quality_model.labels[nearest],
                weights=similarities[nearest] ** quality.VOTE_WEIGHT_EXPONENT,
            )
        )
    assert quality_model.judge(texts).to_pylist() == pytest.approx(expected)
    assert min(expected) < 0.1 and max(expected) > 0.9


def test_drop_low_quality_removes_only_spam_and_blank_texts(spark, quality_model):
    high_quality_rows = [
        (20, generate_text(200, 40)),
        (20, generate_text(200, 40)),
        (None, generate_text(201, 60_000)),
    ]
    low_quality_rows = [(21, generate_spam(202)), (22, None), (23, ""), (24, " \n")]
    filtered_df = quality.drop_low_quality(
        with_conflicting_columns(
            make_df(spark, "documents", high_quality_rows + low_quality_rows)
        ),
        quality_model,
    )
    assert collect_tuples(filtered_df) == collect_tuples(
        with_conflicting_columns(make_df(spark, "documents", high_quality_rows))
    )
    scored_df = quality.score(
        with_conflicting_columns(make_df(spark, "documents", EDGE_CASE_DOCUMENTS)),
        quality_model,
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_tuples(scored_df.select("score"))
    )


def test_models_fitted_without_labels_keep_non_blank_documents(spark):
    documents_df = make_df(
        spark, "documents", [(1, TOXIC_WORDS), (2, generate_spam(1))]
    )
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    assert (
        toxicity.drop_toxic(documents_df, toxicity.fit(documents_df, labels_df)).count()
        == 2
    )
    assert (
        quality.drop_low_quality(
            documents_df, quality.fit(documents_df, labels_df)
        ).count()
        == 2
    )


def test_toxicity_accuracy_on_held_out_documents(spark, large_data):
    rows = collect_records(queries.toxicity_scores(spark, large_data))
    accuracy = accuracy_by_label(
        rows,
        {
            doc_id: is_toxic
            for doc_id, _, is_toxic in read_stored_rows(large_data, "labels")
        },
    )
    assert len(rows) == 10_000 and accuracy[0] > 0.99 and accuracy[1] > 0.9, accuracy


def test_quality_accuracy_on_held_out_documents(spark, large_data):
    rows = collect_records(queries.quality_scores(spark, large_data))
    accuracy = accuracy_by_label(
        rows,
        {
            doc_id: is_high_quality
            for doc_id, is_high_quality, _ in read_stored_rows(large_data, "labels")
        },
    )
    assert len(rows) == 10_000 and accuracy[0] > 0.95 and accuracy[1] > 0.98, accuracy
