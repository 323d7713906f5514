"""Classifier training utilities: bounded sampling of labelled documents and document frequency counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.ragged import offsets_to_row_indices, slice_texts
from ordermart.llm.tasks import sanitized_text
from ordermart.llm.words import WordBatch
from ordermart.operators.keyed import greatest_per_key
from ordermart.session import checkpoint_with_metric, stage_as_parquet

MAX_COPIES_PER_GROUP = 3

_HASH_RANGE = 1 << 62


def sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` full texts with their `label` by `doc_id` hash, and stage them for reuse.

    `labels_df` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and duplicate IDs resolve
    to the maximum label and text. Texts with the same MinHash are treated as near-duplicates and capped at
    `MAX_COPIES_PER_GROUP` per label, so heavily duplicated text cannot bias the term statistics.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col("label").try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels_df, count = checkpoint_with_metric(
        doc_labels_df.join(documents_df.select("doc_id").distinct(), "doc_id"),
        "count(*)",
    )
    # Downsample first so the single task that applies the limit receives on the order of `limit` rows.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    sampled_labels_df = (
        doc_labels_df.filter(sample_key * (count or 0) <= 2 * limit)
        .orderBy(sample_key)
        .limit(limit)
    )

    texts_df = (
        documents_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("text", sanitized_text())
    )
    tokenized_df = greatest_per_key(texts_df, ["doc_id"], ["text"]).withColumn(
        "words", F.split("text", " ")
    )
    shingles = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2), get(words, i + 3)))"
    sample_df = tokenized_df.selectExpr(
        "bigint(doc_id) AS doc_id", "label", "text", f"array_min({shingles}) AS family"
    )
    sample_df = stage_as_parquet(sample_df, "labelled")
    # Cap near-duplicate groups using only IDs, to avoid shuffling a large group's texts to one task.
    buckets = sample_df.groupBy(
        "family", "label", F.pmod(F.xxhash64("doc_id"), F.lit(MAX_COPIES_PER_GROUP))
    )
    retained_ids_df = stage_as_parquet(
        buckets.agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "labelled-ids"
    )
    return sample_df.join(F.broadcast(retained_ids_df), "doc_id", "left_semi").drop(
        "family"
    )


def map_sample(
    sample_df: DataFrame, func: Callable[[int, pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func(label, rows)` to single-label chunks of the sample and return the resulting columns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                rows = batch.filter(pc.equal(batch["label"], label))
                for span in slice_texts(rows["text"]):
                    yield pa.record_batch(func(label, rows[span]))

    return sample_df.mapInArrow(map_batches, schema)


def count_document_frequencies(
    sample_df: DataFrame, extract_terms: Callable[[pa.Array], WordBatch]
) -> DataFrame:
    """Count the sampled documents containing each `term`, for label 1 (`ones`) and label 0 (`zeros`)."""

    def count_batch(label: int, batch: pa.RecordBatch) -> dict:
        terms = extract_terms(batch["text"])
        term_codes = pc.unique(
            terms.codes.astype(np.int64) * len(batch)
            + offsets_to_row_indices(terms.offsets)
        ).to_numpy() // len(batch)
        doc_counts = np.bincount(term_codes, minlength=len(terms.distinct))
        return {
            "term": terms.distinct,
            "ones": doc_counts * label,
            "zeros": doc_counts * (1 - label),
        }

    counts_df = map_sample(sample_df, count_batch, "term string, ones long, zeros long")
    return counts_df.groupBy("term").agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")
    )
