"""Build training sequences from raw documents: drop toxic, low-quality and near-duplicate documents, then pack the rest.

Each stage takes the Spark session, the previous stage's output and the data directory containing the
labels. All stages except the last only filter rows. The quality stage drops null, empty and blank texts,
and the deduplication stage drops duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import packing, quality, simhash, toxicity
from ordermart.llm.queries import (
    read_table,
    read_training_labels,
    build_training_sequences,
)
from ordermart.session import stage_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.drop_low_quality(
        docs, quality.fit(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ids and its position in a training sequence."""
    return packing.explode_pieces(build_training_sequences(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_poor),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
