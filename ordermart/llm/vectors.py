"""Shared vector search utilities: embedding filtering, matrix conversion and top-k ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.ragged import flat_values
from ordermart.operators.keyed import greatest_per_key, top_per_key


def filter_finite_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null ID and only finite vector elements."""
    is_valid = "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('infinity'))"
    return embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS embedding"
    ).filter(is_valid)


def deduplicate_by_id(embeddings_df: DataFrame) -> DataFrame:
    """Filter to finite vectors and deduplicate by `vec_id`, keeping the greatest embedding."""
    return greatest_per_key(
        filter_finite_vectors(embeddings_df), ["vec_id"], ["embedding"]
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector, or padded or truncated to `width`."""
    values, offsets = flat_values(vectors)
    lengths = np.diff(offsets)
    padded = np.zeros((len(lengths), lengths.max(initial=width or 1)), values.dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded[:, :width]


def rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` results per query as `query_id`, `rank`, `vec_id` and `score`.

    Results are ranked by descending score, with ties broken by ascending `vec_id`.
    """
    top_k_df = top_per_key(candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.selectExpr("query_id", "position AS rank", "vec_id", "score")
