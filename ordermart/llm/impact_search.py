"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Each block of integer vectors is stored as an inverted index of segments. A segment lists the vectors that
share an impact (a component truncated to its leading bits) in one dimension (Anh and Moffat, "Pruned Query
Evaluation Using Pre-Computed Impacts", 2006). Scores are accumulated in descending order of impact. Each time
the impact halves, the norm of each vector's residual bounds its final score by the Cauchy-Schwarz inequality.
The search terminates early once these bounds prune most vectors, and the remaining candidates are rescored exactly.

Exact results require evaluating every query against every block. Spark pairs groups of blocks with groups
of queries, so each task holds a bounded number of both and nothing is broadcast.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.ragged import run_head_indices, run_offsets
from ordermart.llm.tasks import MAX_BLOCKS, hash_to_block, group_by_cell
from ordermart.llm.vectors import (
    filter_finite_vectors,
    to_matrix,
    deduplicate_by_id,
    rank_top_k,
)
from ordermart.session import stage_as_parquet

VECTORS_PER_BLOCK = 4096
BLOCKS_PER_TASK = 16
QUERIES_PER_TASK = 8192

_IMPACT_BITS = 5
_QUERIES_PER_BATCH = 512
_PAIRS_PER_BATCH = 1 << 14
# Rescoring a component costs about as much as accumulating this many postings.
_RESCORING_COST = 4
_LONG = np.iinfo(np.int64)


class ImpactBlock(NamedTuple):
    """An impact-ordered inverted index over one block of vectors.

    Segment `s` contributes `impacts[s]` in `dimensions[s]` to the rows `postings[offsets[s] : offsets[s + 1]]`.
    `tiers` holds the offsets of the runs of segments whose impacts have the same bit length. After tier `t`,
    `slack[t, r]` bounds the score error of row `r` for a unit-norm query.
    """

    ids: np.ndarray
    vectors: np.ndarray
    impacts: np.ndarray
    dimensions: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray
    tiers: np.ndarray
    slack: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> ImpactBlock:
        mantissas, exponents = np.frexp(vectors.astype(float))
        impacts = np.ldexp(
            np.trunc(np.ldexp(mantissas, _IMPACT_BITS)), exponents - _IMPACT_BITS
        )
        dimensions, rows = np.nonzero(impacts.T)
        order = np.lexsort(
            (impacts[rows, dimensions] < 0, -np.abs(impacts[rows, dimensions]))
        )
        dimensions, rows = dimensions[order], rows[order]
        offsets = np.union1d(
            run_offsets(impacts[rows, dimensions]), run_offsets(dimensions)
        )
        heads = rows[offsets[:-1]], dimensions[offsets[:-1]]
        tiers = run_offsets(exponents[heads])
        rounding_error = (
            np.linalg.norm(vectors, axis=1)
            * (vectors.shape[1] + 8)
            * np.finfo(np.float32).eps
        )
        slack = [
            np.linalg.norm(vectors - impacts * (exponents >= exponent), axis=1)
            + rounding_error
            for exponent in exponents[heads][tiers[:-1]]
        ]
        downcast_vectors = vectors.astype(
            np.min_scalar_type(min(vectors.min(), ~vectors.max(), -1))
        )
        postings = rows.astype(np.min_scalar_type(len(ids)))
        return cls(
            ids,
            downcast_vectors,
            np.float32(impacts[heads]),
            heads[1],
            offsets,
            postings,
            tiers,
            np.float32(slack),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> ImpactBlock:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(stream := io.BytesIO(), **self._asdict())
        return stream.getvalue()

    def possible_members(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (row, query) pairs that include all of each query's top `k` rows meeting its threshold."""
        norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        weights = np.ascontiguousarray(queries.T / norms, np.float32)
        scaled_thresholds = np.float32(thresholds / norms)
        postings = self.postings.astype(np.intp)
        scores = np.zeros((len(self.ids), len(queries)), np.float32)
        is_candidate = np.ones(scores.shape, bool)
        for (start, stop), slack in zip(pairwise(self.tiers), self.slack):
            for segment in range(start, stop):
                rows = postings[self.offsets[segment] : self.offsets[segment + 1]]
                scores[rows] += (
                    self.impacts[segment] * weights[self.dimensions[segment]]
                )
            scaled_thresholds = np.maximum(
                scaled_thresholds, _top_k_lower_bound(k, scores - slack[:, None])
            )
            is_candidate = scores + slack[:, None] >= scaled_thresholds
            remaining_postings = len(postings) - self.offsets[stop]
            if np.count_nonzero(is_candidate) * len(
                weights
            ) * _RESCORING_COST <= remaining_postings * len(queries):
                break
        return np.divmod(np.flatnonzero(is_candidate), len(queries))

    def rescore(
        self, rows: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products for (row, query) pairs, using Python integers if int64 could overflow."""
        score_bound = (
            np.linalg.norm(self.vectors, axis=1).max()
            * np.linalg.norm(queries, axis=1).max()
        )
        queries = queries.astype(np.int64 if score_bound < _LONG.max / 2 else object)
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            products = np.einsum(
                "ij,ij->i",
                self.vectors[rows[batch]].astype(queries.dtype),
                queries[query_indices[batch]],
            )
            scores[batch] = products.clip(_LONG.min, _LONG.max)
        return scores


def _top_k_lower_bound(k: int, lower_bounds: np.ndarray) -> np.ndarray:
    """Return a lower bound on each column's k-th largest value: the k-th largest of the maxima over groups of rows."""
    num_rows, num_columns = lower_bounds.shape
    if num_rows < k:
        return np.full(num_columns, -np.inf, np.float32)
    num_groups = min(num_rows, 8 * k)
    maxima = (
        lower_bounds[: num_rows - num_rows % num_groups]
        .reshape(-1, num_groups, num_columns)
        .max(axis=0)
    )
    return np.partition(maxima, -k, axis=0)[-k]


def _search_blocks(
    blocks: Iterator[ImpactBlock], queries: pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top `k` across the blocks, using the running k-th score to prune later blocks."""
    query_ids = queries["vec_id"].to_numpy()
    thresholds = np.full(len(queries), -np.inf)
    top_k = np.zeros((3, 0), np.int64)
    for block in blocks:
        vectors = to_matrix(queries["embedding"], block.vectors.shape[1])
        # Take `k + 1`, since one result may be the query itself.
        rows, query_indices = block.possible_members(vectors, thresholds, k + 1)
        scored = np.stack(
            [
                query_indices,
                block.ids[rows],
                block.rescore(rows, vectors, query_indices),
            ]
        )
        top_k = np.hstack(
            [
                top_k,
                scored[
                    :,
                    (scored[1] != query_ids[query_indices])
                    & (scored[2] >= thresholds[query_indices]),
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        top_k = top_k[:, run_head_indices(top_k[0], k)]
        offsets = run_offsets(top_k[0])
        kth_indices = offsets[1:][np.diff(offsets) == k] - 1
        thresholds[top_k[0, kth_indices]] = top_k[2, kth_indices]
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Apply `filter_finite_vectors` and quantise each component `x` to the integer `floor(scale * x)`."""
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * float(scale))
    )
    return filter_finite_vectors(embeddings).withColumn("embedding", quantised)


def build_index(
    embeddings: DataFrame, block_vectors: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Build a persistable index of integer vectors, with about `block_vectors` vectors per (`block`, `content`) row.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded.
    """

    def build_block(rows: pa.Table) -> pa.Table:
        block = ImpactBlock.of(
            rows["vec_id"].to_numpy(),
            to_matrix(rows["embedding"]).astype(np.int64, casting="safe"),
        )
        return pa.table({"block": rows["cell"][:1], "content": [block.to_bytes()]})

    num_blocks = embeddings.count() // block_vectors + 1
    cells = group_by_cell(
        deduplicate_by_id(embeddings),
        hash_to_block("vec_id", num_blocks),
        min(num_blocks, MAX_BLOCKS),
    )
    return stage_as_parquet(
        cells.applyInArrow(build_block, "block int, content binary"), "impact-index"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    task_blocks: int = BLOCKS_PER_TASK,
    task_queries: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return up to `k` top matches per query by inner product: `query_id`, `rank`, `vec_id` and `score`.

    Queries are integer vectors, validated and deduplicated as in `build_index`. A query's own id is excluded
    from its results. Ties go to the smaller `vec_id`. Scores are clamped to the int64 range. Returns no rows
    if the index or the query set is empty.
    """

    def search_cell(blocks: pa.Table, query_table: pa.Table) -> pa.Table:
        results = [
            _search_blocks(
                (
                    ImpactBlock.from_bytes(content.as_py())
                    for content in blocks["content"]
                ),
                batch,
                k,
            )
            for batch in query_table.combine_chunks().to_batches(_QUERIES_PER_BATCH)
        ]
        return pa.concat_tables(results) if results else pa.table({})

    block_groups = max(-(-index.count() // task_blocks), 1)
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    query_groups = max(
        -(-queries.count() // task_queries), -(-parallelism // block_groups)
    )

    def replicate_to_cells(df: DataFrame, block_group_expr: str, query_group_expr: str):
        replicated = df.selectExpr(
            "*",
            f"{block_group_expr} AS block_group",
            f"{query_group_expr} AS query_group",
        )
        cell = F.col("block_group").cast("long") * query_groups + F.col("query_group")
        return group_by_cell(
            replicated, cell, min(block_groups * query_groups, MAX_BLOCKS)
        )

    block_cells = replicate_to_cells(
        index, f"block % {block_groups}", f"explode(sequence(0, {query_groups - 1}))"
    )
    query_cells = replicate_to_cells(
        deduplicate_by_id(queries),
        f"explode(sequence(0, {block_groups - 1}))",
        f"pmod(xxhash64(vec_id), {query_groups})",
    )
    return rank_top_k(
        block_cells.cogroup(query_cells).applyInArrow(
            search_cell, "query_id long, vec_id long, score long"
        ),
        k,
    )
