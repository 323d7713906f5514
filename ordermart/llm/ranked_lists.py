"""Top-k candidate lists, used for a node's neighbours or a query's search beam.

Each list is one row of `RANKED_LIST_SCHEMA`, sorted by descending score. A member is `fresh` (unvisited)
until an iteration has expanded it.
"""

from __future__ import annotations

import gc
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.ragged import (
    run_head_indices,
    flat_values,
    list_array,
    offsets_to_row_indices,
    run_offsets,
)
from ordermart.llm.tasks import hash_to_block, group_by_cell
from ordermart.session import new_work_dir
from ordermart.sources.files import Folder

RANKED_LIST_SCHEMA = (
    "owner long, members array<long>, scores array<double>, fresh array<boolean>"
)


class Links(NamedTuple):
    """Ranked lists flattened for use within a task, with one entry per (owner, member) edge."""

    owners: np.ndarray = np.zeros(0, np.int64)
    members: np.ndarray = np.zeros(0, np.int64)
    scores: np.ndarray = np.zeros(0)
    fresh: np.ndarray = np.zeros(0, bool)

    @classmethod
    def of(cls, ranked_lists: pa.Table | pa.RecordBatch) -> Links:
        members, offsets = flat_values(ranked_lists["members"])
        owners = ranked_lists["owner"].to_numpy()[offsets_to_row_indices(offsets)]
        return cls(
            owners,
            members,
            flat_values(ranked_lists["scores"])[0],
            flat_values(ranked_lists["fresh"])[0],
        )

    @classmethod
    def offers(
        cls, owners: np.ndarray, members: np.ndarray, scores: np.ndarray
    ) -> Links:
        return cls(owners, members, scores, np.ones(len(owners), bool))

    @classmethod
    def joined(cls, parts: Sequence[Links]) -> Links:
        return cls(*map(np.concatenate, zip(cls(), *parts)))

    def best(self, k: int) -> Links:
        """Return the top `k` distinct members per owner. Ties go to the lower ID; visited members stay visited."""
        owner_codes, _ = pd.factorize(self.owners)
        member_codes, unique_members = pd.factorize(self.members, sort=True)
        pair_keys = owner_codes * len(unique_members) + member_codes
        order = np.argsort(2 * pair_keys + self.fresh)
        order = order[run_head_indices(pair_keys[order], 1)]
        # Complex numbers sort by real part first, which is several times faster than sorting on two keys.
        sort_keys = (
            np.column_stack([owner_codes[order], -self.scores[order]])
            .view(complex)
            .ravel()
        )
        order = order[np.argsort(sort_keys, kind="stable")]
        order = order[run_head_indices(owner_codes[order], k)]
        return Links(*(column[order] for column in self))

    def table(self) -> pa.Table:
        """Convert to an Arrow table with one row per run of consecutive entries with the same owner."""
        offsets = run_offsets(self.owners)
        list_columns = {
            name: list_array(getattr(self, name), offsets)
            for name in ("members", "scores", "fresh")
        }
        return pa.table({"owner": self.owners[offsets[:-1]], **list_columns})


def merge_top_k(lists_df: DataFrame, k: int, num_blocks: int) -> DataFrame:
    """Merge each owner's lists into a single list of its top `k` members."""
    grouped = group_by_cell(lists_df, hash_to_block("owner", num_blocks), num_blocks)
    return grouped.applyInArrow(
        lambda table: Links.of(table).best(k).table(), RANKED_LIST_SCHEMA
    )


def mark_visited(lists_df: DataFrame) -> DataFrame:
    return lists_df.withColumn("fresh", F.expr("array_repeat(false, size(fresh))"))


def mark_unvisited(lists_df: DataFrame) -> DataFrame:
    return lists_df.withColumn("fresh", F.expr("array_repeat(true, size(fresh))"))


def score_threshold(k: int) -> Column:
    """Return the score needed to enter the top `k`, or -inf if the list is not full."""
    return F.coalesce(F.get("scores", k - 1), F.lit(float("-inf"))).alias("floor")


def unvisited_fraction(lists_df: DataFrame) -> float:
    return (
        lists_df.selectExpr("explode(fresh) AS fresh")
        .agg(F.avg(F.col("fresh").cast("int")))
        .first()[0]
        or 0.0
    )


class IterationCheckpoints:
    """Retains the latest `kept` checkpoints in shared storage, so executor loss recomputes at most one step."""

    def __init__(self, spark: SparkSession, label: str, kept: int) -> None:
        self._spark = spark
        self._kept = kept
        self._names = []
        self._folder = Folder(spark, new_work_dir(spark, label))

    def store(self, df: DataFrame) -> DataFrame:
        self._names.append(self._folder.new_subfolder("step"))
        path = f"{self._folder.path}/{self._names[-1]}"
        df.write.option("parquet.enable.dictionary", False).parquet(path)
        self._folder.remove_own(keep=self._names[-self._kept :])
        # Spark only cleans up a step's shuffle files after the plans referencing them are garbage collected.
        gc.collect()
        self._spark._jvm.System.gc()
        return self._spark.read.schema(df.schema).parquet(path)
