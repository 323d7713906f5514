"""Size-balanced sharding using a fixed number of virtual slots.

Each record is hashed to a slot that never changes. When the data or shard count changes, only the small
slot-to-shard map is updated, so most records keep their shard assignment.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.llm.ragged import lengths_to_offsets
from ordermart.llm.tasks import unique_column_name
from ordermart.sources.files import Folder
from ordermart.sources.journal import CommitLog

NUM_SLOTS = 8192
ID_BYTES = 8
TARGET_FILE_BYTES = 256 << 20

_UNASSIGNED = -1


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map. `shard_of_slot` has an entry for every slot."""

    version: int
    shards: int
    shard_of_slot: list[int]

    @classmethod
    def blank(cls, slots: int) -> ShardMap:
        return cls(0, 0, [_UNASSIGNED] * slots)

    def rebalanced(
        self, slot_bytes: np.ndarray, num_shards: int, tolerance: float = 0.001
    ) -> ShardMap:
        """Return the next version of the map, rebalanced greedily so that few slots move.

        Stops when shard sizes differ by at most `tolerance` times their mean, or no move improves the balance.
        """
        weights = np.asarray(slot_bytes, float)
        assignments = np.array(self.shard_of_slot)
        has_valid_shard = (assignments != _UNASSIGNED) & (assignments < num_shards)
        loads = np.bincount(
            assignments[has_valid_shard], weights[has_valid_shard], num_shards
        ).astype(float)
        for slot in sorted(
            np.flatnonzero(~has_valid_shard), key=lambda slot: -weights[slot]
        ):
            assignments[slot] = loads.argmin() if weights[slot] else slot % num_shards
            loads[assignments[slot]] += weights[slot]
        while True:
            least_loaded_shard = loads.argmin()
            load_gaps = loads[assignments] - loads.min()
            # Gain is half the reduction in the sum of squared loads from moving a slot to the least loaded shard.
            gains = np.where(
                load_gaps > tolerance * loads.mean(), weights * (load_gaps - weights), 0
            )
            if gains[slot := gains.argmax()] <= 0:
                return ShardMap(self.version + 1, num_shards, assignments.tolist())
            loads[assignments[slot]] -= weights[slot]
            loads[least_loaded_shard] += weights[slot]
            assignments[slot] = least_loaded_shard

    def moved_since(self, previous_map: ShardMap) -> list[int]:
        """Return the slots whose shard assignment differs from `previous_map`."""
        return np.flatnonzero(
            np.not_equal(self.shard_of_slot, previous_map.shard_of_slot)
        ).tolist()


class ShardedTable:
    """A directory that stores every shard map version along with its documents, partitioned by shard.

    The first version fixes the number of `slots`, which should be a few hundred times the shard count.
    """

    def __init__(self, spark: SparkSession, path: str, slots: int = NUM_SLOTS) -> None:
        self._spark, self._slots = spark, slots
        self._folder = Folder(spark, path)
        self._journal = CommitLog(self._folder)

    def maps(self) -> list[ShardMap]:
        """Return all shard map versions, oldest first."""
        return [ShardMap(**commit["map"]) for commit in self._journal.history()]

    def write(
        self,
        documents_df: DataFrame,
        num_shards: int,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> ShardMap:
        """Rebalance the shard map for the documents and atomically commit them as a new version.

        All rows are preserved, with added columns `size` (text bytes, 0 if null, plus `ID_BYTES`),
        `virtual_slot`, `shard` and `position` (zero-based within the shard). The slot is a hash of ID and
        text, so duplicate texts and null or duplicate IDs do not cause skew. Rows with the same ID and text
        share a slot and get consecutive positions. Empty input produces a shard map and no rows.
        """
        if num_shards < 1:
            raise ValueError("There must be at least one shard.")
        previous_map = (
            ShardMap(**commit["map"])
            if (commit := self._journal.newest())
            else ShardMap.blank(self._slots)
        )
        num_slots = len(previous_map.shard_of_slot)
        row_hash = F.xxhash64(F.col("doc_id").cast("long"), "text")
        slotted_df = documents_df.drop("shard", "position").withColumns(
            {
                "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                + ID_BYTES,
                "virtual_slot": F.pmod(row_hash, F.lit(num_slots)).cast("int"),
            }
        )
        slot_rows, slot_bytes = np.zeros((2, num_slots), np.int64)
        for slot, num_rows, num_bytes in (
            slotted_df.groupBy("virtual_slot")
            .agg(F.count("*"), F.sum("size"))
            .collect()
        ):
            slot_rows[slot], slot_bytes[slot] = num_rows, num_bytes
        shard_map = previous_map.rebalanced(slot_bytes, num_shards)

        file_col = unique_column_name(slotted_df, "file")
        layout = _plan_file_layout(
            shard_map, slot_rows, slot_bytes, file_bytes
        ).rename_columns({"file": file_col})
        slot_window = Window.partitionBy(file_col, "shard", "virtual_slot").orderBy(
            "doc_id", row_hash
        )
        sharded_df = (
            slotted_df.join(
                F.broadcast(self._spark.createDataFrame(layout)), "virtual_slot"
            )
            .repartitionById(layout[file_col][-1].as_py() + 1, file_col)
            .withColumn(
                "position", F.col("position") + F.row_number().over(slot_window) - 1
            )
            .drop(file_col)
            .sortWithinPartitions("shard", "position")
        )
        version_dir = self._folder.new_subfolder(f"version-{shard_map.version}")
        sharded_df.write.partitionBy("shard").parquet(
            f"{self._folder.path}/{version_dir}", compression="zstd"
        )
        self._journal.append(
            {
                "map": asdict(shard_map),
                "folder": version_dir,
                "schema": sharded_df.schema.jsonValue(),
            }
        )
        return shard_map

    def read(self) -> DataFrame:
        """Read the latest version. Filters on `shard` benefit from partition pruning."""
        if not (commit := self._journal.newest()):
            raise FileNotFoundError(f"{self._folder.path} holds no sharded table")
        return self._spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            f"{self._folder.path}/{commit['folder']}"
        )


def _plan_file_layout(
    shard_map: ShardMap, slot_rows: np.ndarray, slot_bytes: np.ndarray, file_bytes: int
) -> pa.Table:
    """Return each slot's shard, starting row position in that shard, and output file (one task per file)."""
    slot_ids = np.argsort(shard_map.shard_of_slot, kind="stable").astype(np.int32)
    shard_ids = np.array(shard_map.shard_of_slot, np.int32)[slot_ids]
    shard_starts = np.searchsorted(shard_ids, shard_ids)
    row_offsets, byte_offsets = (
        lengths_to_offsets(counts[slot_ids])[:-1] for counts in (slot_rows, slot_bytes)
    )
    file_in_shard = (byte_offsets - byte_offsets[shard_starts]) // file_bytes
    starts_new_file = (np.diff(shard_ids) != 0) | (np.diff(file_in_shard) != 0)
    return pa.table(
        {
            "virtual_slot": slot_ids,
            "shard": shard_ids,
            "position": row_offsets - row_offsets[shard_starts],
            "file": lengths_to_offsets(starts_new_file).astype(np.int32),
        }
    )
