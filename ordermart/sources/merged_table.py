"""A keyed, merge-on-read Parquet table that applies each batch ID exactly once."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart import schemas
from ordermart.functions.json_values import sql_literals
from ordermart.operators.keyed import greatest_per_key
from ordermart.session import (
    KEY_PARTITIONS_CONF_KEY,
    SHUFFLE_PARTITIONS_CONF_KEY,
    applied,
    get_key_partitions,
)
from ordermart.sources.files import Folder
from ordermart.sources.journal import CommitLog
from ordermart.sources.parquet import TASK_BYTES, empty_table

MAX_PARTS = 8

_SHUFFLE_PARTITIONS_LOCK = threading.Lock()


class MergedTable:
    """A table that merges rows with equal `keys` using a combine function, such as last-write-wins or sum.

    `combine` reduces rows by key to produce the table's contents. It must return the same result
    whether it is applied to all rows at once or to its own partial results.

    Data is stored as a Spark bucketed table with one partition per batch. A merge combines, shuffles
    and writes only the incoming batch. All rows for a key share a bucket, so no shuffle is needed to
    combine them on read or during compaction, which runs once there are more than `MAX_PARTS` partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._combine = combine
        self._folder = Folder(spark, path)
        self._journal = CommitLog(self._folder)
        self._empty_state = {
            "name": f"merged_{uuid.uuid4().hex}",
            "buckets": get_key_partitions(spark),
            "batch_id": -1,
            "parts": [],
        }
        self._registered_parts: set[str] | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        snapshot = self._state()
        return self._contents(self._scan(snapshot), snapshot)

    def read_covering(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows whose key is in `lookup_df` or contains a null. Only `lookup_df` is shuffled."""
        return self._covering(lookup_df, self._state())

    def read_last_merge(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows written by the last merge and the previous rows covering their keys, without a shuffle.

        A merge writes its combined batch, or the entire table if it triggers compaction.
        """
        snapshot = self._state()
        written_df = self._scan(snapshot | {"parts": snapshot["parts"][-1:]})
        return written_df, self._covering(
            written_df, self._journal.previous() or self._empty_state
        )

    def reserve(self, input_bytes: int) -> None:
        """Before the first merge, scale the bucket count so each bucket gets at most `TASK_BYTES` of Parquet input.

        Has no effect if `KEY_PARTITIONS_CONF_KEY` is set or the table is already registered in the catalog.
        """
        if self._registered_parts is None and not self._spark.conf.get(
            KEY_PARTITIONS_CONF_KEY, None
        ):
            num_cores = get_key_partitions(self._spark)
            self._empty_state["buckets"] = num_cores * max(
                1, math.ceil(input_bytes / (num_cores * TASK_BYTES))
            )

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._state()["batch_id"]

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch atomically. Replaying an already merged `batch_id` is a no-op."""
        current = self._state()
        batch_id = current["batch_id"] + 1 if batch_id is None else batch_id
        if batch_id <= current["batch_id"]:
            return
        pending = current | {"batch_id": batch_id}
        batch_df = self._combined(rows.to(self._schema)).repartition(
            pending["buckets"], *self._keys
        )
        with _override_shuffle_partitions(rows.sparkSession, pending["buckets"]):
            pending["parts"] = [*current["parts"], self._write(batch_df, pending)]
        if len(pending["parts"]) > MAX_PARTS:
            pending["parts"] = [
                self._write(self._combined(self._scan(pending)), pending)
            ]
        self._journal.append(pending)
        # Retain the previous snapshot for in-flight readers.
        self._folder.remove_own(keep=[*current["parts"], *pending["parts"]])

    def _state(self) -> dict:
        return self._journal.newest() or self._empty_state

    def _table(self, snapshot: dict) -> str:
        """Register the table and its partitions and return its name. Only the catalog stores bucketing metadata."""
        if self._registered_parts is None:
            self._folder.make("")
            keys_sql = ", ".join(self._keys)
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {snapshot['name']} ({self._schema.toDDL()}) USING parquet "
                f"PARTITIONED BY (part STRING) CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) "
                f"INTO {snapshot['buckets']} BUCKETS LOCATION {sql_literals(self._folder.uri())}"
            )
            self._registered_parts = set()
        if missing := set(snapshot["parts"]) - self._registered_parts:
            partitions = " ".join(
                f"PARTITION (part = {sql_literals(_parse_partition_value(part))})"
                for part in missing
            )
            self._spark.sql(
                f"ALTER TABLE {snapshot['name']} ADD IF NOT EXISTS {partitions}"
            )
            self._registered_parts |= missing
        return snapshot["name"]

    def _scan(self, snapshot: dict) -> DataFrame:
        if not snapshot["parts"]:
            return empty_table(self._spark, self._schema)
        table_df = self._spark.table(self._table(snapshot))
        return table_df.filter(
            F.col("part").isin(*map(_parse_partition_value, snapshot["parts"]))
        ).drop("part")

    def _covering(self, lookup_df: DataFrame, snapshot: dict) -> DataFrame:
        keys_df = lookup_df.select(
            *(F.col(key).cast(self._schema[key].dataType) for key in self._keys)
        ).distinct()
        flagged_keys_df = keys_df.repartition(
            snapshot["buckets"], *self._keys
        ).withColumn("_wanted", F.lit(True))
        joined_df = self._scan(snapshot).join(
            flagged_keys_df.hint("shuffle_hash"), self._keys, "left"
        )
        filtered_df = joined_df.filter(
            " OR ".join(["_wanted", *(f"{key} IS NULL" for key in self._keys)])
        )
        return self._contents(filtered_df.select(*self._schema.names), snapshot)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows).to(self._schema)

    def _contents(self, rows: DataFrame, snapshot: dict) -> DataFrame:
        return self._combined(rows) if len(snapshot["parts"]) > 1 else rows

    def _write(self, rows: DataFrame, snapshot: dict) -> str:
        part = self._folder.new_subfolder(f"part=batch-{snapshot['batch_id']}")
        rows.withColumn("part", F.lit(_parse_partition_value(part))).write.insertInto(
            self._table(snapshot)
        )
        self._registered_parts.add(part)
        return part


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, buckets: int) -> Iterator[None]:
    """Match shuffle partitions to the bucket count so that a single shuffle both combines and buckets the rows.

    The setting is session-wide, so merges that need to override it are serialized with a lock.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY) == str(buckets):
        yield
    else:
        with _SHUFFLE_PARTITIONS_LOCK, applied(
            spark, {SHUFFLE_PARTITIONS_CONF_KEY: str(buckets)}
        ):
            yield


def _parse_partition_value(part: str) -> str:
    return part.removeprefix("part=")


def upsert_table(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> MergedTable:
    """Return a table with an extra `batch_id` column that keeps the row from the latest batch for each key."""
    keep_latest = partial(greatest_per_key, keys=keys, order=["batch_id"])
    return MergedTable(
        spark, path, schemas.table(schema, batch_id=schemas.LONG), keys, keep_latest
    )


def find_superseded_partitions(spark: SparkSession, path: str) -> list[str]:
    """List a merged table's partition directories that are in its commit log but not in the last two snapshots.

    Each run cleans up only the partitions it wrote. Those from earlier runs are listed for the owner to delete.
    """
    folder = Folder(spark, path)
    parts_per_commit = [set(commit["parts"]) for commit in CommitLog(folder).history()]
    superseded = set().union(*parts_per_commit).difference(*parts_per_commit[-2:])
    return [
        f"{folder.path}/{part}" for part in folder.find("part=*") if part in superseded
    ]
