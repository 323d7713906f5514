"""Exactly-once ingestion from the order topic into the Bronze and dead-letter tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.contract import payloads
from ordermart.contract.document import Contract
from ordermart.contract.validation import with_validation_result
from ordermart.layers import bronze
from ordermart.sources.files import Folder
from ordermart.sources.parquet import append_once
from ordermart.streaming import runner
from ordermart.streaming.runner import DRAIN, RunOptions

UNDECODABLE_ERROR = "$: undecodable"


@dataclass(frozen=True)
class Ingest:
    """An ingestion job, defined by its output paths and checkpoint location."""

    bronze_path: str
    dead_letter_path: str
    progress_path: str

    @classmethod
    def under(cls, root: str) -> Ingest:
        return cls(f"{root}/bronze", f"{root}/dead_letters", f"{root}/ingest_progress")

    def run(self, messages: DataFrame, options: RunOptions = DRAIN) -> None:
        """Ingest all decodable messages, routing the rest to the dead-letter table without blocking the stream."""
        routed = payloads.decode(payloads.parse(messages)).withColumn(
            "accepted", F.expr("reason IS NULL")
        )
        self._write(routed, schemas.BRONZE.names, schemas.DEAD_LETTER.names, options)

    def run_gated(
        self, messages: DataFrame, contract: Contract, options: RunOptions = DRAIN
    ) -> None:
        """Ingest decodable messages that satisfy the contract, with their IDs. Dead letters list their errors."""
        validated = payloads.decode(
            with_validation_result(payloads.parse(messages), contract)
        )
        routed = validated.withColumns(
            {
                "accepted": F.expr("is_valid AND reason IS NULL"),
                "errors": F.expr(f"if(is_valid, array('{UNDECODABLE_ERROR}'), errors)"),
            }
        )
        self._write(
            routed,
            [*schemas.BRONZE.names, "message_id"],
            schemas.REJECTED.names,
            options,
        )

    def _write(
        self,
        df: DataFrame,
        bronze_cols: Sequence[str],
        dlq_cols: Sequence[str],
        options: RunOptions,
    ) -> None:
        stream_name = runner.get_stream_name(df.sparkSession, self.progress_path)
        # Create both output directories up front so they are readable even if no batch ever arrives.
        for path in (self.bronze_path, self.dead_letter_path):
            Folder(df.sparkSession, path).make("")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_id = f"{stream_name}-{batch_id}"
            with runner.held(batch_df):
                dead_letters = (
                    batch_df.filter("NOT accepted")
                    .selectExpr(*dlq_cols)
                    .hint("rebalance")
                )
                append_once(dead_letters, self.dead_letter_path, load_id)
                bronze.append(
                    batch_df.filter("accepted").selectExpr(*bronze_cols),
                    self.bronze_path,
                    load_id,
                )

        # Each batch is parsed once and cached for both writes; accepted rows do not need their raw payload.
        output_df = bronze.with_ingested_at(df).withColumn(
            "payload", F.expr("if(accepted, NULL, payload)")
        )
        required_cols = dict.fromkeys(["accepted", *bronze_cols, *dlq_cols])
        runner.run(
            output_df.selectExpr(*required_cols),
            self.progress_path,
            write_batch,
            options,
        )
