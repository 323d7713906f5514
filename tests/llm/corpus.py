"""Synthetic documents and embeddings for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that collide with those the operators use.
CONFLICTING_COLUMNS = (
    "Score label passages fields file size shard position virtual_slot source token_ids decoded n_tokens cell "
    "fingerprint root row_key _row_key turn component_id block node owner query_id rank start tokens words odd.name"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "One"),
    (5, "It's  a Test, isn't it?\n\nÉcole 中文 😀 <|endoftext|> 12345"),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (7, generate_text(6, 40)),
    (8, generate_text(8, 30)),
    (8, generate_text(9, 30)),
    (None, generate_text(10, 30)),
    (None, None),
    (-(2**63), "a" * 20_001),
    (2**63 - 1, generate_text(11, 60_000)),
]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("clutter") for name in CONFLICTING_COLUMNS})


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all three tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
