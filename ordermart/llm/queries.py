"""Predefined corpus jobs. Each takes a session and a directory with `documents`, `labels` and `embeddings`.

The jobs use production parameters and project each operator's output to columns that can be validated.
Vocabularies are loaded from the directory set in the `TOKENIZER_DIR` environment variable. Any data a
job writes goes to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    graph_search,
    impact_search,
    packing,
    quality,
    simhash,
    token_files,
    tokenization,
    toxicity,
)
from ordermart.llm.neighbour_graph import build_graph
from ordermart.llm.sharding import ShardedTable
from ordermart.llm.token_counts import count_tokens, load_sentencepiece_counter
from ordermart.session import new_work_dir
from ordermart.sources.inputs import input_path

BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 24
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
STORED_END_ID = 0
QUERY_SAMPLE_INTERVAL = 20
TOP_K = 20
INTEGER_SCALE = 64
# Maps each label to (number of folds, index of the fold held out from training).
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}

EXACT_NEIGHBOURS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({INTEGER_SCALE} * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= {TOP_K}
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table_name))


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {held_out_fold}")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from `labels`, excluding that label's held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label_col))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored_df: DataFrame, label_col: str, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out(label_col).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _sample_query_vectors(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)


def build_training_sequences(documents_df: DataFrame) -> DataFrame:
    """Tokenize documents and pack them into sequences using the production parameters."""
    tokenizer = tokenization.LibraryTokenizer(vocabulary_path(BPE_FILE))
    return packing.pack(documents_df, tokenizer, SEQUENCE_TOKENS, SEQUENCE_END_ID)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards balanced by byte size and return each one's shard and position (`slot`)."""
    table = ShardedTable(spark, new_work_dir(spark, "shards"))
    table.write(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return table.read().selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    counter = load_sentencepiece_counter(vocabulary_path(WORD_PIECE_FILE))
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded text."""
    tokenizer = tokenization.AutomatonTokenizer(vocabulary_path(BPE_FILE))
    return tokenization.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position in its document and sequence."""
    pieces_df = packing.explode_pieces(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    )
    return pieces_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(tokens) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours of every 20th vector by inner product, after integer quantisation."""
    vectors_df = impact_search.quantise(
        read_table(spark, data_dir, "embeddings"), INTEGER_SCALE
    )
    return impact_search.search(
        impact_search.build_index(vectors_df), _sample_query_vectors(vectors_df), TOP_K
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and score every document."""
    documents_df = read_table(spark, data_dir, "documents")
    model = quality.fit(documents_df, read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(
        quality.score(documents_df, model), "quality", quality.THRESHOLD
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token IDs to bit-packed files, read them back and return each document's offset, count and checksum."""
    path = new_work_dir(spark, "tokens")
    tokenizer = tokenization.LibraryTokenizer(vocabulary_path(BPE_FILE))
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer, STORED_END_ID
    )
    return token_files.read_tokens(spark, path, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th vector by inner product, using graph search."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return graph_search.search(
        build_graph(embeddings_df), _sample_query_vectors(embeddings_df), TOP_K
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and score every document."""
    documents_df = read_table(spark, data_dir, "documents")
    model = toxicity.fit(documents_df, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(
        toxicity.score_toxicity(documents_df, model), "toxic", toxicity.THRESHOLD
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum `doc_id` in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
