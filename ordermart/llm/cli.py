"""Prepare a corpus step by step. Each command reads one Parquet table and writes its result to a folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from ordermart import session
from ordermart.llm import (
    graph_search,
    impact_search,
    packing,
    quality,
    queries,
    simhash,
    token_files,
    toxicity,
)
from ordermart.llm.neighbour_graph import build_graph
from ordermart.llm.sharding import ShardedTable
from ordermart.llm.token_counts import count_tokens, load_sentencepiece_counter
from ordermart.llm.tokenization import AutomatonTokenizer, encode


def drop_toxic(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Learn toxicity from the column `toxic` of the labels, and keep the harmless documents."""
    model = toxicity.fit(documents, _labels(documents, options.labels, "toxic"))
    return toxicity.drop_toxic(documents, model, options.threshold)


def drop_poor(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Learn quality from the column `quality` of the labels, and keep the good documents."""
    model = quality.fit(documents, _labels(documents, options.labels, "quality"))
    return quality.drop_low_quality(documents, model, options.threshold)


def drop_duplicates(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return simhash.drop_near_duplicates(
        documents, simhash.SimHasher(options.shingle_words), options.radius
    )


def count(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Count each document's words and greedy word pieces."""
    return count_tokens(documents, load_sentencepiece_counter(options.vocabulary)).drop(
        "text"
    )


def tokenize(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace each document's text by its token ids."""
    return encode(documents, AutomatonTokenizer(options.tokenizer)).drop("text")


def pack(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack(
        documents,
        AutomatonTokenizer(options.tokenizer),
        options.capacity,
        options.end_id,
    )


def store_tokens(documents: DataFrame, options: argparse.Namespace) -> None:
    """Encode the documents into bit-packed files with random access."""
    token_files.write_tokens(
        documents, options.target, AutomatonTokenizer(options.tokenizer), options.end_id
    )


def shard(documents: DataFrame, options: argparse.Namespace) -> None:
    """Store the documents in shards of equal bytes. A target that has shards gets a rebalanced new version."""
    ShardedTable(documents.sparkSession, options.target).write(
        documents, options.shards
    )


def search(embeddings: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Find the vectors with the largest inner products for each query."""
    asked = embeddings.sparkSession.read.parquet(options.queries)
    if options.exact is None:
        return graph_search.search(build_graph(embeddings), asked, options.nearest)
    index = impact_search.build_index(impact_search.quantise(embeddings, options.exact))
    return impact_search.search(
        index, impact_search.quantise(asked, options.exact), options.nearest
    )


def _labels(documents: DataFrame, path: str, column: str) -> DataFrame:
    return documents.sparkSession.read.parquet(path).selectExpr(
        "doc_id", f"{column} AS label"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, columns: str = "doc_id and text"
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        added.add_argument("source", help=f"a Parquet table with {columns}")
        added.add_argument(
            "target",
            help="the folder for the result; nothing in it is ever overwritten",
        )
        return added

    for handler, threshold in (
        (drop_toxic, toxicity.THRESHOLD),
        (drop_poor, quality.THRESHOLD),
    ):
        added = command(handler)
        added.add_argument(
            "--labels",
            required=True,
            metavar="TABLE",
            help="labels of 0 or 1 for some of the doc_ids",
        )
        added.add_argument(
            "--threshold",
            type=float,
            default=threshold,
            help="the least score that counts as label 1",
        )

    added = command(drop_duplicates)
    added.add_argument(
        "--shingle-words",
        type=int,
        default=simhash.SHINGLE_WORDS,
        help="words per hashed shingle",
    )
    added.add_argument(
        "--radius",
        type=int,
        default=simhash.HAMMING_RADIUS,
        help="most bits in which near copies differ",
    )

    command(count).add_argument(
        "--vocabulary", required=True, metavar="FILE", help="a SentencePiece model"
    )

    encoding = {handler: command(handler) for handler in (tokenize, pack, store_tokens)}
    for added in encoding.values():
        added.add_argument(
            "--tokenizer",
            required=True,
            metavar="FILE",
            help="a byte-level BPE tokenizer in JSON",
        )
    for handler in (pack, store_tokens):
        encoding[handler].add_argument(
            "--end-id", type=int, help="an id to put after every document"
        )
    encoding[pack].add_argument(
        "--capacity",
        type=int,
        default=queries.SEQUENCE_TOKENS,
        help="most ids per sequence",
    )

    command(shard).add_argument(
        "--shards", type=int, default=queries.NUM_SHARDS, help="the number of shards"
    )

    added = command(search, "vec_id and embedding")
    added.add_argument(
        "--queries",
        required=True,
        metavar="TABLE",
        help="the vectors to ask for, in the same columns",
    )
    added.add_argument(
        "--nearest", type=int, default=queries.TOP_K, help="results per query"
    )
    added.add_argument(
        "--exact",
        type=float,
        metavar="SCALE",
        help="search floor(SCALE * x) exactly, without a graph",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    try:
        result = options.handler(session.start().read.parquet(options.source), options)
        if result is not None:
            result.write.parquet(options.target)
    except (ValueError, FileNotFoundError, FileExistsError, PySparkException) as error:
        raise SystemExit(str(error)) from error
