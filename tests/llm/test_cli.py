"""End-to-end tests for the corpus CLI, from Parquet inputs to output directories."""

import pytest

from ordermart.llm import token_files
from ordermart.llm.cli import main
from ordermart.llm.queries import BPE_FILE, WORD_PIECE_FILE, vocabulary_path
from ordermart.llm.sharding import ShardedTable
from tests.comparing import collect_tuples
from tests.llm.corpus import write_data_dir, generate_text

DOCUMENTS = [(1, "one two three"), (2, "One two  three"), (3, None)]


@pytest.fixture
def documents(spark, tmp_path) -> str:
    return f"{write_data_dir(tmp_path, documents=DOCUMENTS)}/documents.parquet"


def test_commands_can_be_chained_and_do_not_overwrite_output(
    spark, documents, tmp_path
):
    main(["drop-duplicates", documents, f"{tmp_path}/distinct"])
    pack_args = [
        "pack",
        f"{tmp_path}/distinct",
        f"{tmp_path}/packed",
        "--tokenizer",
        vocabulary_path(BPE_FILE),
    ]
    main([*pack_args, "--end-id", "2"])
    pieces_df = spark.read.parquet(f"{tmp_path}/packed").selectExpr("inline(pieces)")
    assert collect_tuples(pieces_df.select("doc_id", "length")) == [(1, 4), (3, 1)]
    with pytest.raises(SystemExit, match="already exists"):
        main(pack_args)


@pytest.mark.parametrize("command", ["drop-toxic", "drop-poor"])
def test_filter_command_trains_on_matching_label_column(spark, tmp_path, command):
    # Uppercase nonsense words stand in for both toxic content and spam.
    rows = [
        (
            doc_id,
            generate_text(doc_id, 30)
            + " GRUMBO!! SNARFLE!! BLORP!!" * 9 * (doc_id < 20),
        )
        for doc_id in range(80)
    ]
    labels = [(doc_id, int(doc_id >= 20), int(doc_id < 20)) for doc_id in range(80)]
    data_dir = write_data_dir(tmp_path, documents=rows, labels=labels)
    main(
        [
            command,
            f"{data_dir}/documents.parquet",
            f"{data_dir}/kept",
            "--labels",
            f"{data_dir}/labels.parquet",
        ]
    )
    assert collect_tuples(spark.read.parquet(f"{data_dir}/kept").select("doc_id")) == [
        (doc_id,) for doc_id in range(20, 80)
    ]


def test_writes_token_ids_and_counts(spark, library, documents, tmp_path):
    expected = [(doc_id, library.encode(text or "").ids) for doc_id, text in DOCUMENTS]
    for command in ("tokenize", "store-tokens"):
        main(
            [
                command,
                documents,
                f"{tmp_path}/{command}",
                "--tokenizer",
                vocabulary_path(BPE_FILE),
            ]
        )
    token_dfs = spark.read.parquet(f"{tmp_path}/tokenize"), token_files.read_tokens(
        spark, f"{tmp_path}/store-tokens"
    )
    assert all(
        sorted(df.select("doc_id", "token_ids").collect()) == expected
        for df in token_dfs
    )
    main(
        [
            "count",
            documents,
            f"{tmp_path}/counts",
            "--vocabulary",
            vocabulary_path(WORD_PIECE_FILE),
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/counts").select("doc_id", "n_words")
    ) == [(1, 3), (2, 3), (3, 0)]


def test_shard_requires_positive_shard_count(spark, documents, tmp_path):
    with pytest.raises(SystemExit, match="at least one shard"):
        main(["shard", documents, f"{tmp_path}/shards", "--shards", "0"])
    main(["shard", documents, f"{tmp_path}/shards", "--shards", "3"])
    assert collect_tuples(
        ShardedTable(spark, f"{tmp_path}/shards").read().select("shard")
    ) == [(0,), (1,), (2,)]


def test_exact_search_with_separate_query_table(spark, tmp_path_factory):
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("vectors"),
        embeddings=[(1, [1.0, 0.0]), (2, [0.5, 1.0])],
    )
    query_dir = write_data_dir(
        tmp_path_factory.mktemp("asked"), embeddings=[(9, [0.0, 1.0])]
    )
    options = [
        "--queries",
        f"{query_dir}/embeddings.parquet",
        "--nearest",
        "1",
        "--exact",
        "4",
    ]
    main(["search", f"{data_dir}/embeddings.parquet", f"{data_dir}/found", *options])
    assert collect_tuples(spark.read.parquet(f"{data_dir}/found")) == [(9, 1, 2, 16)]
