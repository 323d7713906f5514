"""Tests for behaviour shared by all corpus jobs, and for the end-to-end pipeline."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from ordermart.llm import queries
from ordermart.llm.quality import QualityModel
from ordermart.llm.simhash import SimHasher
from ordermart.llm.token_counts import PieceCounter
from ordermart.llm.token_files import TokenFile
from ordermart.llm.tokenization import LibraryTokenizer
from ordermart.llm.toxicity import ToxicityModel
from tests.comparing import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    write_data_dir,
    make_df,
    read_stored_rows,
)

SCORE_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
PIECE_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint"
EXPECTED_SCHEMAS = {
    queries.sharded_documents: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int,virtual_slot:int"
    ),
    queries.word_piece_counts: "doc_id:bigint,n_words:bigint,n_tokens:bigint,n_unknown:bigint",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.packed_pieces: f"{PIECE_SCHEMA},ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.exact_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.quality_scores: SCORE_SCHEMA,
    queries.stored_tokens: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.approximate_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.toxicity_scores: SCORE_SCHEMA,
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    corpus_pipeline.run: f"{PIECE_SCHEMA},sequence_id:bigint,offset:bigint,tokens:binary",
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, job):
    result_df = job(spark, write_data_dir(tmp_path))
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    assert result_df.collect() == []


def test_pickled_executor_code_runs_without_package_installed(automaton, tmp_path):
    executor_classes = [
        LibraryTokenizer,
        PieceCounter,
        QualityModel,
        SimHasher,
        TokenFile,
        ToxicityModel,
    ]
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)[0].encode(pyarrow.array(['a b']))"
    pickled = cloudpickle.dumps([automaton, *executor_classes])
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_pipeline_deduplicates_and_packs_clean_documents(spark, medium_data, tmp_path):
    documents = read_stored_rows(medium_data, "documents")
    labels = read_stored_rows(medium_data, "labels")
    edge_cases = [
        (None if doc_id is None else 5000 + i, text)
        for i, (doc_id, text) in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    with_duplicates_df = with_conflicting_columns(
        make_df(spark, "documents", documents + edge_cases + documents[:50])
    )
    with_duplicates_df.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "labels", labels).write.parquet(f"{tmp_path}/labels.parquet")

    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path))
        .filter("piece = 0")
        .collect()
    ]
    text_by_id = dict(documents + edge_cases)
    assert len({text_by_id[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert not {5000, 5001, 5002} & set(packed_ids)
    clean_texts = {
        text_by_id[doc_id]
        for doc_id, is_high_quality, is_toxic in labels
        if is_high_quality and not is_toxic
    }
    unwanted_ids = {
        doc_id
        for doc_id, is_high_quality, is_toxic in labels
        if is_toxic or not is_high_quality
    }
    assert len(
        clean_texts & {text_by_id[doc_id] for doc_id in packed_ids}
    ) > 0.93 * len(clean_texts)
    assert len(unwanted_ids & set(packed_ids)) < 0.2 * len(unwanted_ids)
