import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import queries, tokenization
from ordermart.llm.bpe_automaton import TokenAutomaton
from ordermart.llm.ragged import CHUNK_BYTES, flat_bytes
from tests.comparing import sort_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    write_data_dir,
    make_df,
    generate_text,
    read_stored_rows,
)

# Synthetic fragments covering every branch of the pre-tokenization regex, plus special tokens split in two.
FRAGMENTS = "a|aa|the|S|é|中|😀|1|23|!|=|'|'s|'ll|'re|t| |  |\n|\t|\xa0| |\x00|\x1c|\x85|\u0301".split(
    "|"
)
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]
BYTES = [bytes([byte]) for byte in range(256)]


def reference_bpe_encode(word: bytes, merges) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        index = 0
        while index < len(tokens):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocabulary = list(BYTES)
    merges = []
    candidate_ids = list(b"abc")
    while len(merges) < 40:
        left = rng.choice(candidate_ids[: rng.randint(2, 43)])
        right = rng.choice(candidate_ids[: rng.randint(2, 43)])
        if vocabulary[left] + vocabulary[right] not in vocabulary:
            merges.append((left, right, len(vocabulary)))
            candidate_ids.append(len(vocabulary))
            vocabulary.append(vocabulary[left] + vocabulary[right])
    words = [
        b"".join(
            rng.choices(
                [vocabulary[token] for token in candidate_ids], k=rng.randrange(6)
            )
        )
        for _ in range(200)
    ]
    ids, offsets = TokenAutomaton(vocabulary, merges).encode(
        *flat_bytes(pa.array(words))
    )
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == [
        reference_bpe_encode(word, merges) for word in words
    ]


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="before its parts"):
        TokenAutomaton([*BYTES, b"ab", b"abc"], [(256, 99, 257), (97, 98, 256)])
    with pytest.raises(ValueError, match="byte-level BPE"):
        tokenization.AutomatonTokenizer(queries.vocabulary_path("word_bpe_49k.json"))


def test_both_tokenizers_match_library_on_edge_cases(automaton, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ] + ["=" * 4001, " " * 999]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert automaton.encode(pa.array(texts)).to_pylist() == expected
    library_tokenizer = tokenization.LibraryTokenizer(
        queries.vocabulary_path(queries.BPE_FILE)
    )
    for batch_slice in (slice(7, 2000), slice(None), slice(9)):
        assert (
            library_tokenizer.encode(pa.array(texts)[batch_slice]).to_pylist()
            == expected[batch_slice]
        )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1))
def test_automaton_matches_library_on_arbitrary_text(automaton, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert automaton.encode(pa.array(texts)).to_pylist() == expected


def test_bpe_round_trip_job_digests_match_library(spark, library, small_data, tmp_path):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    documents = read_stored_rows(small_data, "documents") + EDGE_CASE_DOCUMENTS
    result = queries.bpe_round_trip(
        spark, write_data_dir(tmp_path, documents=documents)
    )
    assert collect_tuples(result) == sort_rows(
        (doc_id, *compute_digests(text or "")) for doc_id, text in documents
    )


def test_text_exceeding_chunk_size_round_trips_with_conflicting_columns(
    spark, automaton
):
    long_text = generate_text(1, 1000) * (CHUNK_BYTES // 4000)
    documents_df = with_conflicting_columns(
        make_df(spark, "documents", [(1, "before"), (2, long_text), (3, "after")])
    )
    decoded_df = tokenization.decode(
        tokenization.encode(documents_df, automaton), automaton
    )
    assert len(long_text) > CHUNK_BYTES
    assert (
        collect_tuples(decoded_df.selectExpr("decoded = text", "`odd.name`"))
        == [(True, "clutter")] * 3
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, automaton, library):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert (
        tokenization.encode(invalid_utf8_df, automaton).first().token_ids
        == library.encode("a\ufffdb").ids
    )


def test_decode_matches_library_on_arbitrary_ids(spark, automaton, library):
    rng = random.Random(2)
    sequences = [
        [rng.randrange(rng.choice((256, 60_000))) for _ in range(rng.randrange(9))]
        for _ in range(300)
    ]
    tokens_df = spark.createDataFrame(
        enumerate([*sequences, None, [None, 64, -1]]),
        "number int, token_ids array<int>",
    )
    decoded = [
        row.decoded
        for row in tokenization.decode(tokens_df.coalesce(1), automaton).collect()
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]
