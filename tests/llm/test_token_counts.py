import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from ordermart.llm import queries
from ordermart.llm.token_counts import PieceCounter, count_tokens
from tests.comparing import sort_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    write_data_dir,
    make_df,
    read_stored_rows,
)


def reference_token_counts(
    text: str, pieces: set[str], max_piece_length: int
) -> tuple[int, int, int]:
    n_tokens = n_unknown = 0
    for word in text.split():
        prefixed, start, count = "▁" + word, 0, 0
        while match_lengths := [
            size
            for size in range(1, max_piece_length + 1)
            if prefixed[start : start + size] in pieces
        ]:
            start, count = start + max(match_lengths), count + 1
        n_tokens += count if start >= len(prefixed) else 1
        n_unknown += start < len(prefixed)
    return len(text.split()), n_tokens, n_unknown


@pytest.mark.parametrize("seed", range(10))
def test_counts_match_wordpiece_for_random_vocabularies(seed):
    rng = random.Random(seed)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    pieces = sorted({rng.choice(("", "##")) + generate_word(5) for _ in range(70)})
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    wordpiece = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=1000)
    )
    wordpiece.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = [
        " ".join(
            generate_word(rng.choice((4, 12, 60))) for _ in range(rng.randrange(6))
        )
        for _ in range(200)
    ]
    expected = [
        {
            "n_words": len(text.split()),
            "n_tokens": len(encoding.ids),
            "n_unknown": encoding.ids.count(0),
        }
        for text, encoding in zip(texts, wordpiece.encode_batch(texts))
    ]
    assert (
        PieceCounter.from_wordpiece(pieces).count(pa.array(texts)).to_pylist()
        == expected
    )


def test_failed_long_match_falls_back_to_multiple_pieces(spark):
    counter = PieceCounter.from_wordpiece(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    documents_df = with_conflicting_columns(
        make_df(
            spark, "documents", [(1, "abcdz"), (2, "abcdx abcd"), (3, None), (4, " ")]
        )
    )
    counts_df = count_tokens(documents_df, counter).select(
        "doc_id", "n_words", "n_tokens", "n_unknown", "fields"
    )
    assert collect_tuples(counts_df) == [
        (*row, "clutter")
        for row in [(1, 1, 4, 0), (2, 2, 2, 1), (3, 0, 0, 0), (4, 0, 0, 0)]
    ]


def test_word_piece_counts_job_matches_greedy_reference(spark, small_data, tmp_path):
    model = SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.WORD_PIECE_FILE)
    )
    pieces = {
        model.id_to_piece(token_id)
        for token_id in range(3, len(model))
        if not model.is_byte(token_id)
    }
    documents = (
        read_stored_rows(small_data, "documents")
        + EDGE_CASE_DOCUMENTS
        + [(9, "known \U00013000unknown")]
    )
    result = queries.word_piece_counts(
        spark, write_data_dir(tmp_path, documents=documents)
    )
    max_piece_length = max(map(len, pieces))
    expected = (
        (doc_id, *reference_token_counts(text or "", pieces, max_piece_length))
        for doc_id, text in documents
    )
    assert collect_tuples(result) == sort_rows(expected)
