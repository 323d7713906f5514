import pytest
from tokenizers import Tokenizer

from ordermart.llm.queries import BPE_FILE, vocabulary_path
from ordermart.llm.tokenization import AutomatonTokenizer


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(BPE_FILE))


@pytest.fixture(scope="session")
def automaton() -> AutomatonTokenizer:
    return AutomatonTokenizer(vocabulary_path(BPE_FILE))
