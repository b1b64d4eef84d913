import pytest
from tokenizers import Tokenizer

from moodmill.llm.queries import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())
