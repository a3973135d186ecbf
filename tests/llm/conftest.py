import pytest
from tokenizers import Tokenizer

from riskloom.llm.tokens import BYTE_BPE, WORD_BPE, tokenizer_file


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(tokenizer_file(BYTE_BPE))


@pytest.fixture(scope="session")
def word_ids():
    """Return a function that encodes a full text to reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
