"""Fixtures for the vocabulary under test and the reference Hugging Face tokenizer it must match."""

import os

import pytest
from tokenizers import Tokenizer

from txrisk.llm.bpe import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
