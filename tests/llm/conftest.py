"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from tillcast.llm.queries import load_production_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
