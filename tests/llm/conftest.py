"""Shared tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from starcast.llm.subwords import (
    DEFAULT_TOKENIZER_FILE,
    EOS_TOKEN_ID,
    TOKENIZER_DIR_ENV_VAR,
    SubwordTokenizer,
)


@pytest.fixture(scope="session")
def subwords(spark) -> SubwordTokenizer:
    return SubwordTokenizer.load(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS token."""
    tokenizer_dir = os.environ[TOKENIZER_DIR_ENV_VAR]
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
