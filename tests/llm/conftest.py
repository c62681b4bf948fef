"""The rank file of the corpus jobs and a public tokenizer library that reads it."""

from __future__ import annotations

import os

import pytest
import tiktoken

from meteolake.llm.byte_bpe import SPLIT_PATTERN, parse_ranks


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = parse_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
