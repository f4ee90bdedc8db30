"""Tests that packing documents into training sequences preserves every token."""

from collections import Counter
from random import Random
from hirelake.llm.sequences import build_training_sequences
from tests.support import create_df

TOKENS_SCHEMA = {"doc_id": "bigint", "tokens": "array<int>"}
COSTS = {64: 70, 256: 260}
PAD_TOKEN_ID = -1


def compute_expected_chunks(docs):
    max_length, expected = max(COSTS), Counter()
    for doc_id, tokens in docs:
        valid_tokens = [token for token in tokens or () if token is not None]
        offsets = range(0, len(valid_tokens), max_length)
        expected.update(
            (doc_id, offset, *valid_tokens[offset : offset + max_length])
            for offset in offsets
        )
    return expected


def test_empty_table(spark):
    assert build_training_sequences(
        create_df(spark, TOKENS_SCHEMA, "doc_id tokens", [])
    ).isEmpty()
