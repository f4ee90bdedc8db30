"""Tests that decoding the difference of two sketches recovers exactly the changed paragraphs."""

from collections import Counter

import pytest

from hirelake.llm.examples import RandomTextGenerator
from hirelake.llm.fingerprints import (
    compare_fingerprints,
    fingerprint,
    paragraph_digests,
)
from tests.llm.support import LONG_TEXT
from tests.support import create_df

TEXT_PAIRS_SCHEMA = {"old": "string", "new": "string"}


def count_paragraphs(text):
    return Counter(line.strip() for line in (text or "").split("\n") if line.strip())


def generate_text_versions(seed):
    generator = RandomTextGenerator(seed)
    paragraphs = [generator.sentences() for _ in range(generator.choice([2, 10, 300]))]
    old = generator.choices(paragraphs, k=generator.choice([1, 5, 40, 400]))
    new = [line for line in old if generator.chance(0.8)] + generator.choices(
        paragraphs, k=generator.randrange(30)
    )
    return "\n".join(old), "\n".join(new)


def test_compare_fingerprints_recovers_small_edit_in_long_text(spark):
    pairs = [(LONG_TEXT, LONG_TEXT + "\nOne more."), (LONG_TEXT, "Nothing in common.")]
    fingerprints = create_df(spark, TEXT_PAIRS_SCHEMA, "old new", pairs).select(
        fingerprint("old").alias("old"), fingerprint("new").alias("new")
    )
    fingerprints = fingerprints.unionAll(spark.sql("VALUES (NULL, X'00')"))
    small_diff, large_diff, invalid_diff = (
        row[0]
        for row in fingerprints.select(
            compare_fingerprints(*TEXT_PAIRS_SCHEMA)
        ).collect()
    )
    assert (small_diff.removed, small_diff.added) == (
        [],
        [*paragraph_digests("One more.")],
    )
    assert (large_diff.likeness, large_diff.added, invalid_diff.likeness) == (
        None,
        [],
        None,
    )
