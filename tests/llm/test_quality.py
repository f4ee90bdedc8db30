"""Tests for text statistics, the additive model and its accuracy on held-out labels."""

from zlib import crc32

import numpy as np
import pytest
from hirelake.llm.quality.boosting import NUM_BINS, fit_boosted_terms, log_odds
from hirelake.llm.quality.features import text_statistics
from hirelake.llm.queries import quality_scores

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_text_statistics_are_independent_of_other_texts_in_batch():
    text = "Go go GO 42 #\nThe end.\nThe end."
    batch_stats = text_statistics(["go", text, "", "end."])
    single_stats = {name: values[0] for name, values in text_statistics([text]).items()}
    assert {name: values[1] for name, values in batch_stats.items()} == single_stats
    assert not any(values[2] for values in batch_stats.values())
    expected = {
        "symbol_share": 1 / len(text),
        "upper_case_share": 5 / 18,
        "letterless_word_share": 2 / 9,
        "distinct_word_share": 5 / 9,
        "top_word_share": 3 / 9,
        "stutter_share": 2 / 9,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: single_stats[name] for name in expected} == pytest.approx(expected)


def test_boosting_detects_xor_interaction_among_noise_features():
    bins = np.random.default_rng(0).integers(NUM_BINS, size=(5, 4_000))
    labels = ((bins[1] < NUM_BINS // 2) ^ (bins[3] < NUM_BINS // 2)).astype(int)

    def compute_holdout_accuracy(terms):
        return np.mean((log_odds(terms, bins[:, 3_000:]) > 0) == labels[3_000:])

    additive_model, pairwise_model = (
        fit_boosted_terms(bins[:, :3_000], labels[:3_000], num_pairs)
        for num_pairs in (0, 1)
    )
    assert (1, 3) in pairwise_model
    assert (
        compute_holdout_accuracy(additive_model) < 0.6
        and compute_holdout_accuracy(pairwise_model) > 0.99
    )
