"""Tests that packing places each token exactly once and uses the cheapest capacity that fits."""

from collections import Counter, defaultdict
from random import Random

from hirelake.llm.packing import SEQUENCE_COSTS, best_fit_decreasing

LENGTHS_SCHEMA = {"doc_id": "bigint", "n_tokens": "bigint"}
MAX_SEQUENCE_LENGTH = max(SEQUENCE_COSTS)


def assert_valid_packing(rows, lengths):
    packed_rows = [row for row in rows if row["n_tokens"]]
    chunks = Counter(
        (row["doc_id"], row["token_start"], row["n_tokens"]) for row in packed_rows
    )
    assert chunks == Counter(
        (doc_id, start, min(MAX_SEQUENCE_LENGTH, length - start))
        for doc_id, length in lengths
        for start in range(0, length or 0, MAX_SEQUENCE_LENGTH)
    )
    token_counts = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == token_counts[row["sequence_id"]]
        token_counts[row["sequence_id"]] += row["n_tokens"]
    for row in packed_rows:
        assert row["capacity"] == min(
            size for size in SEQUENCE_COSTS if size >= token_counts[row["sequence_id"]]
        )


def test_assigns_chunk_to_best_fit_sequence():
    assert best_fit_decreasing([7, 6, 3, 3], {10: 10}).sequences == [0, 1, 0, 1]


def test_selects_capacity_with_lowest_cost_per_token():
    assert best_fit_decreasing([11, 11, 11], {20: 20, 35: 35}).capacities == [35]
    assert best_fit_decreasing([11, 11, 11], {20: 20, 35: 70}).capacities == [
        20,
        20,
        20,
    ]


def test_downsizes_underfilled_sequence():
    # The second sequence reserves capacity for the 3-token chunk, which then goes into the first.
    assert best_fit_decreasing([7, 6, 3], {6: 7, 10: 10}) == (
        [0, 1, 0],
        [0, 0, 7],
        [10, 6],
    )
