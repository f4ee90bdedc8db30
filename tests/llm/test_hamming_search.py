"""Tests that multi-index hashing returns the same results as brute-force search."""

from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from hirelake.llm.queries import NEAREST_SIGN_CODES_SQL, hamming_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import create_df

CODES_SCHEMA = {"id": "bigint", "code": "array<bigint>"}


def search(spark, rows, queries, **options):
    input_dfs = (
        with_conflicting_columns(create_df(spark, CODES_SCHEMA, "id code", data))
        for data in (rows, queries)
    )
    return sorted(tuple(row) for row in nearest_codes(*input_dfs, **options).collect())


@pytest.mark.parametrize("count", [1, 17, 5_000])
def test_index_is_exact_at_every_distance(count):
    codes = np.random.default_rng(count).integers(0, 2**64, (count, 1), np.uint64)
    index, k = MultiIndex(codes), min(count, 5)
    for query in [*codes[:20], *~codes[:20]]:
        distances = np.bitwise_count(codes ^ query).ravel()
        assert list(index.nearest(query, k)[0]) == list(
            np.argsort(distances, kind="stable")[:k]
        )


def test_sharded_search_matches_brute_force(spark):
    rng = Random(5)
    hot_code = [rng.getrandbits(63), -7]

    def generate_code():
        near_duplicate = [hot_code[0] ^ 1 << rng.randrange(63), hot_code[1]]
        return rng.choice(
            [hot_code, near_duplicate, [rng.getrandbits(64) - 2**63 for _ in hot_code]]
        )

    def hamming_distance(left, right):
        return sum(
            ((a ^ b) % 2**64).bit_count() for a, b in zip(left, right, strict=True)
        )

    rows = [(row_id, generate_code()) for row_id in range(900)]
    expected = [
        (query_id, rank, row_id, distance)
        for query_id, query_code in rows[::30]
        for rank, (distance, row_id) in enumerate(
            sorted(
                (hamming_distance(query_code, code), row_id) for row_id, code in rows
            )[:7],
            start=1,
        )
    ]
    actual = search(
        spark, rows, rows[::30], k=7, codes_per_shard=200, queries_per_block=8
    )
    assert actual == expected


def test_handles_duplicates_nulls_and_empty_codes(spark):
    rows = [
        (1, [0]),
        (1, [0]),
        (1, [7]),
        (2, None),
        (None, [0]),
        (3, [None, 1]),
        (4, []),
    ]
    queries = [(9, [0]), (9, [0]), (8, None)]
    assert search(spark, rows, queries) == [(9, 1, 1, 0), (9, 2, 4, 0), (9, 3, 3, 1)]


def test_empty_input_returns_no_matches(spark):
    assert search(spark, [], [(1, [0])]) == search(spark, [(1, [0])], []) == []


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, float("nan"), 2.0], [1.0] * 65]
    df = create_df(spark, {"vector": "array<float>"}, "vector", zip(vectors))
    codes = [row[0] for row in df.select(sign_code("vector")).collect()]
    assert codes == [None, None, [0b100001], [-1, 1]]
