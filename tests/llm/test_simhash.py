"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest
from hirelake.llm.queries import simhash_groups
from hirelake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from hirelake.llm.simhash.gray_index import gray_rank, find_spanning_edges
from tests.llm.support import create_documents_df
from tests.support import temporary_spark_conf, create_df


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_pairs_within_distance(codes, max_distance):
    """Return key pairs whose codes have a Hamming distance of at most ``max_distance``."""
    keys = list(codes)
    unsigned_codes = np.array([code % 2**64 for code in codes.values()], np.uint64)
    index_pairs = np.argwhere(
        np.bitwise_count(unsigned_codes[:, None] ^ unsigned_codes) <= max_distance
    )
    return [(keys[a], keys[b]) for a, b in index_pairs]


def test_gray_rank_inverts_gray_code(spark):
    codes_df = spark.range(-500, 500).selectExpr(
        "id", "id ^ shiftrightunsigned(id, 1) AS code"
    )
    assert codes_df.filter(gray_rank(col("code")) != col("id")).count() == 0


@pytest.mark.parametrize(("distance", "per_block"), [(2, 10_000), (2, 16), (5, 50)])
def test_spanning_edges_preserve_connected_components(spark, distance, per_block):
    rng, codes = Random(distance), [0, 2**64 - 1, 2**63]
    while len(codes) < 1_200:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        codes.append(
            rng.choice([rng.getrandbits(64), rng.choice(codes), 0]) ^ flip_mask
        )
    codes = {code - 2**63: code - 2**63 for code in codes}
    codes_df = create_df(spark, {"code": "bigint"}, "code", zip(codes))
    edges = [
        tuple(edge)
        for edge in find_spanning_edges(codes_df, distance, per_block).collect()
    ]
    assert find_connected_components(codes, edges) == find_connected_components(
        codes, find_pairs_within_distance(codes, distance)
    )


def test_rows_are_shuffled_once_when_broadcast_is_disabled(spark):
    with temporary_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            create_documents_df(spark, [(1, "a"), (2, "b")])
        )
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("Scan")].count("Exchange") == 1


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
