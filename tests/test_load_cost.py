"""Tests that a load shuffles changed rows with minimal shuffle overhead for unchanged rows."""

import pytest

from hirelake import schemas
from hirelake.frames import project_to_schema
from hirelake.operators import keyed
from hirelake.plans import load

STORED_ROW_COUNT = 10_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(params=[1, 16, keyed.SIEVE_WORDS], ids=["full", "crowded", "sparse"])
def any_sieve(request, monkeypatch):
    monkeypatch.setattr(keyed, "SIEVE_WORDS", request.param)


def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(spark, any_sieve):
    df = spark.range(1_000).selectExpr("id", "string(nullif(id, 0)) AS name")
    splits = keyed.split_by_bloom_filter(df, df.filter("id % 3 = 0").select("name"))
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert set(candidate_ids) >= set(range(0, 1_000, 3)) and sorted(
        candidate_ids + unmatched_ids
    ) == [*range(1_000)]


def create_wide_jobs_df(spark, id_range, run_id):
    """Create jobs with synthetic 2,048-character links that compress poorly."""
    link_expr = " || ".join(f"sha2(id || '/{part}', 512)" for part in range(16))
    jobs_df = spark.range(id_range.start, id_range.stop, numPartitions=2).selectExpr(
        "id AS job_id",
        "id AS line_no",
        f"{link_expr} AS apply_link",
        f"'{run_id}' AS run_id",
    )
    return project_to_schema(jobs_df, schemas.STAGING)


def test_bloom_anti_join_is_exact(spark, any_sieve):
    df = spark.range(1_200).selectExpr("id", "nullif(id % 600, 0) AS key")
    unmatched_df = keyed.bloom_anti_join(df, df.filter("id % 2 = 0").select("key"))
    assert sorted(row.id for row in unmatched_df.collect()) == sorted(
        [0, 600, *range(1, 1_200, 2)]
    )
