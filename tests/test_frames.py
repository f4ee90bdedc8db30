"""Tests for bounded collects and concurrent Spark actions."""

from threading import Barrier

import pytest

from hirelake.frames import collect_bounded, run_concurrently


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=60)

    def append_to_owner(suffix):
        sc.setLocalProperty("owner", sc.getLocalProperty("owner") + suffix)
        write_barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "test")
    assert run_concurrently(
        spark, lambda: append_to_owner(" a"), lambda: append_to_owner(" b")
    ) == ["test a", "test b"]
