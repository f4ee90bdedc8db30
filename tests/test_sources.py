"""Tests for raw JSON feeds, lookup files and the database, including malformed external input."""

import gzip
import json

import pytest

from hirelake import schemas
from hirelake.frames import create_empty_df
from hirelake.sources.feeds import read_fetched
from hirelake.sources.lookups import BUILT_IN_RATES, Lookups, read_rates
from tests.support import parse_utc

MONDAY = parse_utc("2026-04-27")


@pytest.mark.parametrize("content", ["", "[]", "[\n]\n"])
def test_empty_feed_returns_no_rows(spark, tmp_path, content):
    (tmp_path / "feed.json").write_text(content)
    assert read_fetched(spark, "jsearch", str(tmp_path), MONDAY).count() == 0


def test_truncated_feed_raises(spark, tmp_path):
    (tmp_path / "feed.json").write_text('[{"job_id": "a"}, {"job_')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_fetched(spark, "jsearch", str(tmp_path), MONDAY).collect()


def test_missing_rates_and_benchmarks_log_warnings(spark, tmp_path, caplog):
    (tmp_path / "match_rules.csv").write_text("rule_set,pattern,label\n")
    registry_df = create_empty_df(spark, schemas.REGISTRY_RESPONSES)
    lookups = Lookups.from_folder(spark, str(tmp_path), registry_df)
    assert lookups.benchmarks is None and lookups.profiles.isEmpty()
    assert read_rates(spark, str(tmp_path / "rates.json")) == BUILT_IN_RATES
    assert "built-in rates" in caplog.text and "no pay benchmarks" in caplog.text
