"""Tests that URL rules take precedence and trust/distrust scores match the PageRank solution."""

from random import Random

import numpy as np
import pytest

from hirelake.llm.queries import url_verdicts
from hirelake.llm.url_filter import classify_pages
from tests.llm.support import with_conflicting_columns
from tests.support import create_df

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}
LINKS_SCHEMA = {"source": "string", "target": "string"}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, "page_id url html", rows)
    )


def build_links_html(*hosts):
    return "".join(f'<a class=x href="https://{host}/page">go</a>' for host in hosts)


def test_empty_tables(spark):
    assert (
        classify_pages(
            create_pages_df(spark, []), create_df(spark, RULES_SCHEMA, "host", [])
        ).count()
        == 0
    )
