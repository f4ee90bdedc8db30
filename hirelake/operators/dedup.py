"""Deduplicate postings across overlapping searches, weekly refetches and the two feeds."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, lower, md5

from hirelake.functions.text import null_to_empty, strip
from hirelake.operators.conform import feed_order
from hirelake.operators.keyed import deduplicate_by_key

CONTENT_KEY_COLUMNS = ("title_normalized", "company", "emirate")


def content_hash(trim: Callable[[Column], Column] = strip) -> Column:
    """Return the MD5 of the trimmed, lowercased normalized title, company and emirate."""
    return md5(
        concat_ws(
            "|", *(lower(trim(null_to_empty(name))) for name in CONTENT_KEY_COLUMNS)
        )
    )


def deduplicate_by_id(postings: DataFrame) -> DataFrame:
    """Keep the first posting per ``job_id`` in feed order, with the row count as ``copies``."""
    return deduplicate_by_key(
        postings, ["job_id"], feed_order(), count("*").alias("copies")
    )


def deduplicate_by_content(postings: DataFrame) -> DataFrame:
    """Keep the first posting per ``content_hash``, with the number of duplicates ``dropped``."""
    hashed = postings.withColumn("content_hash", content_hash())
    return deduplicate_by_key(
        hashed, ["content_hash"], feed_order(), (count("*") - 1).alias("dropped")
    )
