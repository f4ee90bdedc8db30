"""Streaming pattern detection across postings, where late data may revise earlier results.

Each job stores only the columns it needs from every observation in a history table. A micro-batch
appends its distinct observations and recomputes the result for the affected keys only.
A stream-stream join would pair up all duplicates of a vacancy, and a session window would have to
hold all ids of a high-volume employer in one state row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from hirelake.functions import dates
from hirelake.operators.classify import with_emirate, with_normalized_title
from hirelake.operators.dedup import content_hash
from hirelake.operators.employers import company_key
from hirelake.operators.keyed import join_lookup, deduplicate_by_key
from hirelake.operators.timelines import with_neighbours, sessionize
from hirelake.rules import RuleBook
from hirelake.schemas import FLAT_SOURCE
from hirelake.sources.scratch import materialize
from hirelake.sources.versioned import VersionedTable
from hirelake.streaming.demand import dated_postings
from hirelake.streaming.live import LiveTable, MicroBatch

BURSTS_SCHEMA = {
    "company_key": "string",
    "burst_start": "timestamp",
    "burst_end": "timestamp",
    "postings": "bigint",
}

MATCHES_SCHEMA = {
    "job_id": "string",
    "matched_job_id": "string",
    "content_hash": "string",
    "lag_seconds": "bigint",
    "rank": "struct<distance: bigint, flat_seq: bigint, nested_seq: bigint>",
}


def hiring_bursts(
    postings: DataFrame, path: str, gap: timedelta = dates.WEEK
) -> LiveTable:
    """Sessionize each employer's postings into bursts, splitting on gaps longer than ``gap``.

    A burst that ended more than ``gap`` before an employer's earliest new posting cannot change,
    so neither it nor its observations are read again.
    """
    observations = dated_postings(postings).select(company_key(), "job_id", "posted_at")
    observations = observations.filter(col("company_key") != "")
    bursts = VersionedTable(postings.sparkSession, path, BURSTS_SCHEMA, age="burst_end")

    def process_batch(batch: MicroBatch) -> None:
        keys = ["company_key"]
        batch_starts = batch.rows.groupBy(*keys).agg(
            F.min("posted_at").alias("earliest")
        )
        is_recent = col("burst_end") >= _time_lower_bound(batch_starts, "earliest", gap)
        affected_bursts = (
            join_lookup(bursts.read().filter(is_recent), batch_starts, keys, "inner")
            .filter(
                dates.micros_between("burst_end", "earliest") <= dates.to_micros(gap)
            )
            .select(*keys, "burst_start")
        )
        cutoffs = materialize(
            batch_starts.union(affected_bursts)
            .groupBy(keys)
            .agg(F.min("earliest").alias("since"))
        )
        history = _append_to_history(batch, f"{path}/sightings")
        history = history.filter(
            col("posted_at") >= _time_lower_bound(cutoffs, "since")
        )
        affected_history = (
            join_lookup(history, cutoffs, keys, "inner")
            .filter("posted_at >= since")
            .drop("since")
        )
        recomputed = (
            sessionize(affected_history, keys, "posted_at", gap)
            .groupBy("company_key", col("run_start").alias("burst_start"))
            .agg(
                F.max("posted_at").alias("burst_end"),
                count_distinct("job_id").alias("postings"),
            )
        )

        def merge_bursts(existing: DataFrame) -> DataFrame:
            unchanged = join_lookup(existing, cutoffs, keys).filter(
                "since IS NULL OR burst_start < since"
            )
            return unchanged.drop("since").unionByName(recomputed)

        batch.merge(bursts, cutoffs.select(*keys), merge_bursts, is_recent)

    return LiveTable(
        bursts, observations, process_batch, reduce=lambda df: df.distinct()
    )


def cross_feed_matches(
    postings: DataFrame, rules: RuleBook, path: str, tolerance: timedelta = dates.WEEK
) -> LiveTable:
    """Match each nested-feed posting to the nearest-in-time flat-feed posting by content hash.

    ``rank`` stores the match quality so that a better match arriving later can replace it.
    """
    observation_keys = ["content_hash", "source", "job_id", "posted_at"]
    valid_postings = dated_postings(postings).filter(col("company") != "")
    classified = with_emirate(with_normalized_title(valid_postings, rules), rules)
    observations = classified.withColumn("content_hash", content_hash()).select(
        *observation_keys, "seq"
    )
    matches = VersionedTable(postings.sparkSession, path, MATCHES_SCHEMA)

    def deduplicate_observations(df: DataFrame) -> DataFrame:
        return df.groupBy(*observation_keys).agg(F.min("seq").alias("seq"))

    def process_batch(batch: MicroBatch) -> None:
        # A better match must involve a new observation, so skip history outside the tolerance.
        history = _append_to_history(batch, f"{path}/sightings")
        history = history.filter(
            col("posted_at") >= _time_lower_bound(batch.rows, "posted_at", tolerance)
        )
        affected_keys = batch.rows.select("content_hash").distinct()
        history = join_lookup(history, affected_keys, ["content_hash"], "left_semi")
        is_flat = col("source") == FLAT_SOURCE
        nested = history.filter(~is_flat)
        flat = history.filter(is_flat)
        candidates = _find_match_candidates(nested, flat, tolerance)
        batch.merge(
            matches,
            nested.select("job_id").distinct(),
            lambda existing: deduplicate_by_key(
                existing.unionByName(candidates), ["job_id"], "rank"
            ),
        )

    return LiveTable(
        matches, observations, process_batch, reduce=deduplicate_observations
    )


def _append_to_history(batch: MicroBatch, path: str) -> DataFrame:
    """Append the micro-batch's observations to the history table and return the full history."""
    history = VersionedTable(
        batch.rows.sparkSession, path, dict(batch.rows.dtypes), age="posted_at"
    )
    batch.append(history, batch.rows)
    return history.read()


def _time_lower_bound(
    df: DataFrame, time_col: str, lookback: timedelta = timedelta()
) -> Column:
    """Return the earliest timestamp minus ``lookback`` as a literal, to enable file skipping."""
    min_micros = df.agg(unix_micros(F.min(time_col))).first()[0] or 0
    return timestamp_micros(lit(min_micros - dates.to_micros(lookback)))


def _find_match_candidates(
    nested: DataFrame, flat: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Pair each nested-feed row with the previous and next flat-feed rows within ``tolerance``."""
    neighbours = with_neighbours(
        nested, flat, ["content_hash"], "posted_at", tie_break="seq"
    )
    rank = struct(
        F.abs(dates.micros_between("flat.posted_at", "posted_at")).alias("distance"),
        col("flat.seq").alias("flat_seq"),
        col("seq").alias("nested_seq"),
    )
    lag = dates.periods_between("flat.posted_at", "posted_at", timedelta(seconds=1))
    return (
        neighbours.withColumn("flat", explode(array("before", "after")))
        .withColumns(
            {"matched_job_id": col("flat.job_id"), "lag_seconds": lag, "rank": rank}
        )
        .filter(col("rank.distance") <= dates.to_micros(tolerance))
        .select(*MATCHES_SCHEMA)
    )
