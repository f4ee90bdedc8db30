"""Deduplication and joins that tolerate data skew, such as one key with a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from hirelake.functions import ColumnOrName

# Maximum 64-bit words in a broadcast Bloom filter. More keys only raise the false positive rate.
SIEVE_WORDS = 2**19


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    *extra_aggs: Column,
    last: bool = False,
) -> DataFrame:
    """Keep the first (or last) row per key, with any extra aggregates over all of the key's rows.

    Partial aggregation leaves one row per key and task before the shuffle, so hot keys add no cost.
    """
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected_row = (max_by if last else min_by)(
        expr(f"struct({value_columns})"), order
    ).alias("_row")
    groups = df.groupBy(*keys).agg(selected_row, *extra_aggs)
    return groups.select(
        *("_row.*" if name == "_row" else name for name in groups.columns)
    )


def deduplicate_keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the last row per key. When duplicates are rare, most rows shuffle only a hash."""
    hashed = df.withColumn("_hash", xxhash64(*keys))
    can_skip_dedup = ((count("*") == 1) & (count(order) == 1)).alias("settled")
    dedup_hashes = (
        hashed.groupBy("_hash")
        .agg(can_skip_dedup)
        .filter("NOT settled")
        .select("_hash")
    )
    candidates, unique = (
        part.drop("_hash") for part in split_by_bloom_filter(hashed, dedup_hashes)
    )
    return deduplicate_by_key(candidates, keys, order, last=True).unionByName(unique)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup table that has one row per key.

    There is no broadcast hint, since lookups grow with the data: Spark broadcasts small ones and
    otherwise splits skewed partitions. Skew handling requires both sides to be shuffled
    specifically for this join, which joining on a struct of the keys guarantees.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    Uses a Bloom filter on the columns of ``keys``. The first result holds every matching row,
    including null keys, plus a few false positives, so only that result needs an exact join.
    """
    digest = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys.columns)
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_columns = {
        "_cell": pmod("_digest", lit(SIEVE_WORDS)),
        "_mask": expr(mask_sql),
    }
    probe, build = (
        side.withColumn("_digest", digest).withColumns(bloom_columns)
        for side in (df, keys)
    )
    bloom_filter = build.groupBy("_cell").agg(bit_or("_mask").alias("_holes"))
    joined = probe.join(broadcast(bloom_filter), "_cell", "left")
    might_match = expr("(_holes & _mask) <=> _mask")
    return (
        joined.filter(might_match)[df.columns],
        joined.filter(~might_match)[df.columns],
    )


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join wide rows, shuffling only keys and the rows that Bloom filters cannot resolve."""
    candidates, unmatched = split_by_bloom_filter(df, keys)
    false_positive_keys = candidates[keys.columns].join(keys, keys.columns, "left_anti")
    unresolved, _ = split_by_bloom_filter(candidates, false_positive_keys)
    return unmatched.unionByName(unresolved.join(keys, keys.columns, "left_anti"))


def all_not_null(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
