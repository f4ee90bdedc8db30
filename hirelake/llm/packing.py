"""Pack documents into training sequences using variable-sized bin packing.

Only documents that exceed the maximum sequence length are split (Ding et al., 2024). Chunks are
hash-partitioned into shards, and each shard is packed with best-fit decreasing. If a chunk fits no
open sequence, a new one is opened with the capacity that has the lowest cost per packable token.
Finally, each sequence is downsized to the cheapest capacity that holds its contents (Crainic et
al., 2011). Shards have thousands of chunks, so packing them independently adds negligible padding.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from operator import neg
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_column
from hirelake.operators.keyed import join_lookup
from hirelake.sources.scratch import materialize

# Cost in tokens by sequence length: fixed overhead, a linear term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 32_768 for length in (512, 1024, 2048, 4096)
}
CHUNKS_PER_SHARD = 8_192


class Packing(NamedTuple):
    """The sequence and offset of each chunk, and the capacity of each sequence."""

    sequences: list[int]
    offsets: list[int]
    capacities: list[int]


def pack_documents(
    docs: DataFrame,
    doc_id: ColumnOrName = "doc_id",
    n_tokens: ColumnOrName = "n_tokens",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign every document's tokens to sequences whose lengths are keys of ``costs``.

    Returns one row per chunk: ``doc_id``, ``token_start`` and ``n_tokens`` identify the token
    range, and ``sequence_id``, ``capacity`` and ``offset`` give its placement. Only ids and lengths
    are shuffled, and the result does not depend on how the input is partitioned.

    A document with a null, zero or negative token count gets one row with 0 tokens and no sequence.
    Duplicate rows and null ids are packed like any others. Chunks of equal length are ordered by
    id, and best-fit ties go to the sequence opened first. Empty input gives empty output, and other
    columns are ignored.
    """
    if not costs or min(costs) <= 0:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    lengths_df = materialize(
        docs.select(
            to_column(doc_id).alias("doc_id"),
            greatest(to_column(n_tokens).cast("bigint"), lit(0)).alias("length"),
            monotonically_increasing_id().alias("row"),
        )
    )
    chunk_count = (
        lengths_df.agg(F.sum(ceil(col("length") / max_length))).first()[0] or 1
    )
    shard_count = math.ceil(chunk_count / chunks_per_shard)

    # Duplicate rows would all hash to one shard, so salt them with their row id to avoid skew.
    key_cols = ["doc_id", "length"]
    non_empty_df = lengths_df.filter("length > 0")
    duplicates_df = non_empty_df.groupBy(key_cols).count().filter("count > 1")
    salt = when(col("count").isNotNull(), col("row"))
    chunks_df = (
        join_lookup(non_empty_df, duplicates_df, key_cols)
        .withColumn(
            "token_start", expr(f"explode(sequence(0L, length - 1, {max_length}L))")
        )
        .select(
            "doc_id",
            "token_start",
            expr(f"int(least(length - token_start, {max_length}))").alias("n_tokens"),
            pmod(xxhash64(*key_cols, "token_start", salt), lit(shard_count)).alias(
                "shard"
            ),
        )
    )
    empty_docs_df = lengths_df.filter("length = 0").selectExpr(
        "doc_id",
        "0L AS token_start",
        "0 AS n_tokens",
        "bigint(NULL) AS sequence_id",
        "int(NULL) AS capacity",
        "int(NULL) AS offset",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        order = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        shard = shard.sort_by(order)
        sequence_ids, offsets, capacities = best_fit_decreasing(
            shard["n_tokens"].to_pylist(), costs
        )
        return pa.table(
            {name: shard[name] for name in ("doc_id", "token_start", "n_tokens")}
            | {
                "sequence_id": np.array(sequence_ids) * shard_count
                + shard["shard"].to_numpy(),
                "capacity": np.array(capacities, np.int32)[sequence_ids],
                "offset": np.array(offsets, np.int32),
            }
        )

    return (
        chunks_df.groupBy("shard")
        .applyInArrow(pack_shard, empty_docs_df.schema)
        .unionByName(empty_docs_df)
    )


def best_fit_decreasing(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack chunks of the given lengths, which must be in descending order."""
    sequence_ids, offsets, loads = [], [], []
    open_sequences: list[tuple[int, int]] = []
    for i, length in enumerate(lengths):
        best_fit_index = bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            remaining, sequence_id = open_sequences.pop(best_fit_index)
        else:
            remaining = _cheapest_capacity(lengths, i, costs)
            sequence_id = len(loads)
            loads.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(loads[sequence_id])
        loads[sequence_id] += length
        if remaining > length:
            insort(open_sequences, (remaining - length, sequence_id))

    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    capacities = [
        next(capacity for capacity in capacities_by_cost if capacity >= load)
        for load in loads
    ]
    return Packing(sequence_ids, offsets, capacities)


def _cheapest_capacity(
    lengths: Sequence[int], start: int, costs: Mapping[int, float]
) -> int:
    """Return the capacity with the lowest cost per token when filled greedily from ``start``."""

    def cost_per_token(capacity: int) -> float:
        remaining, i = capacity, start
        while (i := bisect_left(lengths, -remaining, i, key=neg)) < len(lengths):
            remaining -= lengths[i]
            i += 1
        return costs[capacity] / (capacity - remaining)

    return min(
        sorted(size for size in costs if size >= lengths[start]), key=cost_per_token
    )
