"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours.
The hash seed changes each time, so even a long path shrinks by a constant factor and the number
of iterations is logarithmic. Iteration stops when no edges remain. Before each contraction, every
task reduces its edges to star graphs with union-find, so a path within a partition merges at once.
"""

from collections.abc import Hashable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, greatest, least

from hirelake.operators.keyed import join_lookup
from hirelake.sources.scratch import materialize, release

# Maximum number of edges a task buffers before flushing them.
EDGES_PER_TASK = 500_000


def with_connected_components(
    df: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, which two rows share if and only if their nodes are connected.

    ``edges`` has two columns of the same type as ``node_column``. The label is an arbitrary node
    of the component.
    """
    labels = _label(edges.toDF("a", "b"), seed=0)
    return _relabel(df.withColumn("component", F.col(node_column)), "component", labels)


def _label(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, label) for each connected node, releasing all intermediate results."""
    edges = materialize(edges)
    if edges.isEmpty():
        return edges

    with_ranks = edges.selectExpr(
        "a", "b", *(f"xxhash64({seed}, {end})" for end in "ab")
    )
    stars = materialize(
        with_ranks.mapInArrow(
            partial(_reduce_to_star_edges, limit=EDGES_PER_TASK), edges.schema
        )
    )
    release(edges)
    ranked = (
        expr(f"struct(xxhash64({seed}, {end}) AS rank, {end} AS node)") for end in "ab"
    )
    representatives = materialize(
        stars.select(
            explode(array("a", "b")).alias("node"), least(*ranked).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("label"))
    )
    contracted = _relabel(
        _relabel(stars, "a", representatives), "b", representatives
    ).filter(F.col("a") != F.col("b"))
    remaining = contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    next_labels = _label(remaining, seed + 1)
    labels = materialize(_relabel(representatives, "label", next_labels))
    release(stars, representatives, next_labels)
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_lookup(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each node to its lowest-ranked reachable node, preserving components."""
    parents: dict[Hashable, Hashable] = {}
    ranks: dict[Hashable, int] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    def flush(dtype: pa.DataType) -> pa.RecordBatch:
        leaves = [node for node, parent in parents.items() if node != parent]
        columns = {
            "a": pa.array(leaves, dtype),
            "b": pa.array(list(map(find_root, leaves)), dtype),
        }
        parents.clear()
        ranks.clear()
        return pa.record_batch(columns)

    for batch in batches:
        for a, b, rank_a, rank_b in zip(
            *(col.to_pylist() for col in batch.columns), strict=True
        ):
            ranks[a], ranks[b] = rank_a, rank_b
            low, high = sorted((find_root(a), find_root(b)), key=ranks.get)
            parents[high] = low
            if len(parents) >= limit:
                yield flush(batch["a"].type)
    if parents:
        yield flush(batch["a"].type)
