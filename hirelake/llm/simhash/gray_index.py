"""Hamming-distance similarity join on 64-bit codes, using a Gray-order tree (Tang et al., 2015).

Codes that are adjacent in Gray order share many bits. Each tree node covers a range of sorted codes
and stores a ``mask`` of their common bits and the ``pattern`` of those bits. A child only adds bits
to its parent's mask, so the distance between two nodes never decreases with depth, and a pair is
pruned as soon as it exceeds the threshold. The upper levels are traversed with Spark joins. The
lower levels are built inside a task, for each candidate pair of blocks.

Codes within Hamming distance ``d`` match exactly on at least one of ``d + 1`` segments. There is
one tree per segment, built on codes rotated to start with that segment, which must match exactly.
This limits each block to a few neighbouring candidates regardless of the number of blocks. Blocks
are split by count rather than by value, so dense clusters of similar codes do not skew block sizes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    call_function,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
)

from hirelake.sources.scratch import materialize

CODES_PER_BLOCK = 10_000
CODES_PER_TASK = 4_000_000

# Upper-level nodes have a fan-out of 2 ** 4.
_LEVEL_BITS = 4
_PAIR_BATCH_SIZE = 1 << 16

_Level = tuple[np.ndarray, np.ndarray]


def find_spanning_edges(
    codes: DataFrame, max_distance: int, codes_per_block: int = CODES_PER_BLOCK
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect codes within Hamming distance ``max_distance``.

    ``codes`` must have a single column of distinct 64-bit integers. The edges give the same
    connected components as the full set of matching pairs. Each task reduces its pairs to a
    spanning forest, so a dense cluster produces about one edge per code rather than one per pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    blocks = materialize(
        _build_blocks(codes.toDF("code"), max_distance, codes_per_block)
    )
    max_partition_id, max_block_index = blocks.agg(
        F.max("part"), F.max("place")
    ).first()
    index_bits = (max_block_index or 0).bit_length()
    blocks = blocks.withColumn("node", shiftleft("part", index_bits) + col("place"))

    pairs = _candidate_block_pairs(
        blocks, (max_partition_id or 0).bit_length() + index_bits, max_distance
    )
    for side in ("left", "right"):
        side_blocks = blocks.selectExpr(
            "turn", f"node AS {side}_node", f"codes AS {side}_codes"
        )
        pairs = pairs.join(side_blocks, ["turn", f"{side}_node"])
    return pairs.mapInArrow(
        partial(_link_blocks, max_distance=max_distance), "a bigint, b bigint"
    )


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence: each bit XORed with all higher bits."""
    return aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", acc, shift)
        ),
    )


def _segment_bits(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _build_blocks(
    codes: DataFrame, max_distance: int, codes_per_block: int
) -> DataFrame:
    """Rotate the codes once per segment, sort them in Gray order and split them into blocks."""
    rotations = [
        segment * _segment_bits(max_distance) for segment in range(max_distance + 1)
    ]
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(len(rotations) * codes.count() / CODES_PER_TASK)
    )

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, (rotation, run) in enumerate(
            _iter_code_runs(batches, codes_per_block)
        ):
            pattern = np.bitwise_and.reduce(run)
            mask = pattern | ~np.bitwise_or.reduce(run)
            block = {
                "turn": rotation,
                "place": block_index,
                "mask": mask,
                "pattern": pattern,
            }
            yield pa.RecordBatch.from_pylist([block | {"codes": run.tobytes()}])

    return (
        codes.withColumn("turn", explode(lit(rotations)))
        .withColumn(
            "code", expr("shiftleft(code, turn) | shiftrightunsigned(code, 64 - turn)")
        )
        .withColumn("rank", gray_rank(col("code")))
        .repartitionByRange(num_partitions, "turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .mapInArrow(
            split_blocks,
            "turn bigint, place bigint, mask bigint, pattern bigint, codes binary",
        )
        .withColumn("part", spark_partition_id().cast("bigint"))
    )


def _iter_code_runs(
    batches: Iterator[pa.RecordBatch], max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        rotations = batch["turn"].to_numpy()
        codes = batch["code"].to_numpy()
        for rotation in np.unique(rotations):
            rotated_codes = codes[rotations == rotation]
            for start in range(0, len(rotated_codes), max_length):
                yield int(rotation), rotated_codes[start : start + max_length]


def _candidate_block_pairs(
    blocks: DataFrame, node_bits: int, max_distance: int
) -> DataFrame:
    """Traverse the upper levels of each tree to find block pairs that may contain a match."""
    diff_bits = "(left_pattern ^ right_pattern) & left_mask & right_mask"
    is_candidate = (
        f"bit_count({diff_bits}) <= {max_distance}"
        f" AND shiftrightunsigned({diff_bits}, {64 - _segment_bits(max_distance)}) = 0"
    )
    pairs = blocks.selectExpr("turn", "0L AS left_node", "0L AS right_node").distinct()
    for shift in reversed(range(0, node_bits, _LEVEL_BITS)):
        level = blocks.groupBy("turn", shiftright("node", shift).alias("child")).agg(
            expr("bit_and(pattern) | bit_and(mask & ~pattern)").alias("mask"),
            bit_and("pattern").alias("pattern"),
        )
        for side in ("left", "right"):
            children = level.selectExpr(
                "turn",
                f"shiftright(child, {_LEVEL_BITS}) AS {side}_node",
                *(f"{name} AS {side}_{name}" for name in ("child", "mask", "pattern")),
            )
            pairs = pairs.join(children, ["turn", f"{side}_node"])
        pairs = pairs.filter(
            f"left_child <= right_child AND {is_candidate}"
        ).selectExpr("turn", "left_child AS left_node", "right_child AS right_node")
    return pairs


def _link_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (pair,) = batch.slice(row_idx, 1).to_pylist()
            left = np.frombuffer(pair["left_codes"], np.uint64)
            right = np.frombuffer(pair["right_codes"], np.uint64)
            rotated, inverse = np.unique(np.append(left, right), return_inverse=True)
            roots = np.arange(len(rotated))
            for left_idx, right_idx in find_close_pairs(left, right, max_distance):
                _union_roots(roots, inverse[left_idx], inverse[len(left) + right_idx])
            codes = (
                rotated >> pair["turn"] | rotated << (64 - pair["turn"]) % 64
            ).view(np.int64)
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch({"a": codes[non_roots], "b": codes[roots[non_roots]]})


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the trees of two blocks and yield the indices of matching code pairs in batches."""
    height = max(len(left), len(right)).bit_length()
    left_levels = _build_tree(left, height)
    right_levels = _build_tree(right, height)
    stack = [(height - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        left_masks, left_patterns = left_levels[level]
        right_masks, right_patterns = right_levels[level]
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        in_bounds = (a < len(left_masks)) & (b < len(right_masks))
        a, b = a[in_bounds], b[in_bounds]

        diff_bits = (
            (left_patterns[a] ^ right_patterns[b]) & left_masks[a] & right_masks[b]
        )
        same_segment = diff_bits >> 64 - _segment_bits(max_distance) == 0
        is_candidate = same_segment & (np.bitwise_count(diff_bits) <= max_distance)
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _build_tree(codes: np.ndarray, height: int) -> list[_Level]:
    """Build the masks and patterns for each level of a binary tree, from the leaves up."""
    levels = [(~np.zeros_like(codes), codes)]
    while len(levels) < height:
        masks, patterns = levels[-1]
        offsets = np.arange(0, len(masks), 2)
        ones = np.bitwise_and.reduceat(patterns, offsets)
        levels.append(
            (ones | np.bitwise_and.reduceat(masks & ~patterns, offsets), ones)
        )
    return levels


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each ``a``, ``b`` pair's sets in place, using union-find with full path compression."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
