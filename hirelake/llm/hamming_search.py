"""Exact nearest neighbour search on binary codes using multi-index hashing (Norouzi et al., 2014).

Codes are split into ``m`` segments, each with its own hash table. A query probes the tables
round-robin, increasing the radius by one after each round, and verifies candidates on full codes.
A code missed by the first ``n`` probes has a Hamming distance of at least ``n``, since each probe
raises the lower bound for its segment by one bit. The search therefore stops as soon as ``k``
verified candidates are closer than that bound.

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one (shard, block) pair, and Spark merges the exact per-shard results into a global top k.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    isnan,
    lit,
    reverse,
    row_number,
    sequence,
    shiftleft,
    size,
    transform,
    when,
)

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_column
from hirelake.llm.characters import segment_positions
from hirelake.sources.scratch import materialize

CODES_PER_SHARD = 1 << 19
QUERIES_PER_BLOCK = 1 << 15


def sign_code(vector: ColumnOrName) -> Column:
    """Binarize a vector into an array of 64-bit words, setting a bit for each positive dimension.

    Null and NaN values produce 0 bits. Returns null for a null or empty vector.
    """
    vector = to_column(vector)

    def pack_word(start: Column) -> Column:
        return aggregate(
            reverse(F.slice(vector, start, 64)),
            lit(0).cast("bigint"),
            lambda acc, value: shiftleft(acc, 1).bitwiseOR(
                when((value > 0) & ~isnan(value), 1).otherwise(0)
            ),
        )

    word_starts = sequence(lit(1), size(vector), lit(64))
    return when(size(vector) > 0, transform(word_starts, pack_word))


def nearest_codes(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    row_id: ColumnOrName = "id",
    code: ColumnOrName = "code",
    codes_per_shard: int = CODES_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` corpus rows nearest to each query by Hamming distance.

    The output columns are ``query_id``, ``rank``, ``neighbor_id`` and ``distance``.

    Both inputs need an id and a code (an array of 64-bit words); missing and null words are treated
    as 0. Ties are broken by lowest id, and a query present in the corpus also matches itself. If
    the corpus has fewer than ``k`` rows, all are returned. In both inputs, rows with a null id or
    code are dropped, and rows are deduplicated by id, keeping the lowest code. Empty inputs produce
    no rows, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus_df, queries_df = (
        materialize(_deduplicate_codes_by_id(df, row_id, code))
        for df in (corpus_df, queries_df)
    )
    parallelism = corpus_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, math.ceil(queries_df.count() / queries_per_block))
    num_shards = max(
        math.ceil(corpus_df.count() / codes_per_shard),
        math.ceil(parallelism / num_blocks),
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {num_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )

    def search_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("id")
        codes = _words(partition["code"].combine_chunks())
        is_query = partition["asks"].to_numpy()
        query_indices, neighbor_indices, distances = _search(
            codes[~is_query], codes[is_query], k
        )
        return pa.table(
            {
                "query_id": partition["id"].filter(is_query).take(query_indices),
                "neighbor_id": partition["id"].filter(~is_query).take(neighbor_indices),
                "distance": distances,
            }
        )

    corpus_shards_df = bucket_and_replicate(
        corpus_df, "shard", num_shards, "block", num_blocks
    ).withColumn("asks", lit(False))
    query_blocks_df = bucket_and_replicate(
        queries_df, "block", num_blocks, "shard", num_shards
    ).withColumn("asks", lit(True))
    combined_df = corpus_shards_df.unionByName(query_blocks_df).withColumn(
        "cell", expr(f"shard * {num_blocks} + block")
    )
    output_schema = combined_df.selectExpr(
        "id AS query_id", "id AS neighbor_id", "int(NULL) AS distance"
    ).schema
    rank_window = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return (
        combined_df.select("cell", "asks", "id", "code")
        .repartitionById(num_shards * num_blocks, "cell")
        .groupBy("cell")
        .applyInArrow(search_partition, output_schema)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "neighbor_id", "distance")
    )


class MultiIndex:
    """An index with one hash table per code segment, each about ``log2(len(codes))`` bits wide."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        segments_per_word = math.ceil(64 / max(4, math.log2(len(codes))))
        boundaries = [64 * i // segments_per_word for i in range(segments_per_word + 1)]
        self.segments = [
            (word, boundaries[i], boundaries[i + 1] - boundaries[i])
            for word in range(codes.shape[1])
            for i in range(segments_per_word)
        ]
        self.tables = []
        for word, shift, bits in self.segments:
            keys = (codes[:, word] >> shift & (1 << bits) - 1).astype(np.intp)
            offsets = np.append(0, np.cumsum(np.bincount(keys, minlength=1 << bits)))
            self.tables.append(
                (offsets.astype(np.int32), np.argsort(keys).astype(np.int32))
            )
        self.flips = {}
        for bits in {bits for _, _, bits in self.segments}:
            radii = np.bitwise_count(np.arange(1 << bits))
            self.flips |= {
                (bits, r): np.flatnonzero(radii == r) for r in range(bits + 1)
            }

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and distances of the ``k`` nearest codes. Requires ``k <= len(codes)``."""
        seen = np.zeros(len(self.codes), bool)
        indices = np.empty(0, np.int32)
        distances = np.empty(0, np.int32)
        for probe in count():
            radius, segment = divmod(probe, len(self.segments))
            (word, shift, bits), (offsets, code_indices) = (
                self.segments[segment],
                self.tables[segment],
            )
            buckets = (int(query[word]) >> shift & (1 << bits) - 1) ^ self.flips[
                bits, radius
            ]
            bucket_sizes = offsets[buckets + 1] - offsets[buckets]
            candidates = code_indices[
                np.repeat(offsets[buckets], bucket_sizes)
                + segment_positions(bucket_sizes)
            ]
            candidates = candidates[~seen[candidates]]
            seen[candidates] = True

            candidate_distances = np.bitwise_count(self.codes[candidates] ^ query).sum(
                axis=1, dtype=np.int32
            )
            within_bound = candidate_distances <= (
                distances[-1] if len(distances) == k else math.inf
            )
            indices = np.append(indices, candidates[within_bound])
            distances = np.append(distances, candidate_distances[within_bound])
            top_k = np.lexsort((indices, distances))[:k]
            indices = indices[top_k]
            distances = distances[top_k]
            if radius == bits or (len(top_k) == k and distances[-1] <= probe):
                return indices, distances


def _deduplicate_codes_by_id(
    df: DataFrame, row_id: ColumnOrName, code: ColumnOrName
) -> DataFrame:
    words = to_column(code).cast("array<bigint>")
    codes_df = df.select(to_column(row_id).alias("id"), words.alias("code"))
    return codes_df.groupBy("id").agg(F.min("code").alias("code")).dropna()


def _words(codes: pa.ListArray) -> np.ndarray:
    """Convert codes to a zero-padded uint64 matrix with one row per code."""
    lengths = codes.value_lengths().to_numpy()
    matrix = np.zeros((len(codes), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = codes.flatten().fill_null(0)
    return matrix.view(np.uint64)


def _search(codes: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Return query indices, code indices and distances for each query's ``k`` nearest codes."""
    if not (len(codes) and len(queries)):
        return (np.empty(0, np.int32),) * 3
    k = min(k, len(codes))

    # Ties are broken by lowest index, so only the first k occurrences of a code can be returned.
    _, code_groups, group_sizes = np.unique(
        codes, axis=0, return_inverse=True, return_counts=True
    )
    eligible_indices = np.sort(
        np.argsort(code_groups, kind="stable")[segment_positions(group_sizes) < k]
    )
    index = MultiIndex(codes[eligible_indices])

    unique_queries, inverse_indices = np.unique(queries, axis=0, return_inverse=True)
    results = np.array([index.nearest(query, k) for query in unique_queries])[
        inverse_indices
    ]
    query_indices = np.repeat(np.arange(len(queries)), k)
    return query_indices, eligible_indices[results[:, 0].ravel()], results[:, 1].ravel()
