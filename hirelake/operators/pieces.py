"""Find pairs of similar texts with an equi-join on their segments.

Split the longer text of a pair into more segments than the allowed deletions. Then some segment,
at zero-based index n, is intact and has exactly n deletions before it (Li et al.,
"Pass-Join", 2011). It therefore occurs in the shorter text, shifted by at most n positions, and
the shift has the same parity as n. The join key combines the segment, its index and the length of
the longer text, so texts join only where lengths and positions allow a match. A character count
prefilter then rejects nearly all of those candidates inside the join.

Each text has many keys, and the pairs per key grow quadratically with its texts, so neither keys
nor pairs are shuffled. Instead, whole texts are partitioned into *tiles*: a small block is one
tile, and a large one is split by the length of the longer text and by a salt. Each task then
segments, joins and scores the texts of its own tiles.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    xxhash64,
)

from hirelake.frames import clone_session
from hirelake.functions.similarity import (
    char_count_bitmasks,
    similarity_prefilter_sql,
    similarity,
)
from hirelake.operators.keyed import join_lookup
from hirelake.sources.scratch import materialize

# Above this many texts, a segment counts as frequent and a block is split into tiles.
TEXTS_PER_KEY = 2_000

# Approximate maximum number of longer texts per tile, since a task holds them in memory.
TEXTS_PER_TILE = 50_000

# Allows a join on tile and segment to reuse partitioning by tile alone.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Leading bits of the length kept in a join key. Segment indexes use the same granularity, so short
# texts get exact keys, and the number of keys for long texts is linear in their length.
LENGTH_BITS = 5


def prepare_texts(texts: DataFrame) -> DataFrame:
    """Add an ``id`` and the prefilter columns to distinct, non-empty texts.

    Each ``_text`` belongs to a ``side`` and is matched against side ``seeks`` in its ``_block``.
    """
    return materialize(
        with_char_counts(texts).withColumn("id", xxhash64("_block", "side", "_text"))
    )


def with_char_counts(texts: DataFrame) -> DataFrame:
    """Keep rows with non-empty ``_text``, and add its ``size`` and character count bitmasks."""
    counted = texts.filter("_text != ''").withColumn(
        "tally", char_count_bitmasks("_text")
    )
    return counted.selectExpr(*texts.columns, "tally.*", "length(_text) AS size")


def find_candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return distinct (``first_id``, ``second_id``) pairs that meet the threshold, side 0 first.

    If the texts have a ``family`` column, pairs within the same family are excluded.
    """
    # Each pair belongs to exactly one tile, so deduplication needs no shuffle.
    pairs = find_scored_pairs(texts, threshold).drop("score").distinct()
    return materialize(pairs.drop("tile"), texts.sparkSession)


def find_scored_pairs(
    texts: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    """Return pairs that meet the threshold, with ``tile`` and ``score``, once per shared segment.

    ``extra_columns`` are taken from the second text. The result belongs to a cloned session:
    reduce it first, then ``materialize`` it in the session of ``texts``.
    """
    if "family" not in texts.columns:
        texts = texts.withColumn("family", col("id"))
    session = clone_session(texts.sparkSession, _COPARTITION_JOIN_CONF)
    materialized = materialize(texts.withColumn("_block", xxhash64("_block")), session)
    longer, shorter = _assign_tiles(materialized, threshold)

    candidates = _join_on_segments(longer, shorter, threshold).selectExpr(
        "a.id AS partner", *(f"b.{name}" for name in ("tile", *materialized.columns))
    )
    # Join the longer text back afterwards to avoid holding a copy of it for each segment.
    full_texts = longer.select("tile", "id", "side", "_text", *extra_columns).hint(
        "shuffle_hash"
    )
    pairs = full_texts.alias("a").join(
        candidates.alias("b"), expr("a.tile = b.tile AND a.id = b.partner")
    )
    scored = pairs.select(
        "a.tile",
        expr("if(a.side = 0, a.id, b.id) AS first_id"),
        expr("if(a.side = 0, b.id, a.id) AS second_id"),
        *(
            expr(f"if(a.side = 0, b.{name}, a.{name}) AS {name}")
            for name in extra_columns
        ),
        similarity("a._text", "b._text").alias("score"),
    )
    return scored.filter(col("score") >= threshold)


def _join_on_segments(
    longer: DataFrame, shorter: DataFrame, threshold: float
) -> DataFrame:
    """Join longer (``a``) and shorter (``b``) texts on tile and segment, applying the prefilter."""
    conditions = [
        "a.tile = b.tile AND a.piece = b.piece",
        similarity_prefilter_sql(threshold),
        "a.family != b.family AND (a.size > b.size OR (a.size = b.size AND a.id < b.id))",
    ]
    longer = build_join_sides(longer, threshold)[0]
    shorter = build_join_sides(shorter, threshold)[1]
    if threshold > 50:
        shorter = shorter.filter("tile_band = 0 OR tile_band = band")
        # Join keys of long texts constrain segment positions only approximately.
        edits_before = f"((a.place - 1) div {_segment_width(threshold)})"
        edits_after = "abs(a.size - a.place - b.size + b.place)"
        conditions.append(f"abs(a.place - b.place) <= {edits_before}")
        conditions.append(
            f"100 * ({edits_before} + {edits_after}) <= {100 - threshold}D * (a.size + b.size)"
        )
    condition = expr(" AND ".join(conditions))
    return longer.hint("shuffle_hash").alias("a").join(shorter.alias("b"), condition)


def build_join_sides(texts: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Build the longer and shorter join sides, with one row per text and join key (``piece``)."""
    width = _segment_width(threshold)
    longer = _hash_substrings(texts, "side", width, width)
    if threshold <= 50:
        # Even width 1 gives too few segments, so match on any shared character at any position.
        return longer, _hash_substrings(texts, "seeks", width, 1)

    longer = longer.withColumns(
        {
            "band": expr(_length_band_sql("size")),
            "zone": expr(f"(place - 1) div {width} div {_bucket_size_sql('size')}"),
        }
    )
    # With an odd width, the shifted segment always starts at an odd position.
    shorter = _with_position_buckets(
        _hash_substrings(_with_candidate_bands(texts, threshold), "seeks", width, 2),
        width,
    )
    join_key = xxhash64("piece", "band", "zone")
    return longer.withColumn("piece", join_key), shorter.withColumn("piece", join_key)


def find_pivot_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Pair each text containing a frequent segment with that segment's pivot (lowest id) text."""
    width = _segment_width(threshold)
    segments = _hash_substrings(texts, "side", width, width).select("piece", "id")
    pivots = segments.groupBy("piece").agg(
        F.min("id").alias("first_id"), count("*").alias("texts")
    )
    pairs = join_lookup(
        segments, pivots.filter(col("texts") > TEXTS_PER_KEY), ["piece"], "inner"
    )
    return (
        pairs.filter("id != first_id")
        .selectExpr("first_id", "id AS second_id")
        .distinct()
    )


def _segment_width(threshold: float) -> int:
    """Choose a width so segments outnumber deletions, up to (100 - threshold) / 50 of the text."""
    return max(
        (width for width in (3, 5, 7) if width * (100 - threshold) < 50), default=1
    )


def _hash_substrings(texts: DataFrame, side: str, width: int, step: int) -> DataFrame:
    """Hash a substring every ``step`` characters, padding trailing substrings to ``width``."""
    segment_hash = expr(
        f"xxhash64(_block, {side}, rpad(substr(_text, place, {width}), {width}))"
    )
    exploded = texts.withColumn("place", expr(f"explode(sequence(1, size, {step}))"))
    return exploded.withColumn("piece", segment_hash)


def _bucket_size_sql(length: str) -> str:
    """Return SQL for the bucket size at this length: lengths per band and segments per zone."""
    return f"shiftleft(1, greatest(0, length(bin({length})) - {LENGTH_BITS}))"


def _length_band_sql(length: str) -> str:
    """Return SQL for the length band: the smallest length with the same leading bits."""
    return f"{length} - {length} % {_bucket_size_sql(length)}"


def _with_candidate_bands(texts: DataFrame, threshold: float) -> DataFrame:
    """Explode texts by each possible ``band`` of a longer match, with deletion limits for both."""

    def min_overlap_sql(other_length: str) -> str:
        # The epsilon stops rounding errors from excluding a score exactly at the threshold.
        return f"ceil({threshold}D * (size + {other_length}) / 200 - 1e-6)"

    lengths = f"sequence(size, int(size * (200 / {threshold}D - 1) + 1e-6))"
    bands = expr(
        f"array_distinct(transform({lengths}, partner -> {_length_band_sql('partner')}))"
    )
    max_length = "(band + grain - 1)"
    return (
        texts.withColumn("band", explode(bands))
        .withColumn("grain", expr(_bucket_size_sql("band")))
        .withColumn(
            "own_loss", expr(f"size - {min_overlap_sql('greatest(band, size)')}")
        )
        .withColumn(
            "partner_loss", expr(f"{max_length} - {min_overlap_sql(max_length)}")
        )
    )


def _with_position_buckets(substrings: DataFrame, width: int) -> DataFrame:
    """Explode substrings by each position bucket (``zone``) that could hold the intact segment.

    With x deletions from the longer text and y from the shorter before segment x + y,
    (width - 1) * x + (width + 1) * y characters precede the substring. Both x and y are bounded.
    """
    min_index = greatest(
        expr(f"(place - 1) / {width + 1}"),
        expr(f"try_divide(place - 1 - 2 * own_loss, {width - 1})"),
    )
    max_index = least(
        expr(f"(place - 1 + 2 * partner_loss) / {width + 1}"),
        expr(f"try_divide(place - 1, {width - 1})"),
    )
    return (
        substrings.filter(
            f"place - 1 <= {width - 1} * partner_loss + {width + 1} * own_loss"
        )
        .withColumns({"first": ceil(min_index), "last": floor(max_index)})
        .filter("first <= last")
        .withColumn("zone", expr("explode(sequence(first div grain, last div grain))"))
    )


def _assign_tiles(texts: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Assign each text one ``tile`` on the longer side and all candidate tiles on the shorter.

    ``tile_band`` is the length band of the tile's longer texts, or 0 for all lengths. Each band is
    salted in proportion to its share of cores, and further only if a tile would not fit in memory.
    """
    total = max(texts.count(), 1)
    cores = texts.sparkSession.sparkContext.defaultParallelism
    band = _length_band_sql("size") if threshold > 50 else "0"
    parallelism = f"least(count / {TEXTS_PER_KEY}, count * {cores} / {total})"
    num_salts = f"int(ceil(greatest(count / {TEXTS_PER_TILE}, {parallelism})))"
    large_blocks = (
        texts.groupBy("_block", expr(f"{band} AS band"))
        .count()
        .groupBy("_block")
        .agg(
            expr(f"map_from_entries(collect_list((band, {num_salts}))) AS salts"),
            F.sum("count").alias("texts"),
        )
        .filter(col("texts") > TEXTS_PER_KEY)
    )
    with_salt_counts = texts.join(broadcast(large_blocks), "_block", "left")
    bands = expr("explode(nvl(salts, map(0, 1)))").alias("tile_band", "salts")
    banded = with_salt_counts.select(*texts.columns, bands)
    num_partitions = 4 * math.ceil(
        max(total / TEXTS_PER_TILE, min(total / TEXTS_PER_KEY, cores))
    )

    def partition_by_tile(band_filter: str, salt: str) -> DataFrame:
        salted = banded.filter(f"tile_band = 0 OR ({band_filter})").withColumn(
            "salt", expr(salt)
        )
        tiled = salted.withColumn("tile", xxhash64("_block", "tile_band", "salt"))
        return tiled.repartition(num_partitions, "tile")

    length_filter = f"tile_band >= {band} AND {threshold}D * (size + tile_band) <= 200 * size + 1e-3"
    return (
        partition_by_tile(f"tile_band = {band}", "int(pmod(id, salts))"),
        partition_by_tile(length_filter, "explode(sequence(0, salts - 1))"),
    )
