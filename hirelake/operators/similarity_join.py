"""Fuzzy matching and clustering by text similarity, with no false negatives.

Texts are token-sorted and deduplicated before comparison, so case and word order are ignored.
``hirelake.operators.pieces`` generates and scores the candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, to_json

from hirelake.functions.similarity import similarity_prefilter_sql, similarity
from hirelake.functions.text import sort_tokens
from hirelake.operators import pieces
from hirelake.operators.components import with_connected_components
from hirelake.operators.keyed import join_lookup, deduplicate_by_key
from hirelake.sources.scratch import materialize, release

# Maximum number of candidates to broadcast. Larger sets are joined on text segments.
SHORT_LIST = 1_000

_TEXT_KEYS = ["_block", "_text"]


def with_best_match(
    df: DataFrame,
    text: str,
    candidates: DataFrame,
    candidate_text: str,
    tie_break: str,
    threshold: float,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Add each row's most similar candidate as the struct ``match``, with its ``score``.

    Both are null unless a candidate with the same ``blocking_keys`` values meets the threshold.
    Ties are resolved by the lowest ``tie_break``. Both inputs may be read more than once.
    """
    block = to_json(struct(*blocking_keys))
    queries = df.withColumns({"_block": block, "_text": sort_tokens(text)})
    keyed_candidates = candidates.select(
        block.alias("_block"),
        sort_tokens(candidate_text).alias("_text"),
        struct("*").alias("match"),
    )
    can_broadcast = keyed_candidates.limit(SHORT_LIST + 1).count() <= SHORT_LIST
    match_fn = _match_by_nested_loop if can_broadcast else _match_by_segments
    matches = match_fn(
        queries.select(*_TEXT_KEYS).distinct(),
        keyed_candidates,
        f"match.{tie_break}",
        threshold,
    )
    return join_lookup(queries, matches, _TEXT_KEYS).drop(*_TEXT_KEYS)


def with_similar_groups(df: DataFrame, text: str, threshold: float) -> DataFrame:
    """Add ``component``, the row's connected component in the text similarity graph.

    Near-duplicates would produce a quadratic number of pairs, so texts are first compared with one
    pivot per frequent segment, which clusters them at linear cost. The full search then only
    generates pairs that span two clusters.
    """
    keyed_df = df.withColumn("_text", sort_tokens(text))
    distinct_df = keyed_df.selectExpr(
        "'' AS _block", "_text", "0 AS side", "0 AS seeks"
    ).distinct()
    texts = pieces.prepare_texts(distinct_df)
    pivot_edges = materialize(
        _filter_by_similarity(
            pieces.find_pivot_pairs(texts, threshold), texts, threshold
        )
    )
    clusters = with_connected_components(texts, "id", pivot_edges).withColumnRenamed(
        "component", "family"
    )
    cross_edges = pieces.find_candidate_pairs(clusters, threshold)
    components = with_connected_components(
        texts.select("id", "_text"), "id", pivot_edges.union(cross_edges)
    )
    labels = materialize(components.drop("id"))
    release(texts, pivot_edges, cross_edges)
    # Empty texts have no id, so they are all assigned to component 0.
    return join_lookup(keyed_df, labels, ["_text"]).fillna(0, "component").drop("_text")


def _match_by_nested_loop(
    queries: DataFrame, candidates: DataFrame, order: str, threshold: float
) -> DataFrame:
    """Match by broadcast join, pruning most pairs on length and character counts before scoring."""
    join_condition = expr(
        f"a._block = b._block AND {similarity_prefilter_sql(threshold)}"
    )
    broadcast_df = broadcast(pieces.with_char_counts(candidates).alias("b"))
    pairs = (
        pieces.with_char_counts(queries).alias("a").join(broadcast_df, join_condition)
    )
    score = similarity("a._text", "b._text").alias("score")
    scored_df = pairs.select("a._block", "a._text", "match", score)
    return _select_best_match(scored_df.filter(col("score") >= threshold), order)


def _match_by_segments(
    queries: DataFrame, candidates: DataFrame, order: str, threshold: float
) -> DataFrame:
    """Match by segment join. Exact matches have the maximum score, so they skip the search."""
    candidates = materialize(
        deduplicate_by_key(candidates.filter("_text != ''"), _TEXT_KEYS, order)
    )
    unmatched_df = materialize(queries.join(candidates, _TEXT_KEYS, "left_anti"))
    block_candidates = join_lookup(
        candidates, unmatched_df.select("_block").distinct(), ["_block"], "left_semi"
    )
    texts = pieces.prepare_texts(
        unmatched_df.selectExpr(*_TEXT_KEYS, "0 AS side", "1 AS seeks").unionByName(
            block_candidates.selectExpr(
                *_TEXT_KEYS, "1 AS side", "0 AS seeks", f"{order} AS rank"
            ),
            allowMissingColumns=True,
        )
    )
    # With partial aggregation, each task shuffles only its best pair per text.
    scored_df = pieces.find_scored_pairs(texts, threshold, "rank")
    best_pairs = scored_df.groupBy("first_id").agg(
        expr("min_by(second_id, (-score, rank)) AS second_id"),
        F.max("score").alias("score"),
    )
    pairs = _with_texts(materialize(best_pairs, texts.sparkSession), texts)
    matched_df = join_lookup(
        pairs.withColumnRenamed("second", "_text"), candidates, _TEXT_KEYS, "inner"
    )
    fuzzy_matches = matched_df.selectExpr("_block", "first AS _text", "match", "score")
    release(unmatched_df)
    return candidates.withColumn("score", lit(100.0)).unionByName(fuzzy_matches)


def _select_best_match(scored_df: DataFrame, order: str) -> DataFrame:
    return scored_df.groupBy(*_TEXT_KEYS).agg(
        expr(f"min_by(match, (-score, {order})) AS match"),
        F.max("score").alias("score"),
    )


def _filter_by_similarity(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the id pairs whose text similarity meets the threshold."""
    scored_df = _with_texts(pairs, texts).withColumn(
        "score", similarity("first", "second")
    )
    return scored_df.filter(col("score") >= threshold).select("first_id", "second_id")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``_block`` and the ``first`` and ``second`` texts onto id pairs."""
    first_texts = texts.selectExpr("id AS first_id", "_block", "_text AS first")
    second_texts = texts.selectExpr("id AS second_id", "_block", "_text AS second")
    return pairs.join(first_texts, "first_id").join(
        second_texts, ["second_id", "_block"]
    )
