"""Weighted PageRank of skills.

The random walk always teleports from an isolated node. This only scales all ranks by the same
factor, so the iteration skips isolated nodes and the ranks are normalised once at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hirelake.network.graph import SkillGraph
from hirelake.sources.scratch import materialize, release

DAMPING = 0.85
TOLERANCE = 1e-10

# Number of iterations to run before materialising the ranks and checking for convergence.
STEPS_PER_PASS = 6


def compute_centrality(graph: SkillGraph, damping: float = DAMPING) -> DataFrame:
    """Return the nodes with their ``centrality``, computed by power iteration and summing to 1."""
    ranks = _rank_non_isolated_nodes(graph, damping)
    ranked_nodes = graph.nodes.join(ranks, "skill", "left").fillna(
        {"rank": 1 - damping}
    )
    total_rank = ranked_nodes.agg(F.sum("rank")).first()[0]
    return ranked_nodes.withColumn("centrality", col("rank") / total_rank).drop("rank")


def _rank_non_isolated_nodes(graph: SkillGraph, damping: float) -> DataFrame:
    """Compute ``rank`` for non-isolated skills. Edges are symmetric, so the joins drop no nodes."""
    out_edges = graph.edges.join(graph.nodes, "skill")
    transitions = materialize(
        out_edges.selectExpr("skill", "neighbour", "weight / strength AS chance")
    )
    ranks = materialize(
        graph.nodes.filter("strength > 0").selectExpr("skill", "1D AS rank")
    )
    updated_rank = (expr("sum(rank * chance)") * damping + (1 - damping)).alias("rank")
    while True:
        previous_ranks = ranks
        for _ in range(STEPS_PER_PASS):
            ranks = (
                transitions.join(ranks, "skill")
                .groupBy(expr("neighbour AS skill"))
                .agg(updated_rank)
            )
        ranks = materialize(ranks)
        comparison = ranks.join(previous_ranks.toDF("skill", "earlier"), "skill")
        delta, total_rank = comparison.selectExpr(
            "sum(abs(rank - earlier))", "sum(rank)"
        ).first()
        release(previous_ranks)
        if total_rank is None or delta <= TOLERANCE * total_rank:
            release(transitions)
            return ranks
