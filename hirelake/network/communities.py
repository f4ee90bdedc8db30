"""Skill community detection by greedy modularity optimisation.

Each skill starts in its own community. Individual skills, and then whole communities, repeatedly
make their highest-gain move until no single move or merge increases modularity. The gain from
moving a unit (a skill or a community) of strength ``s`` is

    2 / T * (weight to target - weight to source - s * (target strength - source strength) / T)

where ``T`` is the total strength of all skills, and the source is the unit's current community
(the ``home`` column), excluding the unit itself.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, md5, struct, zeroifnull

from hirelake.network.graph import SkillGraph
from hirelake.operators.keyed import join_lookup, deduplicate_by_key
from hirelake.sources.scratch import materialize, release

MIN_GAIN = 1e-9


def detect_communities(graph: SkillGraph) -> DataFrame:
    """Return each skill with its ``strength``, ``community`` and ``community_size``.

    A community is labelled with its lexicographically smallest skill.
    """
    assignments = _assign_communities(graph)
    communities = assignments.groupBy("home").agg(
        F.min("skill").alias("community"), count("*").alias("community_size")
    )
    members = graph.nodes.select("skill", "strength").join(assignments, "skill")
    return join_lookup(members, communities, ["home"]).drop("home")


def _modularity_gain(
    target_weight,
    source_weight,
    strength,
    target_strength,
    source_strength,
    total_strength,
):
    """Compute the gain defined in the module docstring; ``source_strength`` includes the unit."""
    expected_delta = (
        strength / total_strength * (target_strength - source_strength + strength)
    )
    return 2 / total_strength * (target_weight - source_weight - expected_delta)


def _assign_communities(graph: SkillGraph) -> DataFrame:
    members = materialize(
        graph.nodes.select("skill", "strength", md5("skill").alias("home"))
    )
    total_strength = members.agg(F.sum("strength")).first()[0]
    while total_strength:
        for unit_col in ("skill", "home"):
            units = members.withColumn("unit", col(unit_col))
            moves = materialize(_best_moves(graph.edges, units, total_strength))
            if not moves.isEmpty():
                break
            release(moves)
        else:
            break
        with_targets = units.join(
            _select_compatible_moves(moves, total_strength), "unit", "left"
        )
        updated_members = materialize(
            with_targets.selectExpr("skill", "strength", "nvl(target, home) AS home")
        )
        release(members, moves)
        members = updated_members
    return members.select("skill", "home")


def _best_moves(edges: DataFrame, members: DataFrame, total_strength: int) -> DataFrame:
    """Find the best ``target`` community, adjacent or new, for each ``unit`` with positive gain."""
    neighbours = members.selectExpr(
        "skill AS neighbour", "unit AS far_unit", "home AS target"
    )
    external_edges = (
        edges.join(members, "skill")
        .join(neighbours, "neighbour")
        .filter("unit != far_unit")
    )
    weights = external_edges.groupBy("unit", "home", "target").agg(
        F.sum("weight").alias("ties")
    )
    units = members.groupBy("unit", "home").agg(F.sum("strength").alias("strength"))
    community_strengths = members.groupBy("home").agg(F.sum("strength"))
    singleton_moves = units.selectExpr(
        "unit", "home", "md5(concat(home, unit)) AS target", "0 AS ties"
    )

    gain_args = map(
        zeroifnull, ("ties", "old_ties", "strength", "target_size", "home_size")
    )
    candidate_moves = (
        weights.filter("target != home")
        .union(singleton_moves)
        .join(units, ["unit", "home"])
        .join(
            weights.filter("target = home").selectExpr("unit", "ties AS old_ties"),
            "unit",
            "left",
        )
        .join(community_strengths.toDF("home", "home_size"), "home")
        .join(community_strengths.toDF("target", "target_size"), "target", "left")
        .select(
            "unit",
            "home",
            "target",
            "strength",
            _modularity_gain(*gain_args, total_strength).alias("gain"),
        )
        .filter(col("gain") > MIN_GAIN)
    )
    return deduplicate_by_key(
        candidate_moves, ["unit"], struct("gain", "target"), last=True
    )


def _select_compatible_moves(moves: DataFrame, total_strength: int) -> DataFrame:
    """Select moves that are guaranteed to increase modularity when applied simultaneously.

    Each community acts only as a source or only as a target, as determined by its best move. A
    move's gain must also exceed the penalty from higher-ranked moves with the same source or target.
    """
    priority = struct("gain", "unit")
    endpoints = moves.selectExpr(
        "gain", "unit", "posexplode(array(home, target)) AS (takes, at)"
    )
    roles = endpoints.groupBy("at").agg(max_by("takes", priority).alias("takes"))
    sources = roles.filter("takes = 0").selectExpr("at AS home")
    targets = roles.filter("takes = 1").selectExpr("at AS target")
    preceding_strength = sum(
        F.sum("strength").over(Window.partitionBy(key).orderBy(priority.desc()))
        - col("strength")
        for key in ("home", "target")
    )
    return (
        moves.join(sources, "home")
        .join(targets, "target")
        .withColumn(
            "sure_gain",
            col("gain")
            - 2
            * (col("strength") / total_strength)
            * (preceding_strength / total_strength),
        )
        .filter("sure_gain > 0")
        .select("unit", "target")
    )
