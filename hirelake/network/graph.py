"""The skill co-occurrence graph. An edge's weight is the number of jobs that have both skills.

Building the graph is the only step that scales with the number of tags. The size of the graph
itself depends on the skill vocabulary.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hirelake.operators.baskets import explode_pairs, build_skill_baskets
from hirelake.sources.scratch import materialize


@dataclass(frozen=True)
class SkillGraph:
    """A weighted, undirected graph of skill co-occurrence.

    ``nodes`` has ``skill``, ``neighbours`` (degree) and ``strength`` (sum of edge weights).
    ``edges`` has ``skill``, ``neighbour`` and ``weight``, with each edge stored in both directions.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_tags(cls, tags: DataFrame) -> "SkillGraph":
        """Build the graph from job counts per skill pair. Self-pairs preserve isolated skills."""
        pairs = materialize(
            explode_pairs(build_skill_baskets(tags), "skills").groupBy("a", "b").count()
        )
        reversed_pairs = pairs.select("b", "a", "count")
        symmetric_edges = pairs.union(reversed_pairs).toDF(
            "skill", "neighbour", "weight"
        )
        nodes = symmetric_edges.groupBy("skill").agg(
            expr("count_if(skill != neighbour) AS neighbours"),
            expr("sum(if(skill != neighbour, weight, 0)) AS strength"),
        )
        return cls(nodes, symmetric_edges.filter("skill != neighbour"))
