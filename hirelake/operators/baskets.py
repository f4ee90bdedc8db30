"""Group skill tags into per-job baskets for co-occurrence analysis.

Tags are deduplicated as they are aggregated, so a basket's size is bounded by the skill vocabulary
regardless of how many tag rows the job has. This also avoids a self-join on the tag table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    posexplode,
    size,
    sort_array,
)


def build_skill_baskets(tags: DataFrame) -> DataFrame:
    """Collect sorted, distinct ``skills`` per ``job_id``, ignoring tags missing either value."""
    basket = sort_array(collect_set("skill")).alias("skills")
    return (
        tags.filter("job_id IS NOT NULL AND skill != ''").groupBy("job_id").agg(basket)
    )


def explode_pairs(baskets: DataFrame, basket_col: str) -> DataFrame:
    """Pair each item ``a`` of a sorted basket with itself and with each later item ``b``.

    Aggregate the result immediately so that map-side aggregation combines pairs before the shuffle.
    """
    items = baskets.select(basket_col, posexplode(basket_col).alias("place", "a"))
    remaining_items = F.slice(basket_col, col("place") + 1, size(basket_col))
    return items.select("a", explode(remaining_items).alias("b"))
