"""Frequent itemset mining for skill bundles of any size in job postings."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, sort_array

from hirelake.frames import create_empty_df, repartition_if_few_files
from hirelake.operators.baskets import build_skill_baskets
from hirelake.sources.scratch import materialize

BUNDLES_SCHEMA = {
    "skills": "array<string>",
    "bundle_size": "int",
    "job_count": "bigint",
    "support": "double",
}


def mine_skill_bundles(
    tags: DataFrame, min_jobs: int = 5, min_support: float = 0.01
) -> DataFrame:
    """Find all frequent sets of two or more skills among tagged jobs, using parallel FP-growth."""
    spark = tags.sparkSession
    baskets = materialize(build_skill_baskets(tags).select("skills"))
    num_jobs = baskets.count()
    min_count = max(min_jobs, math.ceil(num_jobs * Fraction(str(min_support))))
    if min_count > num_jobs:
        return create_empty_df(spark, BUNDLES_SCHEMA)
    # FPGrowth uses ceil(minSupport * num_jobs), so subtracting 0.5 gives exactly min_count.
    fp_growth = FPGrowth(itemsCol="skills", minSupport=(min_count - 0.5) / num_jobs)
    itemsets = fp_growth.fit(repartition_if_few_files(baskets)).freqItemsets
    return itemsets.filter(size("items") >= 2).select(
        sort_array("items").alias("skills"),
        size("items").alias("bundle_size"),
        col("freq").alias("job_count"),
        (col("freq") / num_jobs).alias("support"),
    )
