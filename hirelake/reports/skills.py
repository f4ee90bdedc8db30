"""Reports on skill demand, salary premiums and co-occurrence."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from hirelake.functions import dates, pay
from hirelake.functions.numbers import percentage, round_to_bigint
from hirelake.operators.baskets import explode_pairs, build_skill_baskets
from hirelake.operators.keyed import join_lookup
from hirelake.sources.scratch import materialize


def top_skills(tags: DataFrame, clock: datetime, top_n: int = 50) -> DataFrame:
    """Return the top skills by demand, with market spread, mean pay, 30-day trend and top emirate.

    Tags are pre-aggregated by skill and market in a single pass. The three distinct counts and
    the top emirate are computed from that much smaller result.
    """
    market_stats = (
        tags.filter(col("skill") != "")
        .groupBy("skill", "emirate", "sector", "seniority_band")
        .agg(
            count("*").alias("tags"),
            F.sum(pay.positive_pay_or_null()).alias("pay"),
            count(pay.positive_pay_or_null()).alias("paid"),
            count_if(dates.in_current_period(clock)).alias("current"),
            count_if(dates.in_prior_period(clock)).alias("prior"),
        )
        .withColumn(
            "in_emirate", F.sum("tags").over(Window.partitionBy("skill", "emirate"))
        )
    )
    growth = F.sum("current") - F.sum("prior")
    trend = when(growth > 0, "Rising").when(growth < 0, "Falling").otherwise("Stable")
    emirate_sort_key = when(isnotnull("emirate"), struct(-col("in_emirate"), "emirate"))
    return (
        market_stats.groupBy("skill")
        .agg(
            F.sum("tags").alias("demand_count"),
            count_distinct("emirate").alias("emirate_spread"),
            count_distinct("sector").alias("sector_spread"),
            count_distinct("seniority_band").alias("seniority_spread"),
            round_to_bigint(try_divide(F.sum("pay"), F.sum("paid"))).alias(
                "avg_salary_aed"
            ),
            F.sum("current").alias("demand_last_30d"),
            F.sum("prior").alias("demand_prior_30d"),
            trend.alias("trend_direction"),
            min_by("emirate", emirate_sort_key).alias("emirate"),
        )
        .orderBy(desc("demand_count"), "skill")
        .limit(top_n)
    )


def emerging_skills(tags: DataFrame, clock: datetime, min_tags: int = 5) -> DataFrame:
    """Compare skill demand in the last 30 days to the prior 30, sorted by growth, descending.

    Tags with a null skill form their own group, whose prior count is always zero.
    """
    is_prior = dates.in_prior_period(clock) & isnotnull("skill")
    return (
        tags.filter(dates.in_either_period(clock))
        .groupBy("skill")
        .agg(
            count_if(dates.in_current_period(clock)).alias("current_count"),
            count_if(is_prior).alias("prior_count"),
        )
        .filter(col("current_count") >= min_tags)
        .withColumn("absolute_growth", col("current_count") - col("prior_count"))
        .withColumn("growth_pct", percentage(col("absolute_growth"), "prior_count"))
        .orderBy(desc("absolute_growth"))
    )


def skill_salary_premium(
    jobs: DataFrame, tags: DataFrame, min_tags: int = 3
) -> DataFrame:
    """Compute each skill's salary premium over the overall market mean, by sector and emirate."""
    job_pay = jobs.filter(pay.is_plausible()).select("job_id", pay.PAY_COLUMN)
    totals = job_pay.agg(
        struct(F.sum(pay.PAY_COLUMN).alias("pay"), count("*").alias("jobs"))
    ).scalar()
    # Scale by the job count to avoid losing precision by dividing for the market mean.
    scaled_premium = col("avg_salary_aed") * col("market.jobs") - col("market.pay")
    return (
        tags.select("job_id", "skill", "sector", "emirate")
        .join(job_pay, "job_id")
        .groupBy("skill", "sector", "emirate")
        .agg(pay.mean_pay(), count("*").alias("job_count"))
        .filter(col("job_count") >= min_tags)
        .withColumn("market", totals)
        .withColumn("salary_premium_pct", percentage(scaled_premium, "market.pay"))
        .drop("market")
        .orderBy(desc("salary_premium_pct"))
    )


def skill_heatmap(tags: DataFrame) -> DataFrame:
    """Return tag counts and mean pay by skill and market, at job grain for dashboard drill-down."""
    return (
        tags.filter(col("skill") != "")
        # Co-locate each job's tags so that their repeated values compress well.
        .repartition("job_id")
        .groupBy("job_id", "skill", "emirate", "sector", "seniority_band")
        .agg(count("*").alias("count"), pay.mean_pay())
    )


def skill_cooccurrence(
    tags: DataFrame, min_count: int = 5, top_n: int = 200
) -> DataFrame:
    """Return the skill pairs that co-occur most often. Duplicate tags multiply the count."""
    baskets = (
        tags.filter("job_id IS NOT NULL AND skill IS NOT NULL")
        # Repartition by job_id so that both aggregations share one shuffle.
        .repartition("job_id")
        .groupBy("job_id", "skill", "emirate")
        .count()
        .groupBy("job_id")
        .agg(
            sort_array(collect_list(struct("skill", "emirate", "count"))).alias(
                "basket"
            )
        )
    )
    return (
        explode_pairs(baskets, "basket")
        .filter("a.skill < b.skill")
        .groupBy(col("a.skill").alias("skill_a"), col("b.skill").alias("skill_b"))
        .agg(
            expr("sum(a.count * b.count) AS cooccurrence_count"),
            count_distinct("a.emirate").alias("emirate_spread"),
        )
        .filter(col("cooccurrence_count") >= min_count)
        .orderBy(desc("cooccurrence_count"), "skill_a", "skill_b")
        .limit(top_n)
    )


def role_skill_profile(
    jobs: DataFrame, tags: DataFrame, min_jobs: int = 3, top_n: int = 10
) -> DataFrame:
    """Return the top skills for each normalized title, with their share and lift over all jobs."""
    roles = jobs.select("job_id", "title_normalized")
    role_skill_counts = materialize(
        build_skill_baskets(tags)
        .join(roles, "job_id")
        .withColumn("skill", explode("skills"))
        .groupBy("title_normalized", "skill")
        .agg(count("*").alias("job_count"))
    )
    skill_totals = role_skill_counts.groupBy("skill").agg(
        F.sum("job_count").alias("skill_jobs")
    )
    role_totals = roles.groupBy("title_normalized").agg(count("*").alias("role_jobs"))

    window = Window.partitionBy("title_normalized").orderBy(desc("job_count"), "skill")
    top_role_skills = (
        role_skill_counts.filter(
            isnotnull("title_normalized") & (col("job_count") >= min_jobs)
        )
        .withColumn("skill_rank", row_number().over(window))
        .filter(col("skill_rank") <= top_n)
        .join(role_totals, "title_normalized")
    )
    share = col("job_count") / col("role_jobs")
    overall_share = col("skill_jobs") / roles.agg(count("*")).scalar()
    return join_lookup(top_role_skills, skill_totals, ["skill"]).select(
        "title_normalized",
        "skill",
        "skill_rank",
        "job_count",
        "role_jobs",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )
