"""Reports on the stored jobs and tags: the dashboard views and additional analyses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.network.bundles import mine_skill_bundles
from hirelake.network.centrality import compute_centrality
from hirelake.network.communities import detect_communities
from hirelake.network.graph import SkillGraph
from hirelake.queries.trial import STORE_CLOCK
from hirelake.reports import (
    audits,
    entities,
    health,
    hiring,
    salaries,
    sketches,
    skills,
)
from hirelake.sources.tables import TableFolder


def _read_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("jobs")


def _read_tags(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("job_skills")


def warehouse_health(
    spark: SparkSession, folder: str, as_of: datetime = STORE_CLOCK
) -> DataFrame:
    """Return the store's health metrics as a single row."""
    return health.warehouse_health(_read_jobs(spark, folder), as_of)


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each of ten key fields is populated with a meaningful value."""
    return health.field_coverage(_read_jobs(spark, folder))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all load and sync runs, newest first."""
    return health.run_history(TableFolder(spark, folder).read("load_runs"))


def tag_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the job ids whose tags are inconsistent with the job record."""
    return audits.tag_inconsistencies(
        _read_jobs(spark, folder), _read_tags(spark, folder)
    )


def hiring_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly postings and pay by market."""
    return hiring.hiring_velocity(_read_jobs(spark, folder))


def remote_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Compare remote and on-site postings by market."""
    return hiring.remote_analysis(_read_jobs(spark, folder))


def company_radar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 employers by hiring activity."""
    return hiring.company_radar(_read_jobs(spark, folder))


def mnc_vs_local(spark: SparkSession, folder: str) -> DataFrame:
    """Compare multinationals with local employers."""
    return hiring.mnc_vs_local(_read_jobs(spark, folder))


def jobs_detail(
    spark: SparkSession, folder: str, as_of: datetime = STORE_CLOCK
) -> DataFrame:
    """Return every stored job with its age at ``as_of``, newest first."""
    return hiring.jobs_detail(_read_jobs(spark, folder), as_of)


def fastest_growing_employers(
    spark: SparkSession, folder: str, as_of: datetime = STORE_CLOCK
) -> DataFrame:
    """Return the top 10 employers by hiring growth in each sector."""
    return hiring.fastest_growing_employers(_read_jobs(spark, folder), as_of)


def vacancy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each stored job posting to its underlying vacancy."""
    return entities.vacancies(_read_jobs(spark, folder))


def salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact pay quartiles by title, market and salary source."""
    return salaries.salary_bands(_read_jobs(spark, folder))


def offer_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend pay for each role from its most specific peer group with a large enough sample."""
    return salaries.offer_guide(_read_jobs(spark, folder))


def employer_pay_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each employer's pay with the market."""
    return salaries.employer_pay_position(_read_jobs(spark, folder))


def benchmark_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the salary benchmarks with the pay reported in postings."""
    tables = TableFolder(spark, folder)
    return salaries.benchmark_gap(tables.read("salary_benchmarks"), tables.read("jobs"))


def market_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate jobs, employers and pay for every combination of dashboard filters."""
    return salaries.market_cube(_read_jobs(spark, folder))


def top_skills(
    spark: SparkSession, folder: str, as_of: datetime = STORE_CLOCK
) -> DataFrame:
    """Return the top 50 skills by demand."""
    return skills.top_skills(_read_tags(spark, folder), as_of)


def emerging_skills(
    spark: SparkSession, folder: str, as_of: datetime = STORE_CLOCK
) -> DataFrame:
    """Return the skills whose demand grew or fell most in the last 30 days."""
    return skills.emerging_skills(_read_tags(spark, folder), as_of)


def skill_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each skill's pay with the market mean, by sector and emirate."""
    return skills.skill_salary_premium(
        _read_jobs(spark, folder), _read_tags(spark, folder)
    )


def skill_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Build the skill-by-market matrix at job grain."""
    return skills.skill_heatmap(_read_tags(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 skill pairs by co-occurrence count."""
    return skills.skill_cooccurrence(_read_tags(spark, folder))


def role_skill_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most requested skills for each normalized title."""
    return skills.role_skill_profile(
        _read_jobs(spark, folder), _read_tags(spark, folder)
    )


def skill_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each skill's centrality in the co-occurrence graph."""
    return compute_centrality(SkillGraph.from_tags(_read_tags(spark, folder)))


def skill_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the skill co-occurrence graph."""
    return detect_communities(SkillGraph.from_tags(_read_tags(spark, folder)))


def skill_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the frequent skill sets that appear in at least 1% of tagged jobs."""
    return mine_skill_bundles(_read_tags(spark, folder))


def approx_salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate pay percentiles per skill and emirate."""
    return sketches.salary_percentiles(_read_tags(spark, folder))


def approx_distinct_employers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct employer count for each skill, per week and over four weeks."""
    return sketches.distinct_employers_by_week(_read_tags(spark, folder))
