"""Raw feed queries: landing, conforming, classification, deduplication and the full transform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length

from hirelake.frames import create_local_df
from hirelake.functions.pay import PAY_COLUMN
from hirelake.operators import classify, dedup
from hirelake.operators.conform import conform, get_latest_landed_at
from hirelake.operators.merge import explode_tags
from hirelake.operators.summary import summarize, summary_rows
from hirelake.plans import transform
from hirelake.plans.refresh import Warehouse
from hirelake.queries.trial import create_trial_warehouse
from hirelake.reports import audits, entities, hiring, skills
from hirelake.sources.handoff import HandOff
from hirelake.sources.landing import LandingZone
from hirelake.sources.lookups import Rates
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.tables import TableFolder

RECORD_KEYS = ("source", "seq")


def land_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feeds and rates as JSON, and reconcile each manifest with the files read back."""
    tables = TableFolder(spark, folder)
    zone = _build_landing_zone(tables, tables.rates())
    landings = zone.landings()
    manifests = [
        {"landed_at": landing.landed_at, "source": source, "records": record_count}
        for landing in landings
        for source, record_count in landing.records.items()
    ]
    actual_counts = conform(zone.read(landings)).groupBy("landed_at", "source")
    actual_counts = actual_counts.agg(
        count("*").alias("records_read"),
        F.sum(length("description")).alias("description_chars"),
    )
    schema = {"landed_at": "timestamp", "source": "string", "records": "bigint"}
    expected_counts = create_local_df(spark, manifests, schema)
    return expected_counts.join(actual_counts, ["landed_at", "source"], "left").fillna(
        0
    )


def conform_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read both feeds from landed JSON and conform them to a common posting schema."""
    zone = _build_landing_zone(TableFolder(spark, folder), rates=None)
    return conform(zone.read(zone.landings()))


def detect_emirate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's emirate and the source it was derived from."""
    tables = TableFolder(spark, folder)
    postings = classify.with_emirate(conform(tables.feeds()), tables.rules())
    return postings.select(*RECORD_KEYS, "emirate", "emirate_source")


def normalize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's normalized title and the rule that produced it."""
    tables = TableFolder(spark, folder)
    postings = classify.with_normalized_title(
        conform(tables.feeds(spread=True)), tables.rules()
    )
    return postings.select(
        *RECORD_KEYS, "title_normalized", col("title_rule_id").alias("rule_id")
    )


def classify_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's sector."""
    tables = TableFolder(spark, folder)
    postings = conform(tables.feeds(spread=True))
    return classify.with_sector(postings, tables.rules()).select(*RECORD_KEYS, "sector")


def classify_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's seniority band."""
    tables = TableFolder(spark, folder)
    postings = conform(tables.feeds(spread=True))
    return classify.with_seniority(postings, tables.rules()).select(
        *RECORD_KEYS, "seniority_band"
    )


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the skills mentioned in each record's description."""
    tables = TableFolder(spark, folder)
    postings = conform(tables.feeds(spread=True))
    return classify.with_skills(postings, tables.rules()).select(
        *RECORD_KEYS, "skills", "skills_count"
    )


def normalize_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each record's advertised pay to AED per month."""
    tables = TableFolder(spark, folder)
    postings = classify.with_reported_pay(conform(tables.feeds()), tables.rates())
    return postings.select(*RECORD_KEYS, PAY_COLUMN, "salary_source")


def posting_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's posting time and its age in days as of the latest landing."""
    feeds = TableFolder(spark, folder).feeds()
    postings = classify.with_age(
        classify.with_posted_at(conform(feeds)), get_latest_landed_at(feeds)
    )
    return postings.select(*RECORD_KEYS, "posted_at", "days_since_posted")


def dedup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record for each posting id, with its number of copies."""
    postings = conform(TableFolder(spark, folder).feeds())
    return dedup.deduplicate_by_id(
        postings.select("job_id", *RECORD_KEYS, "title", "company")
    )


def dedup_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first posting per title, employer and emirate, and count the duplicates dropped."""
    tables = TableFolder(spark, folder)
    rules = tables.rules()
    return (
        classify.with_emirate(conform(tables.feeds()), rules)
        .select("job_id", *RECORD_KEYS, "title", "company", "emirate")
        .transform(dedup.deduplicate_by_id)
        .transform(classify.with_normalized_title, rules)
        .transform(dedup.deduplicate_by_content)
        .select("content_hash", *RECORD_KEYS, "job_id", "dropped")
    )


def completeness_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transformed posting's completeness score, from 0 to 100."""
    return _imputed_postings(TableFolder(spark, folder)).select(
        *RECORD_KEYS, "completeness_score"
    )


def explode_skill_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skill tags that the transform stage passes to the load stage."""
    postings = _imputed_postings(TableFolder(spark, folder))
    return explode_tags(transform.without_empty_texts(postings), *RECORD_KEYS)


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transformed batch's summary as the load stage reads it from the hand-off."""
    handoff = HandOff(spark, scratch_folder(spark, "handoff"))
    metrics = summarize(_imputed_postings(TableFolder(spark, folder)))
    transform.write_summary(handoff, metrics, transform.new_run_id())
    return summary_rows(spark, handoff.summary.read())


def transform_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full transform on both feeds as one batch and return the clean jobs."""
    return _run_transform(create_trial_warehouse(TableFolder(spark, folder)))


def transform_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform with only the rules: no rates, benchmarks, profiles or cache."""
    jobs = _run_transform(create_trial_warehouse(TableFolder(spark, folder), cold=True))
    employer_cols = (
        "company_size_band",
        "is_mnc",
        "company_hq_country",
        "enrichment_source",
    )
    return jobs.select(
        *RECORD_KEYS, "salary_currency", PAY_COLUMN, "salary_source", *employer_cols
    )


def feed_to_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top skills by demand, with their locations and trends, directly from the feeds."""
    tables = TableFolder(spark, folder)
    rules = tables.rules()
    tags = (
        conform(tables.feeds(spread=True))
        .drop("landed_at", "company", "employment_type", "remote", "apply_link")
        .transform(classify.extract_description_fields, rules)
        .transform(dedup.deduplicate_by_id)
        .transform(classify.with_seniority, rules)
        .transform(classify.with_reported_pay, tables.rates())
        .transform(classify.with_posted_at)
        .withColumn("skill", explode("skills"))
    )
    return skills.top_skills(tags, get_latest_landed_at(tables.feeds()))


def rule_hit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which title, seniority and sector rules are applied, are shadowed, or never match."""
    tables = TableFolder(spark, folder)
    return audits.rule_hits(conform(tables.feeds(spread=True)), tables.rules())


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that match no normalization rule, as candidates for new rules."""
    tables = TableFolder(spark, folder)
    return audits.unmatched_titles(conform(tables.feeds(spread=True)), tables.rules())


def pay_rejection_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize why records have no reported pay, by feed and currency."""
    tables = TableFolder(spark, folder)
    return audits.pay_rejections(conform(tables.feeds()), tables.rates())


def landing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Report week-over-week posting churn for each feed."""
    return hiring.landing_churn(conform(TableFolder(spark, folder).feeds()))


def fuzzy_cross_feed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each nested-feed posting to a flat-feed posting by title similarity."""
    tables = TableFolder(spark, folder)
    return entities.feed_counterparts(conform(tables.feeds()), tables.rules())


def _imputed_postings(tables: TableFolder) -> DataFrame:
    """Run the transform through imputation and scoring, without employer enrichment."""
    postings = transform.distinct_postings(
        tables.feeds(), tables.rules(), tables.rates()
    )
    return transform.fill_and_score(postings, tables.read("salary_benchmarks"))


def _build_landing_zone(tables: TableFolder, rates: Rates | None) -> LandingZone:
    zone = LandingZone(tables.spark, scratch_folder(tables.spark, "landing"))
    zone.land(tables.feeds(), rates)
    return zone


def _run_transform(warehouse: Warehouse) -> DataFrame:
    run_id = warehouse.refresh(warehouse.zone.landings(), model=False, load=False)
    return warehouse.handoff(run_id).clean_jobs()
