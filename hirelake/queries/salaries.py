"""Salary queries on the stored jobs: rule-based and model-based imputation, and its evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from hirelake.frames import create_empty_df
from hirelake.functions.dates import TREND_PERIOD
from hirelake.functions.pay import PAY_COLUMN, is_valid_reported_pay
from hirelake.model import evaluation, features, premium
from hirelake.model.scoring import load_model, with_predicted_pay
from hirelake.model.training import train
from hirelake.operators import imputation, quality
from hirelake.operators.benchmarks import fill_from_benchmarks
from hirelake.plans.maintenance import repair_labels
from hirelake.plans.model_stage import Outcome, check_salary_sources, run_model_stage
from hirelake.queries.trial import STORE_CLOCK, create_trial_store
from hirelake.reports import audits, salaries
from hirelake.sources.handoff import HandOff
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.tables import TableFolder

PAY_LABEL_COLUMNS = ("salary_source", "salary_imputed_flag", "confidence_score")


def benchmark_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute unreported pay from benchmarks by exact title, falling back to the best fuzzy match."""
    imputed = _benchmark_estimates(TableFolder(spark, folder), fuzzy=True)
    return imputed.select("job_id", "match_kind", "row_no", PAY_COLUMN, "salary_source")


def benchmark_band_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute unreported pay from benchmarks by exact title, falling back to the band median."""
    imputed = _benchmark_estimates(TableFolder(spark, folder), fuzzy=False)
    return imputed.select("job_id", "match_kind", PAY_COLUMN, "salary_source")


def impute_salary_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Impute from peers and benchmarks, and return every job's pay, source and confidence."""
    tables = TableFolder(spark, folder)
    imputed = imputation.impute_pay(
        tables.read("jobs"), tables.read("salary_benchmarks")
    )
    return imputed.select("job_id", PAY_COLUMN, *PAY_LABEL_COLUMNS)


def imputation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the jobs imputed and remaining at each step of the imputation cascade."""
    tables = TableFolder(spark, folder)
    return imputation.summarize_imputation_steps(
        tables.read("jobs"), tables.read("salary_benchmarks")
    )


def salary_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile stored pay by salary source, using the check that runs before training."""
    return check_salary_sources(TableFolder(spark, folder).read("jobs"))


def repair_salary_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Repair labels that are inconsistent with stored pay, and return the changed jobs."""
    store = create_trial_store(TableFolder(spark, folder), "jobs")
    return repair_labels(store).select("job_id", "old_source", *PAY_LABEL_COLUMNS)


def imputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the error of stored estimates, by method, against pay reported in pending batches."""
    tables = TableFolder(spark, folder)
    return salaries.imputation_backtest(tables.read("jobs"), _read_pending_pay(tables))


def pay_overwrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find reported pay that loading the pending batches would overwrite with an estimate."""
    tables = TableFolder(spark, folder)
    return audits.pay_overwrites(tables.read("jobs"), _read_pending_pay(tables))


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's model features, flagging training rows and imputation targets."""
    return features.build_feature_table(TableFolder(spark, folder).read("jobs"))


def fit_salary_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the salary model, then reload it and score every job."""
    jobs = TableFolder(spark, folder).read("jobs")
    schema = {"job_id": "string", "is_training": "boolean", "predicted_pay": "double"}
    fit_result = train(jobs)
    if fit_result is None:
        return create_empty_df(spark, schema)
    model_path = scratch_folder(spark, "model")
    fit_result.model.save(spark, model_path)
    scored = with_predicted_pay(jobs, load_model(spark, model_path))
    return scored.withColumn("is_training", is_valid_reported_pay()).select(*schema)


def model_cv_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the salary model's five-fold cross-validation error and resulting confidence score."""
    return evaluation.cross_validation(TableFolder(spark, folder).read("jobs"))


def model_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the importance of each of the salary model's seven features."""
    return evaluation.feature_importance(TableFolder(spark, folder).read("jobs"))


def model_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Run the model stage to impute pay where it is 0, and return all jobs."""
    jobs, outcome = _run_model_stage(TableFolder(spark, folder), override=False)
    was_filled = (col("is_target") & lit(outcome.applied)).alias("was_filled")
    return jobs.select("job_id", was_filled, PAY_COLUMN, *PAY_LABEL_COLUMNS)


def model_override(spark: SparkSession, folder: str) -> DataFrame:
    """Override earlier estimates if the model is accurate enough, and return all jobs."""
    jobs, outcome = _run_model_stage(TableFolder(spark, folder), override=True)
    cv_mae = lit(outcome.cv_mae).cast("double").alias("cv_mae")
    was_replaced = (col("is_target") & lit(outcome.applied)).alias("was_replaced")
    return jobs.select(
        "job_id",
        "is_target",
        "old_pay",
        cv_mae,
        was_replaced,
        PAY_COLUMN,
        *PAY_LABEL_COLUMNS
    )


def model_vs_peer_backtest(
    spark: SparkSession, folder: str, as_of: datetime = STORE_CLOCK
) -> DataFrame:
    """Backtest model and peer estimates from earlier jobs on the last 30 days' reported pay."""
    jobs = TableFolder(spark, folder).read("jobs")
    return evaluation.backtest_against_peers(jobs, cutoff=as_of - TREND_PERIOD)


def adjusted_skill_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each skill's pay premium, controlling for other factors."""
    tables = TableFolder(spark, folder)
    return premium.estimate_skill_premiums(
        tables.read("jobs"), tables.read("job_skills")
    )


def _read_pending_pay(tables: TableFolder) -> DataFrame:
    batches = tables.read("clean_batches").select(
        "run_id", "line_no", *quality.REQUIRED_COLUMNS
    )
    return quality.validate(batches)


def _benchmark_estimates(tables: TableFolder, fuzzy: bool) -> DataFrame:
    unreported = tables.read("jobs").filter(isnull(imputation.reported_pay()))
    return fill_from_benchmarks(
        unreported, tables.read("salary_benchmarks"), fuzzy=fuzzy
    )


def _run_model_stage(tables: TableFolder, override: bool) -> tuple[DataFrame, Outcome]:
    """Run the model stage; return the jobs, with ``old_pay`` and ``is_target``, and the outcome."""
    handoff = HandOff(tables.spark, scratch_folder(tables.spark, "handoff"))
    handoff.jobs.clone_from(tables.path("jobs"))
    outcome = run_model_stage(handoff, override)
    old_jobs = tables.read("jobs").select(
        "job_id",
        features.is_imputation_target(override).alias("is_target"),
        col(PAY_COLUMN).alias("old_pay"),
    )
    return handoff.clean_jobs().join(old_jobs, "job_id"), outcome
