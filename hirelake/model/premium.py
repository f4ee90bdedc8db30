"""Estimate each skill's pay premium, controlling for the market and other skills."""

import math

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    stddev_pop,
    transform,
)

from hirelake.frames import collect_bounded, create_local_df
from hirelake.model.features import training_rows
from hirelake.operators.baskets import build_skill_baskets
from hirelake.operators.imputation import MARKET_KEYS
from hirelake.sources.scratch import materialize

PREMIUMS_SCHEMA = {"skill": "string", "job_count": "bigint", "pay_factor": "double"}
MAX_INDICATORS = 1_000_000
_SKILL_PREFIX = "skill="


def estimate_skill_premiums(
    jobs: DataFrame, tags: DataFrame, min_jobs: int = 3, penalty: float = 1.0
) -> DataFrame:
    """Estimate each skill's ``pay_factor``, where 1.1 means 10% higher pay.

    Fits a ridge regression of log reported pay on binary indicators for skills, sectors, emirates
    and bands. The loss is the squared error plus ``penalty`` times the sum of squared coefficients.
    """
    market_terms = array(*(concat(lit(f"{key}="), key) for key in MARKET_KEYS))
    skill_terms = transform("skills", lambda skill: concat(lit(_SKILL_PREFIX), skill))
    train_df = materialize(
        training_rows(jobs)
        .join(build_skill_baskets(tags), "job_id", "left")
        .select(
            coalesce(concat(market_terms, skill_terms), market_terms).alias("terms"),
            log("label").alias("label"),
        )
    )
    term_counts = (
        train_df.select(explode("terms").alias("term")).groupBy("term").count()
    )
    vocabulary = term_counts.filter(
        ~col("term").startswith(_SKILL_PREFIX) | (col("count") >= min_jobs)
    )
    job_counts = dict(
        sorted(collect_bounded(vocabulary, MAX_INDICATORS, "skills and market labels"))
    )

    coefficients = _fit_ridge(train_df, job_counts, penalty)
    premiums = [
        {
            "skill": term.removeprefix(_SKILL_PREFIX),
            "job_count": count,
            "pay_factor": math.exp(coefficients.get(term, 0.0)),
        }
        for term, count in job_counts.items()
        if term.startswith(_SKILL_PREFIX)
    ]
    return create_local_df(jobs.sparkSession, premiums, PREMIUMS_SCHEMA)


def _fit_ridge(
    train_df: DataFrame, job_counts: dict[str, int], penalty: float
) -> dict[str, float]:
    """Fit a ridge regression and return coefficients by term, omitting those that must be 0."""
    num_rows, label_stddev = train_df.agg(F.count("*"), stddev_pop("label")).first()
    # A term present in every job is absorbed by the intercept, which is not regularised.
    terms = [term for term, count in job_counts.items() if count < num_rows]
    if not terms or not label_stddev:
        return {}
    encoder = CountVectorizerModel.from_vocabulary(
        terms, "terms", "features", binary=True
    )
    # MLlib minimises the mean squared error and divides the penalty by the label's stddev.
    regression = LinearRegression(
        regParam=penalty * label_stddev / num_rows, standardization=False
    )
    model = regression.setTol(1e-12).setMaxIter(1_000).fit(encoder.transform(train_df))
    return dict(zip(terms, model.coefficients.toArray().tolist(), strict=True))
