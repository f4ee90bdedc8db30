"""Example-based tests for classifying and deduplicating job postings."""

from functools import partial

from hirelake.operators import classify
from hirelake.rules import Rule, RuleBook
from tests.support import create_df

RULES = RuleBook(
    Rule(i, *rule)
    for i, rule in enumerate(
        [
            ("emirate", "dubai", "Dubai"),
            ("emirate", "sharjah", "Sharjah"),
            ("emirate", "ajman", "Ajman"),
            ("free_zone", "oryx basin", "Abu Dhabi"),
            ("sector", "it ", "Technology"),
            ("sector", "audit", "Finance"),
            ("title", r"data analy\w+", "Data Analyst"),
            ("seniority", "president", "C-Suite"),
            ("seniority", "vice president", "Director+"),
            ("seniority", "intern", "Junior"),
            ("skill", "sql", "SQL"),
            ("skill", "nosql", "NoSQL"),
            ("skill", "dbt", "dbt"),
            ("skill", "r", "R"),
        ]
    )
)


def assert_step_output(spark, step, input_columns, output_columns, cases):
    """Check ``step`` against cases that list input values followed by expected output values."""
    schema = dict.fromkeys(input_columns.split(), "string")
    postings_df = create_df(
        spark, schema, input_columns, [case[: len(schema)] for case in cases]
    )
    result = step(postings_df).select(*output_columns.split()).collect()
    assert [tuple(row) for row in result] == [case[len(schema) :] for case in cases]


def test_emirate_uses_highest_priority_source(spark):
    cases = [
        ("Ajman", "Dubai office", "Ajman", "city_field"),
        ("Sharjah / DUBAI", "", "Dubai", "city_field"),
        ("Oryx Basin", "Dubai office", "Abu Dhabi", "freezone"),
        ("", "Oryx Basin or Ajman", "Ajman", "description"),
        (None, "x" * 50_000 + "oryx basin", "Abu Dhabi", "description_freezone"),
        ("Al Ain", None, "Dubai", "fallback_default"),
    ]
    step = partial(classify.with_emirate, rules=RULES)
    assert_step_output(spark, step, "city description", "emirate emirate_source", cases)


def test_sector_uses_first_matching_rule(spark):
    cases = [
        ("Audit", None, "Technology"),
        ("Auditor", "", "Finance"),
        ("", None, "Other"),
    ]
    assert_step_output(
        spark,
        partial(classify.with_sector, rules=RULES),
        "title description",
        "sector",
        cases,
    )


def test_titles_are_normalized(spark):
    cases = [
        ("Senior DATA Analyst", "Data Analyst"),
        ("ui/ux \t lead", "Ui/Ux Lead"),
        ("", "Unknown"),
    ]
    step = partial(classify.with_normalized_title, rules=RULES)
    assert_step_output(spark, step, "title", "title_normalized", cases)


def test_seniority_rules_match_substrings(spark):
    cases = [
        ("Vice President", "C-Suite"),
        ("Internal Auditor", "Junior"),
        ("Chef", "Mid-Level"),
    ]
    assert_step_output(
        spark,
        partial(classify.with_seniority, rules=RULES),
        "title",
        "seniority_band",
        cases,
    )


def test_skills_include_overlapping_matches_and_sort_by_code_point(spark):
    cases = [
        ("NoSQL", ["NoSQL", "SQL"], 2),
        ("dbt or dbt", ["R", "dbt"], 2),
        ("x" * 100_000 + "SQL", ["SQL"], 1),
        (None, [], 0),
    ]
    step = partial(classify.with_skills, rules=RULES)
    assert_step_output(spark, step, "description", "skills skills_count", cases)


def test_pay_is_converted_to_monthly_aed(spark):
    cases = [
        ("10000", "20000", "AED", 15_000),
        ("10000", None, "AED", 10_000),
        (None, "20000", "AED", 10_000),
        ("50000", "50000", "AED", 50_000),
        ("60000", "60000", "AED", 5_000),
        ("60000", "80000", "USD", 21_446),
        ("10000", "10001", "AED", 10_000),
        ("999.6", None, "AED", 0),
        ("3000012", None, "AED", 0),
        ("10000", "20000", "XYZ", 0),
        ("10000", "20000", "ZERO", 0),
        ("NaN", "junk", "AED", 0),
    ]
    step = partial(
        classify.with_reported_pay, rates={"AED": 1, "USD": 0.272, "ZERO": 0.0}
    )
    assert_step_output(
        spark,
        step,
        "salary_min salary_max salary_currency",
        "salary_aed_monthly",
        cases,
    )
