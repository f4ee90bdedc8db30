"""Enrich employers from curated profiles, a company registry or name-based heuristics.

Attributes are computed once per distinct name and then joined to the postings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    get,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from hirelake.functions.matching import first_match
from hirelake.functions.text import fold, null_to_empty
from hirelake.operators.keyed import join_lookup, deduplicate_by_key
from hirelake.operators.similarity_join import with_best_match
from hirelake.rules import RuleBook
from hirelake.schemas import COMPANY_ATTRIBUTES, ENRICHMENT

NAME_SIMILARITY_THRESHOLD = 85
UNKNOWN = "Unknown"
HOME_COUNTRY = "AE"
MULTINATIONAL_SIZE = "1000+"

# Default attributes for postings without an employer name.
UNKNOWN_EMPLOYER_DEFAULTS = {
    "company_size_band": UNKNOWN,
    "is_mnc": False,
    "company_hq_country": UNKNOWN,
    "company_industry": UNKNOWN,
    "glassdoor_rating": None,
    "enrichment_source": "empty",
}


def company_key() -> Column:
    """Build ``company_key`` by stripping and lowercasing ``company``, treating null as empty."""
    return fold(null_to_empty("company")).alias("company_key")


def distinct_employers(postings: DataFrame) -> DataFrame:
    """Return the distinct, non-empty ``company_key`` values of the postings."""
    return postings.select(company_key()).distinct().filter(col("company_key") != "")


def with_inferred_attributes(employers: DataFrame, rules: RuleBook) -> DataFrame:
    """Add multinational status, size and headquarters, inferred from substrings of the name."""
    is_mnc = isnotnull(first_match("company_key", rules["multinational"]))
    default_size = when(col("is_mnc"), MULTINATIONAL_SIZE).otherwise(UNKNOWN)
    size = first_match("company_key", rules["company_size"])
    country = first_match("company_key", rules["headquarters"])
    return employers.withColumn("is_mnc", is_mnc).withColumns(
        {
            "company_size_band": coalesce(size, default_size),
            "company_hq_country": coalesce(country, lit(UNKNOWN)),
        }
    )


def with_profiles(employers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the curated profile with the most similar name as ``match``, and its ``score``."""
    profiles = profiles.fillna(False, "is_mnc")
    return with_best_match(
        employers,
        "company_key",
        profiles,
        "company_name",
        "row_no",
        NAME_SIMILARITY_THRESHOLD,
    )


def extract_registry_matches(responses: DataFrame) -> DataFrame:
    """Extract the top ``hit`` of each key's first response as a struct of country and industry."""
    company = get("results.companies", 0)["company"]
    hit = struct(
        company["registered_address"]["country"].alias("country"),
        get(company["industry_codes"], 0)["description"].alias("industry"),
    )
    parsed = responses.select(
        "company_key", "response_id", when(isnotnull(company), hit).alias("hit")
    )
    first_responses = deduplicate_by_key(parsed, ["company_key"], "response_id")
    return first_responses.filter(isnotnull("hit")).select("company_key", "hit")


def with_registry_enrichment(employers: DataFrame, rules: RuleBook) -> DataFrame:
    """Add attributes inferred from the name, overridden by the registry ``hit`` if present."""
    country = col("hit.country")
    is_foreign = ~equal_null(country, lit(HOME_COUNTRY))
    known_country = nullif(country, lit(UNKNOWN))
    return with_inferred_attributes(employers, rules).withColumns(
        {
            "is_mnc": when(isnotnull("hit"), is_foreign).otherwise(col("is_mnc")),
            "company_hq_country": coalesce(known_country, "company_hq_country"),
            "company_industry": coalesce("hit.industry", lit(UNKNOWN)),
        }
    )


def resolve_employers(
    employers: DataFrame, rules: RuleBook, profiles: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build a cache entry per ``company_key``: its full profile, or else inferred attributes."""
    joined = with_profiles(employers, profiles).join(
        extract_registry_matches(registry), "company_key", "left"
    )
    enriched = with_registry_enrichment(joined, rules).withColumn(
        "glassdoor_rating", lit(None)
    )
    is_curated = isnotnull("match")
    attributes = (
        when(is_curated, col(f"match.{name}")).otherwise(col(name)).alias(name)
        for name in COMPANY_ATTRIBUTES
    )
    source = (
        when(is_curated, "profiles_csv")
        .when(isnotnull("hit"), "opencorporates+heuristic")
        .otherwise("heuristic")
    )
    return enriched.select(
        "company_key", *attributes, source.alias("enrichment_source")
    )


def with_employers(postings: DataFrame, cache: DataFrame) -> DataFrame:
    """Add ``company_key`` and its cached attributes. The cache must cover all named employers."""
    named = cache.filter(col("company_key") != "")
    joined = join_lookup(postings.select("*", company_key()), named, ["company_key"])
    is_unnamed = col("company_key") == ""
    return joined.withColumns(
        {
            name: when(is_unnamed, UNKNOWN_EMPLOYER_DEFAULTS[name]).otherwise(col(name))
            for name in ENRICHMENT
        }
    )
