"""Allow or block pages based on URL rules and host reputation.

A matching rule takes precedence. Other pages are classified by their host's link graph scores.
Trust propagates from trusted hosts along outgoing links by personalised PageRank (Gyöngyi et al.,
2004). Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and
Raj, 2006). Everything here is a DataFrame operation; no Python runs on the executors.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_column, sanitize_utf8
from hirelake.operators.keyed import join_lookup
from hirelake.sources.scratch import materialize, release

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_DOT = r"(?s)^.*@|\.?(?::[0-9]*+)?\z"
_COMMENT = r"(?s:<!--.*?(?:-->|\z))"
_LINKED_HOST = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Relative tolerance for scores that differ only because of floating-point summation order.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation. Each seed has an initial score of 1.

    A host propagates the fraction ``damping`` of the score it receives, split evenly across its
    links. Iteration stops once the total score left to propagate is at most ``tolerance``, which
    bounds the error of each host's score.

    Verdicts use weighted scores, where each seed is initialised to its degree, so a link to or from
    a seed has the same weight however many links that seed has. A host is blocked if its weighted
    distrust is at least ``threshold`` and exceeds its weighted trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.1

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("damping must be from 0 to below 1, and tolerance above 0")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(regexp_extract(sanitize_utf8(url), _HOST_AND_PATH, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(sanitize_utf8(url), _HOST_AND_PATH, 2)


def normalize_host(host: ColumnOrName) -> Column:
    """Strip user info, port and trailing dot so that host variants map to one link graph node."""
    return regexp_replace(host, _USER_PORT_OR_DOT, "")


def extract_host_links(
    pages: DataFrame, url_col: ColumnOrName = "url", html_col: ColumnOrName = "html"
) -> DataFrame:
    """Extract normalised ``source`` and ``target`` hosts of absolute links outside HTML comments."""
    targets = regexp_extract_all(
        sanitize_utf8(html_col), lit(f"{_COMMENT}|{_LINKED_HOST}")
    )
    return (
        pages.select(
            normalize_host(url_host(url_col)).alias("source"),
            explode(array_distinct(targets)).alias("target"),
        )
        .withColumn("target", normalize_host(_lower_ascii(col("target"))))
        .filter("source != '' AND target != ''")
    )


def classify_hosts(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``verdict`` for seeds and the hosts they reach.

    ``links`` has ``source`` and ``target``; ``seeds`` has ``host`` and ``verdict`` (``allow`` or
    ``block``). Both are deduplicated, and self-loops and rows with nulls are ignored. Seeds keep
    their verdict, with ``block`` taking precedence on conflict. Other hosts are classified by the
    ``weighted_trust`` and ``weighted_distrust`` columns, as described in ``PropagationConfig``.
    """
    links = links.select("source", "target").filter("source != target").distinct()
    seeds = materialize(seeds.select("verdict", "host").dropna().distinct())

    # Propagate both scores in the same loop: 'allow' along the links and 'block' in reverse.
    keys = ["verdict", "host"]
    edges = links.selectExpr(
        "stack(2, 'allow', source, target, 'block', target, source) AS (verdict, host, next)"
    )
    transitions = materialize(
        join_lookup(edges, edges.groupBy(keys).count(), keys, "inner")
    )
    degrees = transitions.select(*keys, "count").distinct()
    one = lit(1.0)
    degree = coalesce("count", lit(1.0))
    score_cols = {
        "score": one,
        "fresh": one,
        "weighted": degree,
        "weighted_fresh": degree,
    }
    state = materialize(
        join_lookup(seeds, degrees, keys).withColumns(score_cols).drop("count")
    )
    # Many small contributions can accumulate at one host, so only the total residual bounds its
    # error. The weighted residual is always at least as large as the unweighted one.
    residual = F.sum("weighted_fresh") * config.damping / (1 - config.damping)
    while (state.agg(residual).first()[0] or 0) > config.tolerance:
        contribution = config.damping * col("fresh") / col("count")
        weighted_contribution = config.damping * col("weighted_fresh") / col("count")
        messages = join_lookup(
            transitions, state.filter("fresh > 0"), keys, "inner"
        ).select(
            "verdict",
            "next",
            contribution,
            contribution,
            weighted_contribution,
            weighted_contribution,
        )
        next_state = (
            state.withColumns({"fresh": lit(0.0), "weighted_fresh": lit(0.0)})
            .unionByName(messages.toDF(*keys, *score_cols))
            .groupBy(keys)
            .agg(*(F.sum(name).alias(name) for name in score_cols))
        )
        previous_state = state
        state = materialize(next_state)
        release(previous_state)
    release(transitions)

    hosts = (
        state.unionByName(
            seeds.withColumnRenamed("verdict", "seeded"), allowMissingColumns=True
        )
        .groupBy("host")
        .agg(
            expr("sum(if(verdict = 'allow', score, 0))").alias("trust"),
            expr("sum(if(verdict = 'block', score, 0))").alias("distrust"),
            expr("sum(if(verdict = 'allow', weighted, 0))").alias("weighted_trust"),
            expr("sum(if(verdict = 'block', weighted, 0))").alias("weighted_distrust"),
            F.max("seeded").alias("seeded"),
        )
    )
    trust = col("weighted_trust")
    distrust = col("weighted_distrust")
    is_distrusted = (distrust >= config.threshold) & (
        distrust > trust * (1 + _ROUNDING_TOLERANCE)
    )
    verdict = coalesce("seeded", when(is_distrusted, "block").otherwise("allow"))
    return hosts.withColumn("verdict", verdict).drop("seeded")


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    config: PropagationConfig = PropagationConfig(),
    id_col: ColumnOrName = "page_id",
    url_col: ColumnOrName = "url",
    html_col: ColumnOrName = "html",
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` has ``host``, ``path`` and ``verdict``, and may be of any size. A rule matches pages on
    its host and all subdomains by path prefix. The longest match wins, with ties going to the
    longer host and then to ``block``. Rules containing a null are ignored.

    A host is a trusted seed if rules allow most of its pages. It is a blocked seed if they block
    most, or if its name contains one of ``blocked_words`` as a whole word. A page is allowed by
    default if no rule matches and its host is unreachable from every seed. Hosts with the same
    ``normalize_host`` value share their scores.

    A URL that is null or lacks ``://`` has an empty host and path, and null HTML has no links.
    Pages are scanned in full regardless of length. Every input row produces an output row,
    including duplicates. Empty input produces no rows, and other columns are ignored.
    """
    parsed_urls = pages.select(
        to_column(id_col).alias("page_id"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
    )
    rule_results = materialize(
        _apply_rules(parsed_urls, rules).withColumn("site", normalize_host("host"))
    )
    hosts = classify_hosts(
        extract_host_links(pages, url_col, html_col),
        _build_seeds(rule_results, blocked_words),
        config,
    )
    return join_lookup(
        rule_results, hosts.withColumnRenamed("host", "site"), ["site"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(ruling, verdict, 'allow') AS verdict",
        "coalesce(trust, 0) AS trust",
        "coalesce(distrust, 0) AS distrust",
    )


def _apply_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``ruling``. Rules are looked up once per host."""
    rules = rules.select(
        _lower_ascii(col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    labels = split("host", r"\.")
    domain_suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_depth))),
        lambda depth: array_join(F.slice(labels, -depth, depth), "."),
    )
    sortable_rule = expr(
        "struct(length(domain || path) AS size, length(domain) AS host_size, verdict, domain, path)"
    )
    rules_by_host = (
        parsed_urls.select("host")
        .distinct()
        .withColumn("domain", explode(domain_suffixes))
        .join(rules, "domain")
        .groupBy("host")
        .agg(sort_array(collect_set(sortable_rule), asc=False).alias("rules"))
    )
    best_match = expr("get(filter(rules, rule -> startswith(path, rule.path)), 0)")
    return (
        join_lookup(parsed_urls, rules_by_host, ["host"])
        .withColumn("best", best_match)
        .selectExpr(
            *parsed_urls.columns,
            "best.domain || best.path AS rule",
            "best.verdict AS ruling",
        )
    )


def _build_seeds(rule_results: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling") == verdict) > count("*")

    is_blocked = has_majority("block")
    if blocked_words:
        word_pattern = "|".join(re.escape(word.lower()) for word in blocked_words)
        is_blocked |= col("host").rlike(f"(?<![a-z])(?:{word_pattern})(?![a-z])")
    verdict = when(is_blocked, "block").when(has_majority("allow"), "allow")
    return (
        rule_results.selectExpr("site AS host", "ruling")
        .groupBy("host")
        .agg(verdict.alias("verdict"))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
