"""Column expressions for rule matching and small lookup maps.

Hundreds of rules produce hundreds of branches, so the expressions are built as SQL strings. This
takes a single JVM call instead of a dozen per rule.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_element_at

from hirelake.functions import ColumnOrName
from hirelake.rules import Rule

Test = Callable[[str, Rule], str]
"""Builds a SQL match predicate from a column name and a rule."""


def to_sql_literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return f"{value!r}D" if isinstance(value, float) else f"{value:d}"


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a key in a small mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    entries = ", ".join(
        to_sql_literal(item) for entry in mapping.items() for item in entry
    )
    return try_element_at(expr(f"map({entries})"), key)


def contains_substring(text: str, rule: Rule) -> str:
    """Build a SQL predicate that matches the rule's pattern literally, even inside a word."""
    return f"contains({text}, {to_sql_literal(rule.pattern)})"


def matches_regex(text: str, rule: Rule) -> str:
    """Build a SQL predicate that searches the text for the rule's regular expression.

    Character classes and word boundaries are Unicode-aware, and ``.`` matches any character
    except a line feed.
    """
    return f"rlike({text}, {to_sql_literal('(?Ud)' + rule.pattern)})"


def first_match(
    text: str,
    rules: Sequence[Rule],
    matcher: Test = contains_substring,
    field: str = "label",
) -> Column:
    """Return ``field`` of the first matching rule, or null. Later rules are not evaluated.

    ``text`` should name an already lowercased column, because an expression would be re-evaluated
    for every rule.
    """
    cases = (
        f"WHEN {matcher(text, rule)} THEN {to_sql_literal(getattr(rule, field))}"
        for rule in rules
    )
    return expr(f"CASE {' '.join(cases)} END") if rules else lit(None)


def matching_rule_indices(
    text: str, rules: Sequence[Rule], matcher: Test = contains_substring
) -> Column:
    """Return the zero-based indices of all rules that match the text."""
    indices_sql = ", ".join(
        f"if({matcher(text, rule)}, {i}, NULL)" for i, rule in enumerate(rules)
    )
    return expr(f"array_compact(CAST(array({indices_sql}) AS array<int>))")


def matching_labels(text: str, rules: Sequence[Rule]) -> Column:
    """Return the sorted, distinct labels of all rules whose pattern is a substring of the text."""
    predicates = defaultdict(list)
    for rule in rules:
        predicates[rule.label].append(contains_substring(text, rule))
    labels = (
        f"if({' OR '.join(predicates[label])}, {to_sql_literal(label)}, NULL)"
        for label in sorted(predicates)
    )
    return expr(f"array_compact(CAST(array({', '.join(labels)}) AS array<string>))")
