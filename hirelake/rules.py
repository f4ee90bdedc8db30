"""Configurable rules for classifying postings and employers."""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from hirelake.frames import collect_bounded

MAX_RULES = 100_000


class Rule(NamedTuple):
    """A pattern for lowercased text and its label. The lowest ``rule_id`` takes precedence."""

    rule_id: int
    rule_set: str
    pattern: str
    label: str


class RuleBook:
    """Rules grouped by rule set, in order of precedence.

    The sets ``title`` and ``seniority`` contain regular expressions. The sets ``emirate``,
    ``free_zone``, ``sector``, ``skill``, ``multinational``, ``company_size`` and
    ``headquarters`` contain literal substrings. Rules are configuration: they are compiled into
    column expressions, so applying them requires no join or shuffle.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._sets: dict[str, list[Rule]] = defaultdict(list)
        for rule in sorted(rules):
            self._sets[rule.rule_set].append(rule)

    @classmethod
    def from_frame(cls, rules: DataFrame) -> "RuleBook":
        """Load rules from a DataFrame of ``rule_id``, ``rule_set``, ``pattern`` and ``label``."""
        rows = collect_bounded(rules.select(*Rule._fields), MAX_RULES, "match rules")
        return cls(Rule(*row) for row in rows)

    def __getitem__(self, rule_set: str) -> tuple[Rule, ...]:
        return tuple(self._sets.get(rule_set, ()))
