"""Tests for the skill co-occurrence network against reference implementations."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hirelake.queries import market
from tests.brute_force import group_by_key
from tests.support import read_table_rows


def group_skills_by_job(tags):
    valid_tags = [tag for tag in tags if tag["job_id"] is not None and tag["skill"]]
    tag_groups = group_by_key(valid_tags, lambda tag: tag["job_id"]).values()
    return [{tag["skill"] for tag in job_tags} for job_tags in tag_groups]


def build_cooccurrence_matrix(tags):
    baskets = group_skills_by_job(tags)
    skills = sorted(set().union(*baskets))
    counts = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    return skills, np.array([[counts[a, b] for b in skills] for a in skills], float)


def test_skill_bundles_match_reference_frequent_itemsets(spark, folder):
    baskets = group_skills_by_job(read_table_rows(folder, "job_skills"))
    expected, frontier = {}, {(): baskets}
    while frontier:
        itemset, matching_baskets = frontier.popitem()
        for skill, count in Counter(
            skill for basket in matching_baskets for skill in basket
        ).items():
            if (skill,) > itemset[-1:] and count >= 5 and 100 * count >= len(baskets):
                frontier[*itemset, skill] = [
                    basket for basket in matching_baskets if skill in basket
                ]
        if len(itemset) >= 2:
            expected[itemset] = (
                len(itemset),
                len(matching_baskets),
                len(matching_baskets) / len(baskets),
            )
    actual = market.skill_bundles(spark, folder).collect()
    assert {tuple(row.skills): row[1:] for row in actual} == expected and len(
        actual
    ) == len(expected)
