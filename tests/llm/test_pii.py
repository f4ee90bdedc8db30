"""Tests for PII patterns, belief propagation and the standard tagger. All PII is synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from hirelake.llm.pii import standard_tagger
from hirelake.llm.pii.field import propagate_beliefs
from hirelake.llm.pii.patterns import find_pattern_spans
from hirelake.llm.queries import personal_data


def find_reference_matches(text):
    """Return (kind, start, end) PII spans using a simple regex reference implementation."""

    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match):
        terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            14 <= len(terms) <= 19
            and sum(term - 9 * (term > 9) for term in terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_on_fuzzed_text():
    fragments = [
        *"0123456789...  -+@(_é",
        *"a.b @c.d 255 256 1.2. 4111111111111111 +1".split(),
    ]
    detected_kinds = set()
    for seed in range(3_000):
        text = "".join(Random(seed).choices(fragments, k=40))
        assert [
            span[:3] for span in find_pattern_spans(text)
        ] == find_reference_matches(text)
        detected_kinds |= {span.kind for span in find_pattern_spans(text)}
    assert detected_kinds == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize(
    ("skip_to", "tolerance"), [(4, 1e-9), (3, 0.02)], ids=["tree", "loop"]
)
def test_marginals_match_enumeration(skip_to, tolerance):
    rng = np.random.default_rng(0)
    unary_scores = rng.normal(size=(3, 5))
    pairwise_scores = rng.normal(size=(2, 3, 3)) / 2
    edges = [(np.arange(3), np.arange(1, 4)), (np.array([0]), np.array([skip_to]))]
    exact = np.zeros_like(unary_scores)
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_scores = [
            pairwise_scores[kind][labels[a], labels[b]].sum()
            for kind, (a, b) in enumerate(edges)
        ]
        exact[labels, range(5)] += np.exp(
            unary_scores[labels, range(5)].sum() + sum(edge_scores)
        )
    marginals, _ = propagate_beliefs(unary_scores, edges, pairwise_scores)
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


@pytest.mark.parametrize(
    ("name", "ending"),
    [("Li", ""), ("Baker", " The baker stayed."), ("Quillfeather", "")],
)
def test_honorific_on_last_mention_tags_all_mentions(spark, name, ending):
    base_texts = [f"It seems that {name} left. " * count for count in (1, 20, 1_000)]
    with_honorific = [f"{text}We met Dr. {name} today.{ending}" for text in base_texts]
    without_honorific = [text + ending for text in base_texts]
    spans_per_text = standard_tagger(spark).find(with_honorific + without_honorific)
    for text, spans in zip(with_honorific, spans_per_text, strict=False):
        assert [span[:3] for span in spans] == [
            ("name", *match.span()) for match in re.finditer(name, text)
        ]
    assert not any(spans_per_text[len(with_honorific) :])


XFAIL_COMMON_SENTENCE_STARTER = pytest.mark.xfail(
    reason="a word that opens many sentences looks like no name"
)
