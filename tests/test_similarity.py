"""Tests that similarity joins return the same pairs as a brute-force comparison."""

import random
from itertools import count, islice

import pytest
from hypothesis import given, settings, strategies
from hirelake.functions.similarity import scores
from hirelake.operators import pieces, similarity_join
from tests import brute_force
from tests.support import temporary_spark_conf, create_df, measure_shuffle_rows

small_alphabet_text = strategies.text("ab\0😀", max_size=140)


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.tuples(small_alphabet_text, small_alphabet_text), max_size=5
    )
)
def test_scores_match_reference_lcs(pairs):
    pairs += [(a * 9, b * 9) for a, b in pairs if len(a + b) < 30]
    lcs_length = brute_force.longest_common_subsequence
    expected = [200 * lcs_length(a, b) / (len(a + b) or 1) for a, b in pairs]
    assert scores([a for a, _ in pairs], [b for _, b in pairs]).tolist() == expected


def generate_misspellings(seed: int) -> list[str]:
    """Generate variants of random words with similarity scores above and below any threshold."""
    rng = random.Random(seed)
    alphabet = "abcdefé😀"
    words = set()
    for length in [*range(1, 25), 40, 64, 65, 100]:
        original = rng.choices(alphabet, k=length)
        for _ in range(7):
            word = original.copy()
            for _ in range(rng.randint(0, 1 + length // 3)):
                position = rng.randrange(len(word) + 1)
                inserted = rng.choices(alphabet, k=rng.randint(0, 1))
                word[position : position + rng.randint(0, 1)] = inserted
            words.add("".join(word))
    return sorted(words)


def create_measured_words_df(spark, words):
    schema = {"_block": "string", "_text": "string", "side": "int", "seeks": "int"}
    return pieces.prepare_texts(
        create_df(spark, schema, "_text", zip(words), _block="", side=0, seeks=0)
    )


@pytest.mark.parametrize("threshold", [65, 85, 92.5])
def test_candidates_include_pairs_at_threshold_boundary(spark, threshold):
    """Characters are unique within each text, so only unedited segments can match."""
    rng, rows = random.Random(3), []
    for pair_id in range(1_500):
        lcs_length = rng.randint(1, 150)
        unique_chars = map(chr, count(0x4E00))
        texts = [
            shared_chars := [*islice(unique_chars, lcs_length)],
            shared_chars.copy(),
        ]
        right_insert_prob = rng.choice([0, 0.3, 0.5])
        for i in range(int(200 * lcs_length / threshold) - 2 * lcs_length):
            text = texts[rng.random() < right_insert_prob]
            position = rng.randint(0, len(text)) if pair_id % 2 else 3 * i + 1
            text.insert(position, next(unique_chars))
        rows += [
            (str(pair_id), "".join(text), side, 1 - side)
            for side, text in enumerate(texts)
        ]
    schema = {"_block": "string", "_text": "string", "side": "int", "seeks": "int"}
    texts = pieces.prepare_texts(create_df(spark, schema, " ".join(schema), rows))
    assert pieces.find_candidate_pairs(texts, threshold).count() == len(rows) / 2


def test_join_keys_differ_for_incompatible_text_length_or_segment_position(spark):
    words = ["llcabdefghij", "mnopqrstllcu", "llc" + "0123456789" * 2]
    longer_df, shorter_df = pieces.build_join_sides(
        create_measured_words_df(spark, words), 85
    )
    assert (
        longer_df.alias("a")
        .join(shorter_df.alias("b"), "piece")
        .filter("a.id != b.id")
        .isEmpty()
    )


def test_best_match_avoids_shuffling_all_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SHORT_LIST", 0)
    schema = {"number": "int", "name": "string"}
    best_matches = {}
    input_df, candidates_df = (
        create_df(
            spark, schema, "number name", [(i, f"{title} {i:03d}") for i in range(300)]
        )
        for title in ("senior warehouse coordinater", "senior warehouse coordinator")
    )

    def collect_matches():
        matched_df = similarity_join.with_best_match(
            input_df, "name", candidates_df, "name", "number", 85
        )
        best_matches.update(matched_df.select("number", "match.number").collect())

    with temporary_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < measure_shuffle_rows(spark, collect_matches) < 300 * 300 / 10
    assert best_matches == {i: i for i in range(300)}
