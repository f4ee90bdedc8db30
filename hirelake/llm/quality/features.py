"""Language-agnostic document statistics that distinguish prose from spam, lists and noise."""

from collections.abc import Sequence

import numpy as np

from hirelake.llm.characters import (
    BREAK,
    DIGIT,
    MARK,
    PUNCTUATION,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    CharacterBatch,
    mix64,
)

SHORT_WORD_LENGTH = 3

# Number of hash bits kept in a composite key; the remaining high bits hold the text index.
_HASH_BITS = 44


def text_statistics(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """Compute the quality features for each text. Ratios and means over no items are 0."""
    characters = CharacterBatch(texts)
    n_texts = len(texts)
    kinds = characters.kinds
    lengths = characters.lengths
    n_letters = characters.per_text(kinds <= MARK)

    starts, ends, word_hashes = characters.runs(kinds < SPACE)
    text_ids = characters.text_of(starts)

    def sum_per_text(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_ids, values, n_texts)

    n_words = sum_per_text()
    has_letter = np.logical_or.reduceat(kinds <= UPPER, starts)
    ends_sentence = kinds[ends - 1] == STOP
    distinct_words, top_word_count = _repetition_stats(word_hashes, text_ids, n_texts)
    adjacent_repeat_text_ids = text_ids[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = mix64(
        mix64(mix64(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    distinct_trigrams, _ = _repetition_stats(
        trigram_hashes[same_text], text_ids[2:][same_text], n_texts
    )

    ends_line = np.logical_or.reduceat(kinds == BREAK, starts)
    line_starts = np.flatnonzero(np.roll(ends_line, 1))
    distinct_lines, _ = _repetition_stats(
        np.add.reduceat(word_hashes, line_starts), text_ids[line_starts], n_texts
    )
    n_lines = sum_per_text(ends_line)

    return {
        "characters": lengths,
        "letter_share": _safe_ratio(n_letters, lengths),
        "upper_case_share": _safe_ratio(characters.per_text(kinds == UPPER), n_letters),
        "digit_share": _safe_ratio(characters.per_text(kinds == DIGIT), lengths),
        "stop_share": _safe_ratio(characters.per_text(kinds == STOP), lengths),
        "punctuation_share": _safe_ratio(
            characters.per_text(kinds == PUNCTUATION), lengths
        ),
        "symbol_share": _safe_ratio(characters.per_text(kinds == SYMBOL), lengths),
        "word_length": _safe_ratio(sum_per_text(ends - starts), n_words),
        "short_word_share": _safe_ratio(
            sum_per_text(has_letter & (ends - starts <= SHORT_WORD_LENGTH)), n_words
        ),
        "letterless_word_share": _safe_ratio(sum_per_text(~has_letter), n_words),
        "distinct_word_share": _safe_ratio(distinct_words, n_words),
        "top_word_share": _safe_ratio(top_word_count, n_words),
        "stutter_share": _safe_ratio(
            np.bincount(adjacent_repeat_text_ids, minlength=n_texts), n_words
        ),
        "repeated_triple_share": _safe_ratio(
            (n_words - 2).clip(0) - distinct_trigrams, n_words
        ),
        "repeated_line_share": _safe_ratio(n_lines - distinct_lines, n_lines),
        "finished_line_share": _safe_ratio(
            sum_per_text(ends_line & ends_sentence), n_lines
        ),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "words_per_sentence": _safe_ratio(n_words, sum_per_text(ends_sentence)),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_stats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the frequency of its most common hash."""
    keys = text_ids.astype(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS
    unique_keys, counts = np.unique(keys, return_counts=True)
    key_text_ids = (unique_keys >> _HASH_BITS).astype(np.intp)
    max_counts = np.zeros(n_texts, np.intp)
    np.maximum.at(max_counts, key_text_ids, counts)
    return np.bincount(key_text_ids, minlength=n_texts), max_counts
