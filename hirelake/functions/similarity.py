"""Text similarity scoring, with a cheap prefilter to prune candidate pairs before scoring.

The score is 200 times the length of the longest common subsequence (LCS), divided by the combined
length of both texts. Equivalently, it is the percentage of characters left after the fewest
deletions that make the texts equal. It differs from the Levenshtein ratio, which has a lower
substitution cost.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    expr,
    split,
    struct,
    transform,
)

from hirelake.functions import ColumnOrName

CHAR_BITMASK_FIELDS = ("once", "twice", "thrice")
_WORD_BITS = 64
_PAIR_BATCH_SIZE = 2_500


def similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Score the similarity of two texts from 0 to 100, without normalizing. Neither may be null."""

    @arrow_udf("double")
    def score(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(scores(left_texts, right_texts))

    # Mark as nondeterministic so that a filter on the score does not evaluate the UDF twice.
    return score.asNondeterministic()(left, right)


def char_count_bitmasks(text: ColumnOrName) -> Column:
    """Build bitmasks of the characters (modulo 64) that occur at least once, twice and three times.

    Deleting a character flips at most one bit, so the Hamming distance between the bitmasks of
    two texts is a lower bound on the deletions needed to make them equal.
    """

    def update_bitmasks(acc: Column, bit: Column) -> Column:
        once, twice, thrice = (acc[field] for field in CHAR_BITMASK_FIELDS)
        return struct(
            once.bitwiseOR(bit).alias("once"),
            twice.bitwiseOR(once.bitwiseAND(bit)).alias("twice"),
            thrice.bitwiseOR(twice.bitwiseAND(bit)).alias("thrice"),
        )

    bits = transform(
        split(text, ""),
        lambda char: call_function("shiftleft", expr("1L"), F.ascii(char)),
    )
    return aggregate(
        bits, expr("struct(0L AS once, 0L AS twice, 0L AS thrice)"), update_bitmasks
    )


def similarity_prefilter_sql(threshold: float) -> str:
    """Build a SQL predicate for whether texts ``a`` and ``b`` could score at least ``threshold``.

    The predicate uses only their ``size`` and bitmask fields.
    """
    hamming_distance = " + ".join(
        f"bit_count(a.{field} ^ b.{field})" for field in CHAR_BITMASK_FIELDS
    )
    min_distance = f"greatest(abs(a.size - b.size), {hamming_distance})"
    return f"100 * {min_distance} <= {100 - threshold}D * (a.size + b.size)"


def scores(left: pa.Array | list[str], right: pa.Array | list[str]) -> np.ndarray:
    """Score each pair of texts using the bit-parallel LCS algorithm of Hyyrö (2004).

    Pairs that fit in a machine word are scored in vectorized batches, longer pairs individually.
    """
    pairs = pa.table(
        {"a": pa.array(left, pa.string()), "b": pa.array(right, pa.string())}
    )
    lengths = np.array([pc.utf8_length(column).to_numpy() for column in pairs.columns])
    is_short = lengths.max(axis=0) <= _WORD_BITS
    batches = pairs.filter(is_short).to_batches(_PAIR_BATCH_SIZE)
    lcs = np.zeros(len(pairs))
    lcs[is_short] = np.concatenate(
        [[], *(_lcs_lengths(*batch.columns) for batch in batches)]
    )
    lcs[~is_short] = [
        _lcs_length(*pair.values()) for pair in pairs.filter(~is_short).to_pylist()
    ]
    return 200 * lcs / lengths.sum(axis=0).clip(1)


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode texts and return their indices and a code point matrix.

    The matrix has one row per distinct text. Code points are offset by one, with zero as padding.
    """
    encoded = texts.dictionary_encode()
    joined = "".join(encoded.dictionary.to_numpy(zero_copy_only=False))
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    char_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    code_points = np.zeros(char_mask.shape, np.int32)
    code_points[char_mask] = np.frombuffer(joined.encode("utf-32-le"), "<i4") + 1
    return encoded.indices.to_numpy().astype(np.intp), code_points


def _lcs_lengths(left: pa.Array, right: pa.Array) -> np.ndarray:
    (left_ids, left_codes), (right_ids, right_codes) = _code_points(left), _code_points(
        right
    )
    # Character ID 0 represents padding and characters absent from ``right``. It never matches.
    alphabet = np.unique(right_codes[right_codes > 0])
    char_ids = np.zeros(
        max(left_codes.max(initial=0), right_codes.max(initial=0)) + 1, np.intp
    )
    char_ids[alphabet] = np.arange(len(alphabet)) + 1
    match_masks = np.zeros((len(right_codes), len(alphabet) + 1), np.uint64)
    for position, codes in enumerate(right_codes.T):
        match_masks[np.arange(len(right_codes)), char_ids[codes]] |= np.uint64(
            1 << position
        )
    match_masks[:, 0] = 0

    unmatched = ~np.zeros(len(left_ids), np.uint64)
    row_offsets = right_ids * match_masks.shape[1]
    for codes in left_codes.T:
        matches = unmatched & match_masks.take(
            row_offsets + char_ids.take(codes).take(left_ids)
        )
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched)


def _lcs_length(left: str, right: str) -> int:
    match_masks = defaultdict(int)
    for position, character in enumerate(left):
        match_masks[character] |= 1 << position
    unmatched = ~0
    for character in right:
        matches = unmatched & match_masks[character]
        unmatched = (unmatched + matches) | (unmatched - matches)
    return (~unmatched).bit_count()
