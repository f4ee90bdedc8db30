"""SimHash (Charikar, 2002): texts sharing most shingles get fingerprints close in Hamming distance."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import apply_text_udf

SEED = 42

# Largest batch whose per-bit counts cannot overflow a uint16.
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text.

    Text is split on ASCII whitespace, with A-Z lowercased. Each window of ``shingle_words`` words,
    including duplicates, is joined with spaces and hashed with XXH64; a shorter text forms a single
    shingle. A bit is set if more than half of the hashes have it set, so ties resolve to 0. Null
    and blank texts return 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: list[str]) -> np.ndarray:
        fingerprint_bits = np.array(
            [_simhash_bits(text, shingle_words) for text in texts]
        )
        return np.packbits(fingerprint_bits).view("<i8")

    return apply_text_udf(compute_fingerprints, "bigint", text)


def _simhash_bits(text: str, shingle_words: int) -> np.ndarray:
    words = text.encode().lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
