"""Represent a batch of texts as one code point array for vectorized processing with NumPy."""

import unicodedata
from collections.abc import Sequence

import numpy as np

LOWER, UPPER, MARK, DIGIT, STOP, PUNCTUATION, SYMBOL, SPACE, BREAK = KINDS = range(9)

_SENTENCE_TERMINATORS = ".?!…。？！"
_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"


class CharacterBatch:
    """The concatenated characters of a batch of texts, with a newline after each text.

    ``points`` holds the code points, ``folded`` their lowercase forms and ``kinds`` their character
    classes, with uncased letters classified as ``LOWER``. Text ``n`` begins at ``starts[n]``.
    """

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n".join([*texts, ""])
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.lengths = np.fromiter(map(len, texts), np.intp, len(texts))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1

        counts = np.bincount(self.points)
        kind_lookup = np.zeros(len(counts), np.uint8)
        lower_lookup = np.zeros(len(counts), np.uint32)
        for code in np.flatnonzero(counts):
            kind_lookup[code], lower_lookup[code] = _kind(chr(code)), ord(
                chr(code).lower()[0]
            )
        self.kinds, self.folded = kind_lookup[self.points], lower_lookup[self.points]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each character position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` per text, including its trailing newline."""
        return np.add.reduceat(mask, self.starts, dtype=np.int32)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and case-insensitive hash of each run selected by ``mask``."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        lengths = ends - starts
        hash_inputs = (segment_positions(lengths) << 21 | self.folded[mask]).view(
            np.uint64
        )
        return (
            starts,
            ends,
            np.add.reduceat(mix64(hash_inputs), np.cumsum(lengths) - lengths),
        )


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _kind(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isdecimal():
        return DIGIT
    if character.isspace():
        return BREAK if character == "\n" else SPACE
    if character in _SENTENCE_TERMINATORS:
        return STOP
    if character in _PUNCTUATION:
        return PUNCTUATION
    return MARK if unicodedata.category(character).startswith("M") else SYMBOL
