"""Document fingerprints for paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011), a sketch in
which each paragraph is added to one cell in each of three subtables. Subtracting two sketches
cancels their shared paragraphs, regardless of text length. A pure cell, which holds exactly one
paragraph, reveals that paragraph's digest, and peeling it from its other cells exposes more pure
cells. A sketch decodes about two differences per three cells. If peeling stalls, both texts are
sketched again with more cells.

A paragraph is a non-blank line stripped of surrounding whitespace. Order is ignored, but duplicates
count: each occurrence has its own digest. Null is treated as empty, and texts are never truncated.
Rows are processed independently, so duplicate rows get identical results and an empty input table
produces an empty output.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_list_array, apply_text_udf
from hirelake.llm.characters import mix64

DEFAULT_NUM_CELLS = 24
NUM_SUBTABLES = 3
GROWTH_FACTOR = 4

# Each field is a sum over the paragraphs in the cell and wraps around on overflow.
_CELL_DTYPE = np.dtype(
    [("digest", "<u8"), ("check", "<u4"), ("length", "<i4"), ("count", "<i4")]
)
_DIFF_SCHEMA = "likeness double, removed array<bigint>, added array<bigint>, cells int"


class _Entries(NamedTuple):
    """Parallel arrays of row indices and single-paragraph cells."""

    rows: np.ndarray
    cells: np.ndarray


def paragraph_digests(text: str) -> dict[int, str]:
    """Return the paragraphs of a text, keyed by their signed 64-bit digests."""
    paragraphs, occurrences = {}, {}
    for paragraph in filter(None, map(str.strip, text.split("\n"))):
        occurrences[paragraph] = occurrence = occurrences.get(paragraph, -1) + 1
        digest = xxh64_intdigest(paragraph.encode(), occurrence)
        paragraphs[digest - (digest >> 63 << 64)] = paragraph
    return paragraphs


def fingerprint(text: ColumnOrName, cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Compute a deterministic fingerprint of a text, using 20 bytes per cell."""
    _validate_cell_count(cells)
    return apply_text_udf(
        lambda texts: _serialize_sketches(
            _build_sketches(_build_entries(texts), np.arange(len(texts)), cells)
        ),
        "binary",
        text,
    )


def compare_fingerprints(
    old: ColumnOrName, new: ColumnOrName, cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Compare two versions using only their stored fingerprints.

    Returns the same struct as ``compare_versions``, without the fingerprint fields. ``likeness``
    and ``cells`` are null if the diff is too large to decode at this size, or if either fingerprint
    is null or has a different size. Fingerprint those rows again with more cells.
    """
    _validate_cell_count(cells)
    compare = partial(_compare_serialized, cells=cells)
    return apply_text_udf(compare, f"struct<{_DIFF_SCHEMA}>", F.hex(old), F.hex(new))


def compare_versions(
    old: ColumnOrName, new: ColumnOrName, cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Compare two texts by fingerprint, retrying with more cells until the diff decodes.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs, the final
    number of ``cells``, and ``old_fingerprint`` and ``new_fingerprint`` at the initial size.
    ``likeness`` is the fraction of characters across both texts that are in shared paragraphs, or
    1 if neither text has a paragraph.
    """
    _validate_cell_count(cells)
    return_type = (
        f"struct<{_DIFF_SCHEMA}, old_fingerprint binary, new_fingerprint binary>"
    )
    return apply_text_udf(partial(_compare_texts, cells=cells), return_type, old, new)


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % NUM_SUBTABLES:
        raise ValueError(f"cells must be a positive multiple of {NUM_SUBTABLES}")


def _compare_texts(
    old_texts: Sequence[str], new_texts: Sequence[str], cells: int
) -> dict:
    versions = _build_entries(old_texts), _build_entries(new_texts)
    pending_rows = np.arange(len(old_texts))
    diffs = _DecodedDiffs(len(pending_rows))
    old, new = (_build_sketches(entries, pending_rows, cells) for entries in versions)
    initial_fingerprints = {
        "old_fingerprint": _serialize_sketches(old),
        "new_fingerprint": _serialize_sketches(new),
    }
    while len(pending_rows := diffs.decode(pending_rows, old, new)):
        cells *= GROWTH_FACTOR
        old, new = (
            _build_sketches(entries, pending_rows, cells) for entries in versions
        )
    return diffs.columns() | initial_fingerprints


def _compare_serialized(
    old_hex: Sequence[str], new_hex: Sequence[str], cells: int
) -> dict:
    expected_hex_length = 2 * cells * _CELL_DTYPE.itemsize
    pairs = zip(old_hex, new_hex, strict=True)
    valid_rows = np.flatnonzero(
        [len(old) == len(new) == expected_hex_length for old, new in pairs]
    )
    old, new = (
        np.frombuffer(
            bytes.fromhex("".join(hex_values[row] for row in valid_rows)), _CELL_DTYPE
        ).reshape(-1, cells)
        for hex_values in (old_hex, new_hex)
    )
    diffs = _DecodedDiffs(len(old_hex))
    diffs.decode(valid_rows, old, new)
    return diffs.columns()


class _DecodedDiffs:
    """Accumulates decoded paragraph diffs for the rows of a chunk."""

    def __init__(self, num_rows: int):
        self.cells = np.zeros(num_rows, np.int32)
        self.characters = np.zeros(num_rows)
        self.found: list[_Entries] = []

    def decode(self, rows: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Record the diffs that decode fully and return the indices of the rows that failed."""
        difference = new.copy()
        for field in _CELL_DTYPE.names:
            difference[field] -= old[field]
        peeled = _peel(difference)
        is_decoded = ~(
            difference["count"].any(axis=1) | difference["digest"].any(axis=1)
        )
        entry_mask = is_decoded[peeled.rows]
        self.found.append(
            _Entries(rows[peeled.rows[entry_mask]], peeled.cells[entry_mask])
        )
        self.cells[rows[is_decoded]] = old.shape[1]
        self.characters[rows] = (
            old["length"].sum(axis=1) + new["length"].sum(axis=1)
        ) / NUM_SUBTABLES
        return rows[~is_decoded]

    def columns(self) -> dict:
        rows, cells = map(np.concatenate, zip(*self.found, strict=True))
        changed_chars = np.bincount(rows, np.abs(cells["length"]), len(self.cells))
        digests = _recover_digests(cells).view(np.int64)
        order = np.lexsort((digests, rows))
        removed, added = (order[cells["count"][order] == sign] for sign in (-1, 1))
        failed = self.cells == 0
        return {
            "likeness": pa.array(
                1 - changed_chars / np.maximum(self.characters, 1), mask=failed
            ),
            "removed": to_list_array(digests[removed], rows[removed], len(failed)),
            "added": to_list_array(digests[added], rows[added], len(failed)),
            "cells": pa.array(self.cells, mask=failed),
        }


def _build_entries(texts: Sequence[str]) -> _Entries:
    digest_maps = [paragraph_digests(text) for text in texts]
    rows = np.repeat(
        np.arange(len(texts)), [len(paragraphs) for paragraphs in digest_maps]
    )
    cells = np.ones(len(rows), _CELL_DTYPE)
    cells["digest"] = np.array(
        [digest for paragraphs in digest_maps for digest in paragraphs], np.int64
    )
    cells["length"] = [
        len(paragraph)
        for paragraphs in digest_maps
        for paragraph in paragraphs.values()
    ]
    cells["check"] = _checksum(cells["digest"])
    return _Entries(rows, cells)


def _build_sketches(entries: _Entries, rows: np.ndarray, cells: int) -> np.ndarray:
    """Build one sketch per index in ``rows``, which must be in ascending order."""
    sketches = np.zeros((len(rows), cells), _CELL_DTYPE)
    mask = np.isin(entries.rows, rows)
    selected_entries = _Entries(
        np.searchsorted(rows, entries.rows[mask]), entries.cells[mask]
    )
    _update_sketches(sketches, np.add, selected_entries)
    return sketches


def _peel(sketches: np.ndarray) -> _Entries:
    """Peel pure cells from the sketches in place until none remain, and return their entries.

    A paragraph has one cell per subtable, so processing one subtable at a time avoids removing
    it twice.
    """
    peeled = []
    for _ in range(sketches.shape[1]):
        for subtable in np.split(sketches, NUM_SUBTABLES, axis=1):
            rows, cell_indices = np.nonzero(np.abs(subtable["count"]) == 1)
            cells = subtable[rows, cell_indices]
            is_pure = cells["check"] * cells["count"].astype(np.uint32) == _checksum(
                _recover_digests(cells)
            )
            peeled.append(_Entries(rows[is_pure], cells[is_pure]))
            _update_sketches(sketches, np.subtract, peeled[-1])
        if not any(len(entries.rows) for entries in peeled[-NUM_SUBTABLES:]):
            break
    return _Entries(*map(np.concatenate, zip(*peeled, strict=True)))


def _update_sketches(
    sketches: np.ndarray, operation: np.ufunc, entries: _Entries
) -> None:
    """Add or subtract entries in place. Cell assignment is salted with the sketch size."""
    num_cells = sketches.shape[1]
    digests = _recover_digests(entries.cells)
    subtable_size = num_cells // NUM_SUBTABLES
    for subtable in range(NUM_SUBTABLES):
        offsets = mix64(digests + (num_cells + subtable)) % subtable_size
        cell_indices = (
            entries.rows * num_cells
            + subtable * subtable_size
            + offsets.astype(np.intp)
        )
        for field in _CELL_DTYPE.names:
            operation.at(
                sketches.reshape(-1)[field], cell_indices, entries.cells[field]
            )


def _recover_digests(cells: np.ndarray) -> np.ndarray:
    """Recover paragraph digests from pure cells, whether they were added or subtracted."""
    return cells["digest"] * cells["count"].astype(np.uint64)


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _serialize_sketches(sketches: np.ndarray) -> list[bytes]:
    return [sketch.tobytes() for sketch in sketches]
