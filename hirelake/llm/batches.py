"""Helpers for running vectorized Python functions on text columns in size-bounded chunks."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hirelake.functions import ColumnOrName

CHUNK_BYTES = 1 << 20

# Fixed per-row overhead, which also bounds the number of rows in a chunk of very short texts.
_ROW_BYTES = 64


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with the empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(to_column(text).cast("string"), lit("")))


def iter_text_chunks(
    *texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[list[str]]]:
    """Yield consecutive rows in chunks of about ``chunk_bytes``, without splitting any text."""
    row_sizes = _ROW_BYTES + sum(
        pc.binary_length(col).to_numpy().astype(np.int64) for col in texts
    )
    byte_offsets = np.cumsum(row_sizes) - row_sizes
    starts = np.unique(byte_offsets // chunk_bytes, return_index=True)[1]
    for start, num_rows in zip(
        starts, np.diff(starts, append=len(row_sizes)), strict=True
    ):
        yield [col.slice(start, num_rows).to_pylist() for col in texts]


def apply_text_udf(
    func: Callable[..., Any],
    return_type: str,
    *texts: ColumnOrName,
    chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to text columns as a chunked Arrow UDF with the DDL type ``return_type``.

    ``func`` receives one list of strings per column and returns one value per row. For a struct
    type, it returns a mapping from field name to per-row values.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            _to_arrow(func(*chunk), arrow_type)
            for chunk in iter_text_chunks(*columns, chunk_bytes=chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so that a downstream filter does not evaluate the UDF twice.
    return apply_in_chunks.asNondeterministic()(*map(sanitize_utf8, texts))


def to_list_array(values: Any, row_ids: np.ndarray, num_rows: int) -> pa.ListArray:
    """Group values into ``num_rows`` lists by ``row_ids``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)), pa.array(values)
    )


def _to_arrow(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        field_arrays = [
            _to_arrow(values[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
