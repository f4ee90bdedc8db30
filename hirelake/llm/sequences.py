"""Build packed, padded token sequences for model training."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_column
from hirelake.llm.packing import SEQUENCE_COSTS, pack_documents
from hirelake.sources.scratch import materialize

_SEGMENT_FIELDS = ("offset", "n_tokens", "doc_id", "token_start")


def build_training_sequences(
    docs: DataFrame,
    doc_id: ColumnOrName = "doc_id",
    tokens: ColumnOrName = "tokens",
    pad_token_id: int = 0,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Pack the documents' token ids using ``pack_documents`` and return one row per sequence.

    Each row has a ``sequence_id``, ``tokens`` padded to an allowed length with ``pad_token_id``,
    and ``segments``. Each segment records a chunk's ``offset`` and ``n_tokens`` for the attention
    mask, along with its source ``doc_id`` and ``token_start``.

    Tokens are computed once, then shuffled by chunk and by sequence. This avoids skew: no shuffle
    key holds more than one sequence's tokens, even for very long or heavily duplicated documents.
    Ties between chunks of equal length are broken by input order.

    Null tokens and documents without tokens are dropped. Duplicate rows and null or duplicate ids
    are packed normally. Empty input produces empty output, and other columns are ignored.
    """
    chunks_df = materialize(_chunk_documents(docs, doc_id, tokens, longest=max(costs)))
    assignments_df = pack_documents(chunks_df, "chunk", "n_tokens", costs).selectExpr(
        "doc_id AS chunk", "sequence_id", "capacity", "offset"
    )
    sequences_df = (
        chunks_df.join(assignments_df, "chunk")
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list(struct(*_SEGMENT_FIELDS, "tokens"))).alias("parts"),
            F.sum("n_tokens").cast("int").alias("used"),
        )
    )
    pad_tokens = array_repeat(lit(pad_token_id), col("capacity") - col("used"))
    return sequences_df.select(
        "sequence_id",
        concat(flatten("parts.tokens"), pad_tokens).alias("tokens"),
        transform("parts", lambda part: part.dropFields("tokens")).alias("segments"),
    )


def _chunk_documents(
    docs: DataFrame, doc_id: ColumnOrName, tokens: ColumnOrName, longest: int
) -> DataFrame:
    """Split documents into chunks of at most ``longest`` tokens, each with a unique id."""
    non_null_tokens = array_compact(to_column(tokens).cast("array<int>"))
    chunks = transform(
        sequence(lit(0), size("tokens") - 1, lit(longest)),
        lambda start: struct(
            start.alias("token_start"),
            F.slice("tokens", start + 1, longest).alias("tokens"),
        ),
    )
    return (
        docs.select(to_column(doc_id).alias("doc_id"), non_null_tokens.alias("tokens"))
        .filter("size(tokens) > 0")
        .select("doc_id", inline(chunks))
        .withColumns(
            {"n_tokens": size("tokens"), "chunk": monotonically_increasing_id()}
        )
    )
