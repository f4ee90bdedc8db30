"""Near-duplicate document clustering and deduplication using SimHash fingerprints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, to_json, xxhash64

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_column
from hirelake.llm.simhash.fingerprint import simhash
from hirelake.llm.simhash.gray_index import find_spanning_edges
from hirelake.operators.components import with_connected_components
from hirelake.operators.keyed import join_lookup
from hirelake.sources.scratch import materialize


def near_duplicate_groups(
    docs: DataFrame,
    id_col: ColumnOrName = "doc_id",
    text_col: ColumnOrName = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its smallest document id. Text is read once and never shuffled.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.

    Null and blank texts have fingerprint 0 and are matched like any other. Every input row produces
    an output row, including duplicates. ``component_id`` is null if all ids in the component are
    null. Empty input produces no rows, and other columns are ignored.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(to_column(id_col).alias("doc_id"), fingerprint)
    )
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    edges = find_spanning_edges(unique_fingerprints.select("fingerprint"), max_distance)
    members = with_connected_components(unique_fingerprints, "fingerprint", edges)
    components = members.groupBy("component").agg(
        F.min("first").alias("component_id"), F.sum("n").alias("component_size")
    )
    component_lookup = join_lookup(members, components, ["component"], "inner")
    return join_lookup(
        doc_fingerprints, component_lookup, ["fingerprint"], "inner"
    ).select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` component, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of
    the text, then by a hash of all columns.
    """
    dedup_key = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(col(text_col).cast("string")).alias("text_hash"),
    )
    groups = near_duplicate_groups(
        docs, dedup_key, text_col, shingle_words, max_distance
    )
    canonical_keys = groups.filter("doc_id = component_id").select(
        to_json("doc_id").alias("identity")
    )

    # Spark deduplicates within each task before the shuffle, and the join reuses that partitioning.
    dedup_window = Window.partitionBy("identity").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        docs.select(to_json(dedup_key).alias("identity"), struct("*").alias("row"))
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .join(canonical_keys.distinct(), "identity", "semi")
        .select("row.*")
    )
