"""Shared stream execution and exactly-once micro-batch commits for live tables.

A micro-batch may be replayed after a restart. Every table version records the ID of its last
committed micro-batch, so a table skips any batch that it has already applied.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery

from hirelake.sources.scratch import materialize, materialization_scope
from hirelake.sources.versioned import VersionedTable

# State grows too large for memory, so use RocksDB unless the session overrides these settings.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """The rows and ID of a micro-batch, with idempotent write operations."""

    rows: DataFrame
    number: int

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return whether this micro-batch has yet to be committed to the table."""
        last_batch_id = table.version().mark
        return last_batch_id is None or last_batch_id < self.number

    def append(self, table: VersionedTable, df: DataFrame) -> None:
        """Append rows to a table unless this micro-batch is already committed to it."""
        if self.is_new_to(table):
            table.append(df, self.number)

    def merge(
        self,
        table: VersionedTable,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        predicate: Column | str = "true",
    ) -> None:
        """Apply ``transform`` to whole files that have rows matching ``keys`` and ``predicate``."""
        if self.is_new_to(table):
            edit = table.edit(keys, predicate)
            edit.commit(transform(edit.rows()), self.number)

    def upsert(
        self, table: VersionedTable, updates: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Replace the stored rows whose keys appear in this micro-batch with ``updates``."""
        keys = self.rows.select(*key_columns).distinct()
        self.merge(
            table,
            keys,
            lambda df: df.join(keys, [*key_columns], "left_anti").unionByName(updates),
        )


@dataclass(frozen=True)
class LiveTable:
    """A table and the stream that updates it. The checkpoint is stored in the table's folder.

    ``reduce`` pre-aggregates each micro-batch before it is materialized for ``apply``, which can
    then read it repeatedly without re-running the stream's stateful operators.
    """

    table: VersionedTable
    updates: DataFrame
    apply: Callable[[MicroBatch], None]
    reduce: Callable[[DataFrame], DataFrame] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or ``availableNow``."""
        spark = self.table.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            reduced_df = self.reduce(batch_df) if self.reduce else batch_df
            with materialization_scope(spark):
                self.apply(MicroBatch(materialize(reduced_df, spark), batch_id))

        with _default_settings(spark, ROCKSDB_STATE_CONF):
            return start_stream(
                self.updates, process_batch, f"{self.table.path}/checkpoint", interval
            )

    def drain(self) -> DataFrame:
        """Process all data available since the last checkpoint and return the table's rows."""
        self.start().awaitTermination()
        return self.table.read()


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered at ``interval``, or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is fixed per batch, even on replay.
    """
    batch_time = unix_micros(current_timestamp())
    grouped = stream.withColumn("_now", batch_time).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("_now") == F.max("_now")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
