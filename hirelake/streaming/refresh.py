"""Incremental warehouse refresh as new landings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.dates import from_micros
from hirelake.plans.refresh import Warehouse
from hirelake.streaming.live import start_stream


def watch_landings(
    warehouse: Warehouse, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Transform and load each landing once, on a trigger interval or, if unset, until caught up.

    The stream reads manifests, which are written only after both feeds have landed, so a
    landing is never split or mixed with another, regardless of micro-batch boundaries. The ledger
    records which landings are loaded, so redelivered landings are skipped.
    """

    def process_batch(manifests: DataFrame, _batch_id: int) -> None:
        latest_micros = manifests.agg(unix_micros(F.max("landed_at"))).first()[0]
        if latest_micros is not None:
            landings = warehouse.zone.landings()
            warehouse.backfill(
                [
                    landing
                    for landing in landings
                    if landing.landed_at <= from_micros(latest_micros)
                ]
            )

    return start_stream(
        warehouse.zone.arrivals(), process_batch, checkpoint, trigger_interval
    )
