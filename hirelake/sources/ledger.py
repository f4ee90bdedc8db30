"""Run ledger: an audit entry for every load or sync attempt, with its metrics or error."""

import logging
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from hirelake import schemas
from hirelake.frames import create_local_df
from hirelake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

MAX_ERROR_LENGTH = 1_000


class TerminalStatuses(NamedTuple):
    """The final statuses to record on success and on failure."""

    done: str
    failed: str


LOAD = TerminalStatuses("success", "failed")
SYNC = TerminalStatuses("sync", "sync_failed")


class Ledger:
    """Records the runs of one store, with the store's name as ``db_target``."""

    def __init__(self, table: VersionedTable, target: str):
        self.table = table
        self.target = target

    def loaded(self, run_ids: list[str]) -> set[str]:
        """Return the subset of ``run_ids`` that loaded successfully."""
        successful_df = self.table.read().filter(col("status") == LOAD.done)
        loaded_df = (
            successful_df.filter(col("run_id").isin(run_ids))
            .select("run_id")
            .distinct()
        )
        return {row.run_id for row in loaded_df.collect()}

    @contextmanager
    def recording(
        self,
        run_id: str,
        started_at: datetime | None = None,
        statuses: TerminalStatuses = LOAD,
    ) -> Iterator[dict[str, Any]]:
        """Append a ``running`` entry, yield it for the caller to update, and finalize it on exit.

        Exceptions are recorded and re-raised. The entry stays ``running`` if the process dies.
        """
        latest_entry = self.table.read().select("id").orderBy(desc("id")).first()
        now = datetime.now(UTC)
        entry = {
            "id": latest_entry.id + 1 if latest_entry else 1,
            "run_id": run_id,
            "run_at": now,
            "start_time": started_at or now,
            "db_target": self.target,
            "status": "running",
            "rows_inserted": 0,
            "rows_updated": 0,
        }
        self.table.append(self._frame(entry))
        try:
            yield entry
        except Exception as error:
            message = "".join(traceback.format_exception_only(error)).strip()
            try:
                self._close(entry, statuses.failed, message[:MAX_ERROR_LENGTH])
            except Exception:
                log.exception("Could not record the failure of run %s", run_id)
            raise
        self._close(entry, statuses.done)

    @contextmanager
    def recording_failure(self, run_id: str, started_at: datetime) -> Iterator[None]:
        """Record an entry only if the block raises. Intended for the stages before a load."""
        try:
            yield
        except Exception:
            with self.recording(run_id, started_at):
                raise

    def _close(
        self, entry: dict[str, Any], status: str, error: str | None = None
    ) -> None:
        entry.update(
            status=status,
            error_message=error,
            end_time=datetime.now(UTC),
            jobs_inserted=entry["rows_inserted"],
        )
        other_entries_df = self.table.read().filter(col("id") != entry["id"])
        # The ledger grows by only one row per run, so coalesce it to a single file.
        self.table.replace(other_entries_df.unionByName(self._frame(entry)).coalesce(1))

    def _frame(self, entry: dict[str, Any]) -> DataFrame:
        return create_local_df(self.table.spark, [entry], schemas.LOAD_RUNS)
