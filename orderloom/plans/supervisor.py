"""Recover failed loads automatically by restarting them, with a full refresh as the fallback."""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from orderloom.operators.health import (
    FULL_REFRESH,
    MANUAL_INTERVENTION,
    MAX_ATTEMPTS,
    RESTART,
)
from orderloom.plans.medallion import MedallionLoad
from orderloom.sources import storage
from orderloom.sources.exports import SCHEMAS
from orderloom.sources.schemas import TooManyFieldsError

log = logging.getLogger(__name__)

COMPLETED = "COMPLETED"
FAILED = "FAILED"

# Spark error messages and stack frames that indicate an unreadable checkpoint.
_CHECKPOINT_ERROR_MARKERS = (
    "Failed to read log file",
    "CANNOT_LOAD_STATE_STORE",
    "HDFSMetadataLog.applyFnToBatchByStream",
    "FileStreamSourceOffset$.apply",
    "StreamMetadata$.read",
)


@dataclass(frozen=True)
class RunResult:
    """The final state of a run, with the recovery strategy and attempt count if applicable."""

    state: str
    strategy: str | None = None
    attempts: int = 0
    error: str | None = None


def is_checkpoint_error(error: Exception) -> bool:
    """Return whether the error indicates an unreadable checkpoint, which a restart cannot fix.

    Matching on "checkpoint" is not enough, since transient errors often include a checkpoint path.
    """
    error_text = f"{error}\n{getattr(error, '_stackTrace', '')}"
    return any(marker in error_text for marker in _CHECKPOINT_ERROR_MARKERS)


def _error_message(error: Exception) -> str:
    """Return the message without the query plan, which is long and always names a checkpoint."""
    return str(error).partition("=== Streaming Query ===")[0].strip()


class Supervisor:
    """Runs a load, records the outcome of each run, and recovers from failures."""

    def __init__(
        self,
        load: MedallionLoad,
        max_attempts: int = MAX_ATTEMPTS,
        pause: timedelta = timedelta(minutes=2),
    ):
        self.load = load
        self.max_attempts = max_attempts if load.config.auto_recover else 0
        self.pause = pause
        self._log_folder = storage.join(load.config.target, "run_log")

    def attempt(self, step: Callable[[], object]) -> RunResult:
        """Run one load step, such as ``full_refresh``, and return its result without retrying."""
        error = self._recorded(step)
        return (
            RunResult(FAILED, error=_error_message(error))
            if error
            else RunResult(COMPLETED)
        )

    def run(self) -> RunResult:
        """Run one incremental load, attempting recovery if it fails."""
        error = self._recorded(self.load.run)
        return self._recover(error) if error else RunResult(COMPLETED)

    def watch(
        self, until: threading.Event, check_every: timedelta = timedelta(minutes=5)
    ) -> RunResult:
        """Run the load continuously until the event is set or an unrecoverable failure occurs."""

        def run_continuously() -> None:
            with self.load.start() as active_load:
                while not until.wait(check_every.total_seconds()):
                    active_load.check()
                    self._record("RUNNING", "RUNNING", datetime.now(timezone.utc))

        result = RunResult(COMPLETED)
        while result.state == COMPLETED and not until.is_set():
            if error := self._recorded(run_continuously):
                result = self._recover(error)
        return result

    def run_log(self) -> DataFrame:
        """Return the recorded health checks in the schema expected by the job health operators."""
        spark = self.load.spark
        folders = [self._log_folder] if storage.exists(spark, self._log_folder) else []
        return spark.read.schema(SCHEMAS["run_log"]).json(folders)

    def _recover(self, error: Exception) -> RunResult:
        """Retry with a restart or full refresh. The attempt count resets for each new incident."""
        for attempt in range(1, self.max_attempts + 1):
            if isinstance(error, TooManyFieldsError):
                return RunResult(
                    FAILED, MANUAL_INTERVENTION, attempt - 1, _error_message(error)
                )
            needs_full_refresh = attempt == self.max_attempts or is_checkpoint_error(
                error
            )
            strategy = FULL_REFRESH if needs_full_refresh else RESTART
            log.warning(
                "Recovering %s by %s, attempt %d",
                self.load.config.name,
                strategy,
                attempt,
            )
            error = self._recorded(
                self.load.full_refresh if needs_full_refresh else self.load.run
            )
            if error is None:
                return RunResult(COMPLETED, strategy, attempt)
            if attempt < self.max_attempts:
                time.sleep(self.pause.total_seconds())
        log.error("%s needs manual action", self.load.config.name)
        return RunResult(
            FAILED, MANUAL_INTERVENTION, self.max_attempts, _error_message(error)
        )

    def _recorded(self, step: Callable[[], object]) -> Exception | None:
        started_at = datetime.now(timezone.utc)
        try:
            step()
        except Exception as error:
            log.error("%s failed: %s", self.load.config.name, _error_message(error))
            self._record(
                FAILED,
                FAILED,
                started_at,
                f"{type(error).__name__}: {_error_message(error)}",
            )
            return error
        self._record("IDLE", COMPLETED, started_at)
        return None

    def _record(
        self,
        state: str,
        update_state: str,
        started_at: datetime,
        error: str | None = None,
    ) -> None:
        check = {
            "check_id": time.time_ns(),
            "job_id": self.load.config.target,
            "job_name": self.load.config.name,
            "check_time": datetime.now(timezone.utc).isoformat(),
            "state": state,
            "update_time": started_at.isoformat(),
            "update_state": update_state,
            "error_message": error,
        }
        path = storage.join(self._log_folder, f"{check['check_id']}.json")
        try:
            storage.write_text(self.load.spark, path, json.dumps(check))
        except Exception:
            # The outage that failed the load may also prevent writing to the run log.
            log.exception("Could not record the check %s", check)
