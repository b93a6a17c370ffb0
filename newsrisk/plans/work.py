"""Stage checkpointing in a work folder, so interrupted runs can resume."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsrisk.sources.folders import Folder, new_scratch_path
from newsrisk.sources.tables import VersionedTable

_log = logging.getLogger(__name__)


class RunStopped(Exception):
    """Raised when a run completes its ``stop_after`` stage."""


class WorkFolder:
    """Checkpoints the output of each stage of a run.

    Restarting a job with the same folder resumes the run with its original input and skips completed stages. If
    ``path`` is omitted, a new scratch folder is used. ``stop_after`` names a stage after which to stop, for example
    to fetch overnight and inspect the pages before incurring model costs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        stop_after: str | None = None,
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "work")
        # A run in a scratch folder cannot be resumed, so checkpoints needed only for restarts can be skipped.
        self.is_resumable = path is not None
        self._stop_after = stop_after

    def keep(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's checkpointed output, building and writing it first if it does not exist."""
        table = VersionedTable(self.spark, f"{self.path}/{stage}")
        if table.exists():
            df = table.read()
            _log.info("%s: kept from an earlier start", stage)
        else:
            start_time = time.monotonic()
            df = table.replace(build())
            if _log.isEnabledFor(logging.INFO):
                _log.info(
                    "%s: %d rows after %.1f s",
                    stage,
                    df.count(),
                    time.monotonic() - start_time,
                )
        if stage == self._stop_after:
            raise RunStopped(
                f"Stopped after {stage}; start again with the work folder {self.path} to continue."
            )
        return df

    def part(self, name: str) -> "WorkFolder":
        """Return a nested work folder, to avoid stage name collisions between jobs."""
        return WorkFolder(self.spark, f"{self.path}/{name}", self._stop_after)

    def journal(self, name: str) -> str:
        """Return the journal path where a stage records the responses received so far from an external service."""
        return f"{self.path}/journals/{name}"

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step that writes outside the work folder, unless its completion marker already exists."""
        folder = Folder(self.spark, self.path)
        if not folder.has(f"{step}.done"):
            action()
            folder.touch(f"{step}.done")
