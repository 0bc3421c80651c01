"""Run the vector job as a long-running service with live registry updates and graceful shutdown."""

from __future__ import annotations

import time
import uuid
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from metric_windows.columns import GROUP
from metric_windows.files.paths import SharedPath
from metric_windows.files.scratch import temporary_folder
from metric_windows.operators.joins import require_unique
from metric_windows.sources.registry import load_registry
from metric_windows.streaming.job import VectorJob
from metric_windows.streaming.live_registry import LiveRegistry

_IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"
_STOP_REQUESTS = "stop_requests"


def request_stop(spark: SparkSession, checkpoint: str) -> None:
    """Signal the service currently running on ``checkpoint`` to stop. Works from any process."""
    (SharedPath(spark, checkpoint) / _STOP_REQUESTS / uuid.uuid4().hex).create()


class VectorService:
    """Runs a ``VectorJob`` continuously. Use it as a context manager: the job starts on entry and stops on exit.

    ``registry_log`` is a folder to which Parquet files of registry updates are added; the next ``poll`` picks them
    up. The entry in effect at a window's start determines whether the window is kept and its vector layout, so an
    update takes effect at ``changed_at`` even if it arrives early. A late update can't change rows already written or
    dropped. With per-group widths, a message also needs an entry in effect at its event time to look up its width.
    """

    query: StreamingQuery

    def __init__(
        self, spark: SparkSession, job: VectorJob, registry_log: str | None = None
    ):
        interval = job.settings.trigger_interval or _IMMEDIATE_TRIGGER_INTERVAL
        self._spark = spark
        self._registry_log = registry_log
        self._job = replace(
            job, settings=replace(job.settings, trigger_interval=interval)
        )
        self._live: LiveRegistry | None = None
        self._earlier_requests = self._stop_requests()

    def __enter__(self) -> VectorService:
        spark, job = self._spark, self._job
        with ExitStack() as cleanup:
            if self._registry_log:
                entries = require_unique(load_registry(spark, job.registry), GROUP)
                hot_groups = job.busiest(spark)
                folder = cleanup.enter_context(temporary_folder(spark, "live-registry"))
                self._live = LiveRegistry(
                    entries, self._registry_log, folder, hot_groups
                )
                cleanup.callback(self._live.close)
                self._live.refresh(self._last_step_done)
                job = replace(job, registry=self._live.registry, hot_groups=hot_groups)
            self.query = job.start(spark)
            cleanup.callback(self.query.stop)
            self._cleanup = cleanup.pop_all()
        return self

    def __exit__(self, *_) -> None:
        """Wait, with no timeout, for the in-flight micro-batch to finish, then stop the query.

        An interrupted micro-batch would be retried and write duplicates to a topic.
        """
        with self._cleanup:
            next_commit = self._commits / str(self._last_step_done() + 1)
            while (
                self.query.isActive
                and self.query.status["isTriggerActive"]
                and not next_commit.exists()
            ):
                time.sleep(0.005)

    def serve(self, poll_seconds: float = 5.0) -> None:
        """Block until a stop is requested. Raises the query's exception if it fails."""
        while self.poll():
            time.sleep(poll_seconds)

    def poll(self) -> bool:
        """Apply new registry updates, and return whether the service should keep running."""
        if not self.query.isActive:
            self.query.awaitTermination()
            return False
        if self._stop_requests() - self._earlier_requests:
            return False
        if self._live:
            self._live.refresh(self._last_step_done)
        return True

    @property
    def _commits(self) -> SharedPath:
        """The checkpoint's commit log, where Spark records recently completed micro-batches."""
        return SharedPath(self._spark, self._job.checkpoint) / "commits"

    def _last_step_done(self) -> int:
        return max(
            (
                int(commit.name)
                for commit in self._commits.children()
                if commit.name.isdigit()
            ),
            default=-1,
        )

    def _stop_requests(self) -> set[str]:
        return {
            request.name
            for request in (
                SharedPath(self._spark, self._job.checkpoint) / _STOP_REQUESTS
            ).children()
        }
