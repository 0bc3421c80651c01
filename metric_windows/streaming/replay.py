"""Replay an archived feed to a streaming job, preserving its original micro-batches."""

import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.files.paths import SharedPath
from metric_windows.files.scratch import get_cluster_parallelism
from metric_windows.functions.times import SECOND_MS

_DELIVERY = "delivery"
_MAX_CONCURRENT_FILE_OPS = 64


class Replay:
    """Stages rows unchanged under ``folder`` as numbered deliveries, and moves them into ``inbox`` on demand.

    Staging is one pass without a shuffle. A delivery's file count is capped at the cluster parallelism, and Spark
    splits large files on read. Each delivery is padded to ``files_per_step`` with empty files, so a stream with that
    ``maxFilesPerTrigger`` reads exactly one delivery per micro-batch. Deliveries already in the inbox are skipped.
    """

    def __init__(
        self,
        df: DataFrame,
        delivery: Column,
        columns: list[str],
        folder: SharedPath,
        file_format: str,
    ):
        self.inbox = (folder / "inbox").make_folder()
        delivered = _list_deliveries(self.inbox)
        last_files = delivered[max(delivered)].children() if delivered else []
        pending_df = df.filter(~delivery.isin(list(delivered))).select(
            *columns, delivery.alias(_DELIVERY)
        )
        staging = folder / f"staging-{uuid.uuid4().hex}"
        pending_df.coalesce(get_cluster_parallelism(df.sparkSession)).write.save(
            str(staging), file_format, partitionBy=_DELIVERY
        )
        self._staged = _list_deliveries(staging)
        self.numbers = sorted(self._staged)
        self.files_per_step = max(
            1,
            len(last_files),
            *(len(path.children()) for path in self._staged.values()),
        )
        self._last_stamp_ms = last_files[0].modified_ms() if last_files else 0

    @classmethod
    def of_text(cls, lines: DataFrame, folder: SharedPath) -> "Replay":
        """Stage the ``line`` column as plain text files, one delivery per ``file_no``."""
        return cls(lines, F.col("file_no"), ["line"], folder, "text")

    @classmethod
    def of_rows(cls, df: DataFrame, delivery: Column, folder: SharedPath) -> "Replay":
        """Stage all columns as Parquet files, one delivery per value of the integer ``delivery`` column."""
        return cls(df, delivery, df.columns, folder, "parquet")

    def deliver(self, numbers: Iterable[int] | None = None) -> None:
        """Move the given deliveries into the inbox in ascending order. Defaults to all remaining deliveries."""
        with ThreadPoolExecutor(
            min(self.files_per_step, _MAX_CONCURRENT_FILE_OPS)
        ) as pool:
            for number in sorted(
                self._staged.keys() & set(self.numbers if numbers is None else numbers)
            ):
                self._hand_over(self._staged.pop(number), pool)

    def _hand_over(self, staged_path: SharedPath, pool: ThreadPoolExecutor) -> None:
        """Pad a staged delivery and move it into the inbox.

        Streams read files oldest first, so each delivery needs a later modification time than the previous one.
        """
        mtime_ms = self._last_stamp_ms = max(
            self._last_stamp_ms + SECOND_MS, int(time.time()) * SECOND_MS
        )
        files = staged_path.children()
        padding = [
            staged_path / f"empty-{i}" for i in range(len(files), self.files_per_step)
        ]
        list(pool.map(SharedPath.create, padding))
        list(pool.map(lambda file: file.set_modified_ms(mtime_ms), files + padding))
        if files[0].modified_ms() != mtime_ms:
            # Object stores set the modification time themselves on a move, with one-second resolution.
            time.sleep(1)
        staged_path.move_to(self.inbox / staged_path.name)


def _list_deliveries(folder: SharedPath) -> dict[int, SharedPath]:
    return {int(path.name.partition("=")[2]): path for path in folder.children()}
