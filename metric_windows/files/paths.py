"""Paths on the cluster's shared file system: HDFS, an object store or a mounted disk."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path wrapper for marker files, metadata files and directory listings.

    Table data is read and written by Spark, never through this class.
    """

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark,
            self.file_system.makeQualified(self.hadoop_path).getParent().toString(),
        )

    @property
    def scheme(self) -> str:
        return self.file_system.getUri().getScheme()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def modified_ms(self) -> int:
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def set_modified_ms(self, timestamp_ms: int) -> None:
        """Set the modification time. This is a no-op on object stores."""
        self.file_system.setTimes(self.hadoop_path, timestamp_ms, -1)

    def children(self) -> list[SharedPath]:
        """List directory entries sorted by name, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> SharedPath:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def move_to(self, target: SharedPath) -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a file atomically, so readers never see partial content. The file must not already exist."""
        write_path = self.parent / f".draft-{uuid.uuid4().hex}" if text else self
        stream = self.file_system.create(write_path.hadoop_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if write_path is not self:
            write_path.move_to(self)
