"""Path utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path wrapper providing file system operations that DataFrame readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        """The path as a Hadoop ``Path`` object."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def matches(self) -> Sequence:
        """Expand the path as a glob pattern and return the Hadoop ``FileStatus`` of each match."""
        return self.file_system.globStatus(self.hadoop_path) or ()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self.file_system.getFileStatus(self.hadoop_path).getLen()

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if the path already exists."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: "Folder") -> None:
        """Move the folder to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")
