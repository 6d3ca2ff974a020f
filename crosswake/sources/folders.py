"""Utilities for folders and small files on any file system accessible to Spark."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of modification time."""
    # By default, Spark skips a late file whose modification time is a week behind the newest.
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


class Folder:
    """A folder on a Hadoop file system (local, HDFS, object store), accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The folder's OS path if it is on a local or mounted disk, otherwise ``None``."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def child(self, name: str) -> Folder:
        """Return the named subfolder, which need not exist."""
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)
        return self

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = self.child(f"{prefix}-{uuid.uuid4().hex}").create()
        self._fs.deleteOnExit(temp_folder._path)
        return temp_folder

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small UTF-8 file, creating the folder if needed."""
        with closing(self._fs.create(self._entry(name), True)) as stream:
            stream.write(text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry to a folder on the same file system, failing if the destination exists."""
        if target.has(new_name):
            raise FileExistsError(f"{target.path}/{new_name}")
        if not self._fs.rename(self._entry(name), target._entry(new_name)):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )

    def _entry(self, name: str):
        return self._new_path(self._path, name)
