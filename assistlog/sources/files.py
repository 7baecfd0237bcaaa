"""Small metadata files (schema, lock, pending bound) on any Hadoop-compatible store.

They go through the Hadoop FileSystem API of the running session, so the same code works
on local disks, HDFS and object stores.  Only files this package creates are removed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileStore:
    """Thin access to the Hadoop FileSystem that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = root.rstrip("/")
        self._fs = self._path(self.root).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def child(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._path(path)).isFile())

    def file_version(self, path: str) -> tuple[int, int] | None:
        """(length, modification time) of a plain file; None for folders and missing paths."""
        if not self.exists(path):
            return None
        status = self._fs.getFileStatus(self._path(path))
        if not status.isFile():
            return None
        return int(status.getLen()), int(status.getModificationTime())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def create_new(self, path: str, text: str) -> bool:
        """Create ``path`` holding ``text``; False when it already exists (atomic test)."""
        try:
            out = self._fs.create(self._path(path), False)
        except Exception as exc:
            if "FileAlreadyExists" in type(exc).__name__ or "already exists" in str(exc):
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def write(self, path: str, text: str) -> None:
        out = self._fs.create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), False)

    def holds_data(self, path: str) -> bool:
        """True when a folder has a file that readers don't skip (names without a leading ``_`` or ``.``)."""
        return self.exists(path) and any(
            status.isFile() and str(status.getPath().getName())[0] not in "._"
            for status in self._fs.listStatus(self._path(path))
        )

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [str(status.getPath().getName()) for status in self._fs.listStatus(self._path(path)) if status.isFile()]

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [
            str(status.getPath().getName())
            for status in self._fs.listStatus(self._path(path))
            if status.isDirectory()
        ]
