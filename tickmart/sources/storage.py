"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable
from posixpath import basename

from pyspark.sql import SparkSession

# Unlike HDFS, a local file system lets a rename overwrite a file. This lock prevents that within one process only.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A path on a Hadoop-compatible file system. No method deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def size(self) -> int:
        """Return the total size of this path in bytes, including subfolders."""
        return self._files.getContentSummary(self._resolve("")).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        matches = self._files.globStatus(self._resolve(pattern)) or []
        return sorted(
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        )

    def data_files(self) -> dict[str, int]:
        """Map full path to size for this file, or for each file in this folder that Spark would read."""
        statuses = self._files.listStatus(self._resolve(""))
        sizes = {
            status.getPath().toString(): status.getLen()
            for status in statuses
            if status.isFile()
        }
        return {
            path: size
            for path, size in sizes.items()
            if not basename(path).startswith(("_", "."))
        }

    def plain_ends(self, num_bytes: int) -> tuple[bytes, bytes]:
        """Read this non-empty file's first ``num_bytes`` and last byte; both are empty for a compressed extension."""
        path = self._resolve("")
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        if codec_factory(self._files.getConf()).getCodec(path) is not None:
            return b"", b""
        stream = self._files.open(path)
        try:
            head = bytes(stream.readNBytes(num_bytes))
            stream.seek(self._files.getFileStatus(path).getLen() - 1)
            return head, bytes(stream.readNBytes(1))
        finally:
            stream.close()

    def last_number(self, format_name: Callable[[int], str]) -> int:
        """Find the last of files numbered consecutively from 1, using exponential search to avoid a full listing."""
        upper_bound = 1
        while self.exists(format_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self.exists(format_name(number)),
        )

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._resolve(name))

    def rename(self, name: str, new_name: str) -> None:
        with _RENAME_LOCK:
            if not self.exists(new_name) and self._files.rename(
                self._resolve(name), self._resolve(new_name)
            ):
                return
        error_class = FileExistsError if self.exists(new_name) else OSError
        raise error_class(f"Cannot create {self.path}/{new_name}.")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
