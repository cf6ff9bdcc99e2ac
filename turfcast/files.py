"""File operations not covered by DataFrame readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration and accepts string paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._streams = spark._jvm.org.apache.commons.io.IOUtils

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        return (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._locate(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        """Rename a file unless the destination exists, and return whether the rename succeeded."""
        fs, dst_path = self._locate(dst)
        return not fs.exists(dst_path) and fs.rename(self._path(src), dst_path)

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Only use this on paths the caller created in the current run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
