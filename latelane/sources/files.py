"""Lightweight metadata operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop("fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def _data_files(self, path: str) -> Sequence[JavaObject]:
        """List the files Spark would read from a file or directory path, sorted. The listing stays in the JVM."""
        if not self.exists(path):
            return []
        status = self._system.getFileStatus(self._path(path))
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        return (
            self._system.globStatus(self._path(f"{escaped_path}/[^_.]*"))
            if status.isDirectory()
            else [status]
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def count_files(self, path: str) -> int:
        return len(self._data_files(path))

    def smallest_file(self, path: str) -> str:
        return (
            min(self._data_files(path), key=lambda status: status.getLen())
            .getPath()
            .toString()
        )

    def names(self, directory: str) -> list[str]:
        return [status.getPath().getName() for status in self._data_files(directory)]

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def join_parts(self, path: str, target: str, headed: bool) -> None:
        """Concatenate a directory's part files into a new file. If `headed`, keep only the first part's header."""
        header_bytes = 0
        with closing(self._system.create(self._path(target), False)) as output_stream:
            for status in self._data_files(path):
                with closing(self._system.open(status.getPath())) as input_stream:
                    input_stream.skipNBytes(header_bytes)
                    if headed and not header_bytes:
                        header = input_stream.readLine() + "\n"
                        output_stream.writeBytes(header)
                        header_bytes = len(header)
                    input_stream.transferTo(output_stream)

    def supersede(self, path: str, target: str) -> None:
        """Atomically rename a fully written file to `target`, overwriting it. Fails if `target` is a directory."""
        self._system.mkdirs(self._path(target).getParent())
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(
            self._path(self.absolute(path)), self._path(self.absolute(target)), options
        )

    def rename_if_absent(self, path: str, target: str) -> bool:
        """Atomically rename a fully written file to `target`, unless `target` already exists."""
        self._system.mkdirs(self._path(target).getParent())
        return not self.exists(target) and self._system.rename(
            self._path(path), self._path(target)
        )

    def remove(self, work_dir: str) -> None:
        """Recursively delete a directory. Use only for uniquely named directories created by the current job."""
        self._system.delete(self._path(work_dir), True)

    def remove_at_exit(self, work_dir: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path(work_dir))
