"""A committed-version pointer: numbered small text files, of which the highest counts.

Jobs that publish a new version of a table write the version completely under a fresh name
and only then point at it, so a reader (or a retry after a failure) never sees a partial one.
A pointer is published by renaming a finished file to the next number; the one before stays
until then, so a job that stops at any point leaves a valid pointer. Works on any
Hadoop-compatible file system through the session's Hadoop configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class VersionPointer:
    def __init__(self, spark: SparkSession, folder: str, name: str = "CURRENT"):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._folder = folder.rstrip("/")
        self._name = name
        self._written = None
        path_cls = self._jvm.org.apache.hadoop.fs.Path
        self._path_cls = path_cls
        self._fs = path_cls(self._folder).getFileSystem(sc._jsc.hadoopConfiguration())

    def _latest(self) -> int:
        """The number of the pointer that counts, or 0."""
        folder = self._path_cls(self._folder)
        if not self._fs.exists(folder):
            return 0
        names = (x.getPath().getName() for x in self._fs.listStatus(folder))
        ends = (x.removeprefix(f"{self._name}.") for x in names if x.startswith(f"{self._name}."))
        return max((int(x) for x in ends if x.isdigit()), default=0)

    def _file(self, number: int):
        return self._path_cls(f"{self._folder}/{self._name}.{number:012d}")

    def read(self) -> str | None:
        number = self._latest()
        if not number:
            return None
        stream = self._fs.open(self._file(number))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
            return line.strip() if line else None
        finally:
            stream.close()

    def write(self, value: str) -> None:
        final = self._file(self._latest() + 1)
        tmp = self._path_cls(f"{self._folder}/{self._name}.{value}.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray((value + "\n").encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not publish {value} in {self._folder}")
        if self._written is not None:  # superseded, and made by this object
            self._fs.delete(self._written, False)
        self._written = final
