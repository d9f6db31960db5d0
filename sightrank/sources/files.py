"""Small operations on files through Spark's own access to its stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """The few operations on files that stored tables need, on whatever store a path lies in."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self._read = sc._jvm.org.apache.commons.io.IOUtils.toString

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Names of what lies in ``folder``; none if it doesn't exist."""
        path = self._path(folder)
        return [x.getPath().getName() for x in self._system.listStatus(path)] if self._system.exists(path) else []

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def delete(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def write(self, path: str, text: str) -> None:
        out = self._system.create(self._path(path), True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._read(stream, "UTF-8")
        finally:
            stream.close()
