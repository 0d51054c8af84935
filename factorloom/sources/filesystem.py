"""Small-file operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        entries = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def make_folder(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._path)

    def create(self, text: str = "") -> None:
        """Write a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this path to `target` on the same file system. Fails if `target` already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.absolute()} to {target.absolute()}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
