"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Streaming file source options. By default, Spark ignores files more than a week older than the newest one.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Folder:
    """A path accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._location)

    def require(self) -> str:
        """Return the path, which may be a glob, or raise FileNotFoundError if nothing matches it."""
        if not self._system.globStatus(self._location):
            raise FileNotFoundError(f"No such source: {self.path}")
        return self.path

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file, or raise FileExistsError if it already exists."""
        temp_path = self._hadoop_path(self._location, f"_draft-{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._location, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class OwnedPath(Folder):
    """A file or folder created by this run at a previously unused path. No other paths are ever deleted."""

    def remove(self) -> None:
        """Delete the path recursively."""
        self._system.delete(self._location, True)


class TemporaryFolder(OwnedPath):
    """A uniquely named temporary folder, deleted when Spark exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/heatledger-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        super().remove()
        self._system.cancelDeleteOnExit(self._location)
