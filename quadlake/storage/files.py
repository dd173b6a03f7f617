"""Utilities for folders and small text files on any file system Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder at any Spark-supported path, such as ``hdfs://...`` or ``/mnt/lake``."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self.location = location
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising `FileExistsError` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.location}/{name} was written by another run")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/quadlake-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Immediately delete the folder created by this instance."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
