"""Read and write small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(str(path))
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on one the caller has just created under a new name."""
        self._fs.delete(self._path, True)

    def names(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size_and_time(self) -> tuple[int, int]:
        status = self._fs.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f"{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
