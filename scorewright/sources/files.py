"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def stamp(self, path: str) -> str:
        """Return a fingerprint (file count, size, modification time) to detect a rewritten path."""
        hadoop_path = self._path(path)
        summary = self._system.getContentSummary(hadoop_path)
        modified_at = self._system.getFileStatus(hadoop_path).getModificationTime()
        return f"{summary.getFileCount()}/{summary.getLength()}/{modified_at}"

    def parquet_rows(self, path: str) -> int:
        """Read the row count from the footer of a Parquet file. ``path`` must be a URI."""
        input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(
            self._path(getattr(self._jvm, "java.net.URI")(path)), self._system.getConf()
        )
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. ``target`` must not already exist."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), target_path
        ):
            raise FileExistsError(target)

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def create_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted when Spark exits. ``path`` must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        folder = self._system.makeQualified(self._path(path))
        self._system.mkdirs(folder)
        self._system.deleteOnExit(folder)
