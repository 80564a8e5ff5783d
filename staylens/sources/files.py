"""File operations missing from the DataFrame API, using Spark's configured Hadoop file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory in local, HDFS or object storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self._files.exists(self._at(name)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex[:8]}.unfinished"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        self._files.mkdirs(self._at(target).getParent())
        if self._files.exists(self._at(target)) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"cannot rename {source} to {target} in {self.path}")
