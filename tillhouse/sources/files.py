"""Access to small control files through Spark's configured Hadoop file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the directory itself if no name is given."""
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in the directory or ``subfolder``; empty if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._entry(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._entry(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Callers should only delete entries they wrote."""
        self._files.delete(self._entry(name), True)
