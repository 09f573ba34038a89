"""Minimal Hadoop FileSystem wrapper for any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Only deletes entries it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def uri(self) -> str:
        """Return the fully qualified URI, for use outside the JVM."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file atomically. The file must not already exist."""
        if self._fs.exists(self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")
        self._made.add(name)

    def new_name(self, prefix: str) -> str:
        """Generate and register a subdirectory name that is unique across runs."""
        name = f"{prefix}-{uuid4().hex}"
        self._made.add(name)
        return name

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def discard(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self._made:
            self._fs.delete(self._child(name), True)
            self._made.remove(name)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
