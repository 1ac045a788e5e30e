"""Read and write small files on the file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the directory or, if omitted, whether the directory itself exists."""
        return self._file_system.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the non-hidden entries of the directory, or of ``subdir``, sorted by name."""
        if not self.has(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._child(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> bytes:
        """Read the contents of a file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a hidden temporary file and then renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The target may be in a subdirectory and must not already exist."""
        target = self._child(new_name)
        self._file_system.mkdirs(target.getParent())
        if self.has(new_name) or not self._file_system.rename(
            self._child(name), target
        ):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )
