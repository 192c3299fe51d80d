"""Directory operations on any file system accessible to Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for a directory, which need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._files.exists(self._child(relative_path))

    def names(self, subdir: str = "") -> list[str]:
        """List the entry names in this directory or in ``subdir``, non-recursively."""
        path = self._child(subdir)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]

    def size(self, relative_path: str = "") -> int:
        """Return the total size in bytes of the file or directory tree at ``relative_path``."""
        return self._files.getContentSummary(self._child(relative_path)).getLength()

    def touch(self, relative_path: str) -> None:
        """Create an empty file at ``relative_path`` if it doesn't exist."""
        self._files.createNewFile(self._child(relative_path))

    def move(self, src: str, dst: str) -> None:
        """Move a file or directory between relative paths. ``dst`` must not exist."""
        self._files.mkdirs(self._child(dst).getParent())
        if self.holds(dst) or not self._files.rename(
            self._child(src), self._child(dst)
        ):
            raise OSError(f"Could not move {src} to {dst} in {self.path}")

    def _child(self, relative_path: str):
        return (
            self._make_path(self._path, f"./{relative_path}")
            if relative_path
            else self._path
        )
