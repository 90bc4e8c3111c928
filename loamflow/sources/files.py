"""Small-file I/O and directory listing on any file system that Spark is configured for."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, *parts: str):
        return self._hadoop_path("/".join((self.path, *parts)))

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at())

    def has(self, *parts: str) -> bool:
        """Return whether the given path exists, relative to this directory."""
        return self._fs.exists(self._at(*parts))

    def children(self, *parts: str) -> list[str]:
        """Return the sorted entry names in this directory or a subdirectory, or an empty list if it is missing."""
        if not self.has(*parts):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(*parts))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        staging_name = _generate_staging_name()
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._reveal(staging_name, name)

    def create_folder(self, name: str, write: Callable[[str], None]) -> None:
        """Create a directory atomically. ``write`` is called with a staging path to populate."""
        staging_name = _generate_staging_name()
        write(f"{self.path}/{staging_name}")
        self._reveal(staging_name, name)

    def _reveal(self, staging_name: str, name: str) -> None:
        if self.has(name) or not self._fs.rename(
            self._at(staging_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")


def _generate_staging_name() -> str:
    """Generate a unique hidden name that Spark readers ignore."""
    return f".draft-{uuid.uuid4().hex}"


class TemporaryFolder(Folder):
    """A uniquely named temporary directory under ``parent``.

    It is deleted when the ``with`` block exits, or otherwise on application shutdown.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._at()
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def keep(self, name: str, path: str) -> None:
        """Move a subdirectory to an unused ``path`` on the same file system so that it survives cleanup."""
        target = self._hadoop_path(path)
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise OSError(f"Could not move {self.path}/{name} to {path}")

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.cancelDeleteOnExit(self._made)
        self._fs.delete(self._made, True)
