"""Hadoop file system operations that Spark's readers and writers don't provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> Iterator[str]:
        """Yield the paths that match a Hadoop glob pattern."""
        for status in self._files.globStatus(self._path(pattern)) or ():
            yield status.getPath().toString()

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, suitable for comparing paths."""
        return self._files.makeQualified(self._path(path)).toString()

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small text file. The path must not exist."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a folder to ``target``, which must not exist."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"{source} can't be moved to {target}")

    @contextmanager
    def marker(self, path: str) -> Iterator[None]:
        """Create a marker file and delete it on exit. It is kept if the block raises."""
        self.write_text(path)
        yield
        self._files.delete(self._path(path), False)

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` and delete it on exit. It is kept if the block raises."""
        folder = f"{parent}/{uuid4().hex}"
        self._files.mkdirs(self._path(folder))
        yield folder
        self._files.delete(self._path(folder), True)
