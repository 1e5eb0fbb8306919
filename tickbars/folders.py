"""Directory operations on any Spark-writable file system: local disks, HDFS and object stores."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
# Resolve by fully qualified name: chained attribute access would search the classpath at each step.
_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, _PATH_CLASS)
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def size(self) -> int:
        """Total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    @property
    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    @property
    def is_committed(self) -> bool:
        return self._files.exists(self._path_type(self._path, _COMMIT_MARKER))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def commit_to(self, path: str) -> None:
        """Rename this fully written folder to ``path`` and write a commit marker there.

        Object stores rename file by file. If the rename is interrupted, call this again to finish.
        """
        target = self._path_type(path)
        if self._files.exists(target):
            folders = (self._path, target)
            moves = [
                [self._path_type(folder, name) for folder in folders]
                for name in self.names()
            ]
        else:
            self._files.mkdirs(target.getParent())
            moves = [[self._path, target]]
        for source, destination in moves:
            if not self._files.exists(destination) and not self._files.rename(
                source, destination
            ):
                raise OSError(f"could not put {destination.toString()} in place")
        self._files.createNewFile(self._path_type(target, _COMMIT_MARKER))

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new, uniquely named subfolder; delete only that subfolder on exit."""
        temp_path = self._path_type(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)

    def mark(self, name: str) -> None:
        """Create an empty marker file with the given name."""
        self._files.createNewFile(self._path_type(self._path, name))
