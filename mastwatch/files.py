"""File utilities for any file system that Spark can access."""

import threading
import uuid

from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on a Hadoop-compatible file system. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._claimed: set[str] = set()
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._system.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._resolve(pattern)) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last direct child that matches a glob pattern, or None."""
        sorted_statuses = self._system.globStatus(self._resolve(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def set_modified(self, name: str, seconds: int) -> None:
        """Set a file's modification time, in seconds since the epoch."""
        self._system.setTimes(self._resolve(name), 1000 * seconds, -1)

    def create(self, name: str = "") -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically; raise ``FileExistsError`` if it exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename without overwriting; raise ``FileExistsError`` if the target exists."""
        source = self._resolve(name)
        target = self._resolve(new_name)
        with _RENAME_LOCK:
            if not self._system.exists(target) and self._system.rename(source, target):
                return
        error_type = FileExistsError if self._system.exists(target) else OSError
        raise error_type(f"cannot rename {name} to {new_name} in {self.path}")

    def claim(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._claimed.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a subdirectory this instance owns, or a path within it. Reject any other path."""
        self._system.delete(self._own(name), True)
        self._claimed.discard(name)

    def discard_at_exit(self, name: str) -> None:
        """Like :meth:`discard`, but deferred until the application exits."""
        self._system.deleteOnExit(self._own(name))

    def _own(self, name: str):
        top_dir, *subpath_parts = name.split("/")
        if top_dir not in self._claimed or ".." in subpath_parts:
            raise PermissionError(f"{name} in {self.path} was not written by this run")
        return self._resolve(name)

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")
