"""File and folder operations on any Hadoop-compatible file system."""

import itertools
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RUN_ID = uuid.uuid4().hex[:12]
_serial_numbers = itertools.count()
_created_files: set[str] = set()


def generate_unique_id() -> str:
    """Generate a unique ID from the UTC timestamp, the run ID and a sequence number."""
    return (
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{_RUN_ID}-{next(_serial_numbers)}"
    )


def is_from_current_run(name: str) -> bool:
    """Return whether a name or path contains an ID generated by this process."""
    return f"Z-{_RUN_ID}-" in name


class StoredPath:
    """A path to a file or folder that may or may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._text = spark, path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoredPath":
        return StoredPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, with special characters escaped."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List entry names, skipping hidden ones as Spark does. Return an empty list if the folder is missing."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the total size in bytes, including any nested files."""
        return self._system.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = StoredPath(
            self._spark, f"{self._text.rpartition('/')[0]}/_{generate_unique_id()}"
        )
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move(self)
        _created_files.add(self._text)

    def move(self, target: "StoredPath") -> None:
        """Rename to `target`, which must not exist. Also succeeds if another process just made the same move."""
        try:
            moved = not target.exists() and self._system.rename(
                self._path, target._path
            )
        except Py4JJavaError:
            if self.exists():
                raise
            moved = False
        if not moved and (self.exists() or not target.exists()):
            raise OSError(f"Could not move {self} to {target}.")

    def is_own(self) -> bool:
        """Return whether this run created the path, either via `create` or under one of its unique IDs."""
        return self._text in _created_files or is_from_current_run(self._text)

    def discard(self) -> None:
        """Delete a file or folder created by this run."""
        if not self.is_own():
            raise PermissionError(f"{self} was not made by this run.")
        self._system.delete(self._path, True)
        _created_files.discard(self._text)
