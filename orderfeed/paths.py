"""Access small files and directories on the file system configured for the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system. Intended for metadata only, not row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self._spark, self._text.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller created."""
        self._system.delete(self._path, True)

    def count(self, pattern: str) -> int:
        """Count the matching paths under this directory without fetching them from the JVM."""
        return len(self._system.globStatus((self / pattern)._path) or ())

    def glob(self, pattern: str) -> dict[str, int]:
        """Return the matching relative paths mapped to their modification times in milliseconds."""
        depth = pattern.count("/") + 1
        return {
            "/".join(
                status.getPath().toString().split("/")[-depth:]
            ): status.getModificationTime()
            for status in self._system.globStatus((self / pattern)._path) or ()
        }

    def set_modified(self, epoch_ms: int) -> None:
        self._system.setTimes(self._path, epoch_ms, -1)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_draft(self) -> SharedPath:
        """Return a unique temporary child path that readers ignore until it is published."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: SharedPath) -> bool:
        """Atomically rename this directory to ``target``. Return False if another writer created it first."""
        if target.exists():
            return False
        if not self._system.rename(self._path, target._path):
            if target.exists():
                return False
            raise OSError(f"Could not rename {self} to {target}")
        # If the target was created after the check above, Hadoop moves the source inside it.
        return not (target / self.name).exists()
