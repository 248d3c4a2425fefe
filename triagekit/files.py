"""Directory operations on any Hadoop-compatible file system: HDFS, cloud storage or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._make_path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}" if name else self.location

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names visible to Spark, or an empty list if the directory is missing."""
        if not self.exists(name):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path(name))
        )
        # Concatenate in the JVM, because fetching thousands of entries individually over Py4J takes seconds.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        entries = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._path(name))

    def first_touched(self, name: str) -> int:
        """Create the marker file ``name`` if missing and return its modification time in epoch milliseconds."""
        self._files.createNewFile(self._path(name))
        return self._files.getFileStatus(self._path(name)).getModificationTime()

    def modified_millis(self, uri: str) -> int:
        """Return the modification time of a file on this file system, in epoch milliseconds."""
        return self._files.getFileStatus(
            self._make_path(self._java("java.net.URI")(uri))
        ).getModificationTime()

    def publish(self, staging_dir: str, name: str) -> None:
        """Commit a staging directory to ``name`` with a single rename. Never overwrites an existing target."""
        target = self._path(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(staging_dir), target
        ):
            raise OSError(
                f"could not publish {self.child(name)}; is another job writing to this table?"
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new hidden staging directory and delete it recursively on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._files.delete(self._path(name), True)

    def _path(self, name: str):
        return self._make_path(self.child(name))
