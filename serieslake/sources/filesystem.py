"""Directory operations not covered by the DataFrame API, for any storage configured in Spark."""

import copy
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, file streams skip files more than a week older than the latest file seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_PARALLEL_CHECKS = 16


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._location.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._location = f"{self.path}/{name}", self._location.suffix(
            f"/{name}"
        )
        return child

    def exists(self) -> bool:
        return self._storage.exists(self._location)

    def existing(self, names: Sequence[str]) -> list[str]:
        """Return the relative paths in ``names`` that exist under this directory."""
        children = [self / name for name in names]
        with ThreadPoolExecutor(_PARALLEL_CHECKS) as pool:
            exists_flags = list(pool.map(Folder.exists, children))
        return [name for name, exists in zip(names, exists_flags) if exists]

    def names(self) -> Iterator[str]:
        """List the names of this directory's direct children, or nothing if it does not exist."""
        entries = self._storage.listStatus(self._location) if self.exists() else []
        return (entry.getPath().getName() for entry in entries)

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._storage.makeQualified(self._location).toString()

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._storage.create(self._location).close()

    @contextmanager
    def work_folder(self, marker: str) -> Iterator["Folder"]:
        """Yield a new working subdirectory that is deleted on success and retained on failure.

        The ``marker`` file is deleted first, so a partially deleted directory never looks complete.
        """
        work_dir = self / uuid.uuid4().hex
        self._storage.mkdirs(work_dir._location)
        yield work_dir
        self._storage.delete((work_dir / marker)._location, False)
        self._storage.delete(work_dir._location, True)
