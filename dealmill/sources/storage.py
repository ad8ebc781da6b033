"""Directory operations on any Hadoop-compatible file system, resolved from the path."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def new_write_id() -> str:
    """Generate a unique write ID."""
    return uuid.uuid4().hex


class Storage:
    """Publishes directories atomically and deletes only those this instance created."""

    def __init__(self, spark: SparkSession):
        self._apache = spark._jvm.org.apache
        self._path_class = self._apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        self._made: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if ``path`` is a directory, a glob or missing."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None
        )

    def move(self, path: str, folder: str) -> None:
        """Atomically move a file into ``folder``."""
        fs, source = self._locate(path)
        if not fs.rename(source, self._path_class(folder, source.getName())):
            raise OSError(f"Could not move {path} to {folder}")

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to ``folder``."""
        fs, hadoop_path = self._locate(folder)
        prefix = f"{fs.makeQualified(hadoop_path).toString()}/"
        statuses = fs.globStatus(self._path_class(prefix + pattern))
        # Fetching one '{path,path}' string from the JVM is much faster than a Py4J call per path.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{prefix}")[1:])

    def publish(self, folder: str, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a hidden staging directory, then rename it to ``folder``.

        Readers never see a partial write. If ``folder`` already exists, an earlier attempt
        succeeded and this is a no-op, so the write can safely be retried after a crash.
        """
        fs, target = self._locate(folder)
        if fs.exists(target):
            return
        staging_dir = f"{posixpath.dirname(folder)}/_staging-{new_write_id()}"
        write_fn(staging_dir)
        if fs.exists(target) or not fs.rename(self._path_class(staging_dir), target):
            raise OSError(f"Could not publish {folder}; is another job writing there?")
        self._made.add(folder)

    def append(
        self, folder: str, write_id: str | None, write_fn: Callable[[str], object]
    ) -> str:
        """Add a write to an append-only directory, at most once per ID, and return its path."""
        path = f"{folder}/write={write_id or new_write_id()}"
        self.publish(path, write_fn)
        return path

    def withdraw(self, folder: str) -> None:
        """Delete ``folder`` if this instance created it; otherwise do nothing."""
        if folder in self._made:
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def make_temporary(self, folder: str) -> None:
        """Create ``folder``, which must not exist yet, and delete it on application exit."""
        fs, hadoop_path = self._locate(folder)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create a new folder at {folder}")
        fs.deleteOnExit(hadoop_path)
        self._made.add(folder)
