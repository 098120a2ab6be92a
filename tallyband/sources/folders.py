"""List, move and create marker files through the Spark session's Hadoop FileSystem API."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Methods take paths relative to it and never delete data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, subdir: str, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.path}/{subdir}")
        return (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._resolve("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._resolve(name))

    def entries(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in ``subdir``, excluding those that Spark's readers treat as hidden."""
        if not self.exists(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(subdir))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def count(self, subdir: str) -> int:
        """Count the :meth:`entries` in ``subdir`` without fetching their names."""
        return len(self._matches(subdir, "[^_.]*"))

    def find(self, subdir: str, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to ``subdir``."""
        paths = (
            status.getPath().toString() for status in self._matches(subdir, pattern)
        )
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        self._files.createNewFile(self._resolve(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._resolve(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(name), target
        ):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")


class Ledger:
    """Tracks completed job steps with one marker file each, written only after the step's output is committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def __contains__(self, step: object) -> bool:
        return self._folder.exists(str(step))

    def finished(self) -> list[str]:
        """Return the names of all completed steps."""
        return self._folder.entries()

    def record(self, *steps: object) -> None:
        """Mark ``steps`` as completed."""
        for step in steps:
            self._folder.mark(str(step))
