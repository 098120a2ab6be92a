"""File system access from executor tasks.

Spark's built-in readers ignore names starting with ``_`` or ``.``, skip empty files and cannot read byte ranges.
Tasks therefore use PyArrow file systems for shared mounts, HDFS, S3, Google Cloud Storage and Azure.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from tallyband.sources.folders import Folder

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by a fully qualified URI that resolves identically on every node."""

    uri: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Location":
        """Resolve ``path`` against the session's default file system."""
        return cls(Folder(spark, path).uri())

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the path within it."""
        scheme = urlsplit(self.uri).scheme
        filesystem, path = fs.FileSystem.from_uri(
            ARROW_SCHEMES.get(scheme, scheme) + self.uri.removeprefix(scheme)
        )
        return filesystem, path.rstrip("/")
