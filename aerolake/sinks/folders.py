"""Write-once directories on any Hadoop-compatible file system.

Nothing is overwritten or deleted. New data goes to a new numbered directory, which is committed only once its
``_SUCCESS`` marker exists, so a failed write leaves existing data intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_VISIBLE_GLOB = "[^._]*"
# Format: <10-digit number>-<kind>-<random suffix>.
_NUMBERED_GLOB = f"{'[0-9]' * 10}-[a-z]*-{'[0-9a-f]' * 8}"


class Folder:
    """A Hadoop path wrapper with the file system operations used by the sinks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know Spark's default file system."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self, pattern: str = _VISIBLE_GLOB) -> Iterator[str]:
        """Lazily yield the entry names matching a glob pattern, in descending order.

        A missing directory yields nothing; any other error is raised.
        """
        return (entry.getPath().getName() for entry in reversed(self._matches(pattern)))

    def count(self, pattern: str = _VISIBLE_GLOB) -> int:
        """Count the entries that :meth:`names` would yield, without fetching their names."""
        return len(self._matches(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        with closing(self._files.open(self._path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        temp_path = self._path.getParent().suffix(
            f"/.{self.name}-{uuid.uuid4().hex[:8]}"
        )
        with closing(self._files.create(temp_path, False)) as output_stream:
            output_stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self.path}")

    def is_complete(self) -> bool:
        return self._files.exists(self._path.suffix(f"/{_SUCCESS_MARKER}"))

    def mark_complete(self) -> None:
        """Create the ``_SUCCESS`` marker, unless Spark's committer has already written it."""
        self._files.createNewFile(self._path.suffix(f"/{_SUCCESS_MARKER}"))

    def write_parquet(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as Parquet to this directory, which must not already exist, and mark it complete."""
        df.write.partitionBy(*partition_by).parquet(self.path)
        self.mark_complete()

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or []


class NumberedFolder(NamedTuple):
    """A committed directory in a :class:`FolderSeries`."""

    number: int
    kind: str
    path: str


class FolderSeries:
    """Numbered directories under a common root. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)

    def newest_first(self) -> Iterator[NumberedFolder]:
        """Yield the committed directories in descending order of number, then kind."""
        for name in self.root.names(_NUMBERED_GLOB):
            folder, (number, kind, _) = self.root / name, name.split("-")
            if folder.is_complete():
                yield NumberedFolder(int(number), kind, folder.path)

    def newest(self) -> NumberedFolder | None:
        return next(self.newest_first(), None)

    def holds_other_files(self) -> bool:
        """Return whether the root is a file or contains visible entries that are not part of a series."""
        return self.root.is_file() or self.root.count() > self.root.count(
            _NUMBERED_GLOB
        )

    def attempt(self, kind: str, number: int) -> Folder:
        """Return a unique directory for a write attempt, isolated from the partial output of other attempts."""
        return self.root / f"{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"

    def next_version(self) -> Folder:
        """Return a unique directory that becomes the latest version once committed."""
        latest = self.newest()
        return self.attempt("version", latest.number + 1 if latest else 1)
