"""A versioned Parquet table that can be replaced while it is being read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake.sinks.folders import FolderSeries
from aerolake.sinks.table import Table


class ParquetTable(Table):
    """A table stored as one plain Parquet directory per version. Reads use the latest committed version.

    Appends write to the current version, and replacements create a new one. Parquet data written directly to
    ``path`` by another tool can be read and appended to, but not replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, schema)
        self.path, self.partition_by = path, partition_by
        self._versions = FolderSeries(spark, path)

    def location(self) -> str | None:
        """Return the data directory for external Parquet readers, or None if the table does not exist."""
        if latest := self._versions.newest():
            return latest.path
        return self.path if self._versions.holds_other_files() else None

    def superseded(self) -> list[str]:
        """Return the directories of earlier versions, newest first. A retention policy may delete them."""
        return [version.path for version in self._versions.newest_first()][1:]

    def exists(self) -> bool:
        return self.location() is not None

    def read(self) -> DataFrame:
        location = self.location()
        if location is None:
            return self._no_rows()
        df = self.spark.read.schema(self.schema).parquet(location)
        return df.select(*self.schema.names) if self.partition_by else df

    def snapshot(self) -> DataFrame:
        # A DataFrame's file listing is fixed at creation, and the files are immutable.
        return self.read()

    def append(self, df: DataFrame) -> None:
        location = self.location()
        if location is None:
            self.replace(df)
        else:
            df.selectExpr(*self.schema.names).write.partitionBy(
                *self.partition_by
            ).mode("append").parquet(location)

    def replace(self, df: DataFrame) -> None:
        if self._versions.holds_other_files():
            raise ValueError(
                f"{self.path} is not a versioned table; copy it into one with write_table first"
            )
        self._versions.next_version().write_parquet(
            df.selectExpr(*self.schema.names), self.partition_by
        )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> ParquetTable:
    """Create or replace the table at ``path`` with the contents of ``df``."""
    table = ParquetTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table
