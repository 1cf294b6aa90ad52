"""A Parquet table hash-bucketed by key, so a small batch reads and rewrites only the affected buckets."""

from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from aerolake.operators.joins import anti_join
from aerolake.sinks.folders import FolderSeries
from aerolake.sinks.journal import Journal
from aerolake.sinks.table import Table

ROWS_PER_BUCKET = 1_000_000
_MAX_PARTS_PER_BUCKET = 32


class _BucketPart(NamedTuple):
    """A directory of Parquet files belonging to a single bucket."""

    bucket: int
    name: str
    rows: int


class BucketedTable(Table):
    """A table bucketed by ``key``, stored as plain Parquet directories tracked by a manifest.

    Each change writes new directories and then commits a new manifest, so it is atomic for readers. The bucket
    count doubles whenever the average bucket size exceeds ``rows_per_bucket``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        super().__init__(spark, schema)
        self.path = path
        self.key = key
        self.rows_per_bucket = rows_per_bucket
        self._folders = FolderSeries(spark, f"{path}/parts")
        self._manifest = Journal(spark, f"{path}/_manifest")

    def locations(self) -> list[str]:
        """Return the data directories for external Parquet readers. They contain only the table's columns."""
        return self._paths(self._layout()[1])

    def exists(self) -> bool:
        return bool(self._manifest.read())

    def read(self) -> DataFrame:
        return self._open(self._layout()[1])

    def snapshot(self) -> DataFrame:
        # A DataFrame's file listing is fixed at creation, and the files are immutable.
        return self.read()

    def count(self) -> int:
        return sum(part.rows for part in self._layout()[1])

    def read_near(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        num_buckets, parts = self._layout()
        affected_buckets = self._touched(batch_df, keys, num_buckets)
        return self._open([part for part in parts if part.bucket in affected_buckets])

    def append(self, df: DataFrame) -> None:
        num_buckets, parts = self._layout()
        self._publish(num_buckets, parts + self._write(df, num_buckets))

    def replace(self, df: DataFrame) -> None:
        num_buckets, _ = self._layout()
        self._publish(num_buckets, self._write(df, num_buckets))

    def reset(self) -> None:
        self._publish(self._layout()[0], [])

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        num_buckets, parts = self._layout()
        affected_buckets = self._touched(df, keys, num_buckets)
        unmatched_df = anti_join(
            self._open([part for part in parts if part.bucket in affected_buckets]),
            df,
            keys,
        )
        rewritten_parts = self._write(
            unmatched_df.union(df.select(*self.schema.names)), num_buckets
        )
        self._publish(
            num_buckets,
            [part for part in parts if part.bucket not in affected_buckets]
            + rewritten_parts,
        )

    def _layout(self) -> tuple[int, list[_BucketPart]]:
        manifest = self._manifest.read()
        if manifest.get("key", self.key) != self.key:
            raise ValueError(
                f"{self.path} is laid out by {manifest['key']}, not by {self.key}"
            )
        return manifest.get("buckets", 1), [
            _BucketPart(*part) for part in manifest.get("parts", [])
        ]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(F.hash(self.key), num_buckets).alias("bucket")

    def _touched(
        self, batch_df: DataFrame, keys: Sequence[str], num_buckets: int
    ) -> Collection[int]:
        if num_buckets == 1 or self.key not in keys:
            return range(num_buckets)
        return {
            row["bucket"]
            for row in batch_df.select(self._bucket(num_buckets)).distinct().collect()
        }

    def _write(self, df: DataFrame, num_buckets: int) -> list[_BucketPart]:
        folder = self._folders.attempt("buckets", num_buckets)
        bucketed_df = df.select(*self.schema.names, self._bucket(num_buckets))
        folder.write_parquet(
            bucketed_df.hint("rebalance", "bucket") if num_buckets > 1 else bucketed_df,
            ["bucket"],
        )
        row_counts = (
            self.spark.read.schema("bucket int")
            .parquet(folder.path)
            .groupBy("bucket")
            .count()
            .collect()
        )
        return [
            _BucketPart(bucket, f"{folder.name}/bucket={bucket}", row_count)
            for bucket, row_count in row_counts
        ]

    def _publish(self, num_buckets: int, parts: list[_BucketPart]) -> None:
        """Commit ``parts`` to the manifest, first rebucketing and compacting fragmented buckets as needed."""
        total_rows = sum(part.rows for part in parts)
        if total_rows > num_buckets * self.rows_per_bucket:
            num_buckets = 2 ** ((total_rows - 1) // self.rows_per_bucket).bit_length()
            parts = self._write(self._open(parts), num_buckets)
        parts_per_bucket = Counter(part.bucket for part in parts)
        if parts_to_compact := [
            part
            for part in parts
            if parts_per_bucket[part.bucket] > _MAX_PARTS_PER_BUCKET
        ]:
            parts = [
                *set(parts) - set(parts_to_compact),
                *self._write(self._open(parts_to_compact), num_buckets),
            ]
        self._manifest.write(
            {"key": self.key, "buckets": num_buckets, "parts": sorted(parts)}
        )

    def _paths(self, parts: list[_BucketPart]) -> list[str]:
        return [f"{self._folders.root.path}/{part.name}" for part in parts]

    def _open(self, parts: list[_BucketPart]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*self._paths(parts))
            if parts
            else self._no_rows()
        )
