"""Common interface for file-based and database tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake.operators.frames import empty_frame
from aerolake.operators.joins import anti_join


class Table(ABC):
    """A table with a fixed schema and one writer at a time.

    A table that does not exist yet reads as empty. All other errors are raised, because treating an unreadable
    table as empty would cause a loader to write duplicates.
    """

    def __init__(self, spark: SparkSession, schema: StructType):
        self.spark, self.schema = spark, schema

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def snapshot(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from it. A failure leaves existing data intact."""

    def read_near(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read rows that may match ``batch_df`` on ``keys``. Scans the full table unless its layout allows pruning."""
        return self.read()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same ``keys``. ``df`` is evaluated more than once."""
        self.replace(
            anti_join(self.read(), df, keys).union(df.select(*self.schema.names))
        )

    def reset(self) -> None:
        """Replace the table with an empty one of the declared schema."""
        self.replace(self._no_rows())

    def count(self) -> int:
        """Return the table's row count."""
        return self.read().count()

    def _no_rows(self) -> DataFrame:
        return empty_frame(self.spark, self.schema)
