"""A lightweight durable state store for a single writer and concurrent readers."""

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession

from aerolake.sinks.folders import Folder


class Journal:
    """An append-only log of states, each written atomically as a JSON object in a numbered file.

    Entry numbers are contiguous, so the latest is found by exponential search. The directory is never listed,
    which keeps state access cheap even for long-running jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder, self._known = Folder(spark, path), 0

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        return next(self.newest_first(), {})

    def newest_first(self) -> Iterator[dict]:
        """Lazily yield all states, newest first."""
        return (
            json.loads(self._entry(number).read_text())
            for number in range(self._count(), 0, -1)
        )

    def write(self, state: dict) -> None:
        """Append ``state`` as the latest entry."""
        self._entry(self._count() + 1).write_text(json.dumps(state))

    def _count(self) -> int:
        step = 1
        while self._entry(self._known + step).exists():
            self._known, step = self._known + step, 2 * step
        while step := step // 2:
            if self._entry(self._known + step).exists():
                self._known += step
        return self._known

    def _entry(self, number: int) -> Folder:
        return self._folder / f"{number:010d}.json"
