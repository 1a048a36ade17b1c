"""Tables that a job replaces or merges into while others read them.

Spark cannot overwrite a folder it is reading from, so each commit writes a
new numbered folder, which Spark's ``_SUCCESS`` file marks as complete. A
failed commit stays invisible, and a rerun of the same commit gives an equal
table.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.sinks import delete_path, list_dirs, path_exists, size_of

# How long a folder stays after a later commit replaced it, for readers that still use it.
KEEP_SECONDS = 3600.0

# Folders this process wrote, each with the time at which it was replaced. Only these may be removed.
_WRITTEN: dict[str, float | None] = {}


class StateTable:
    """The newest whole version (``v=<n>``) and the changes appended since (``change=<n>``).

    ``merge`` writes no more than the batch it is given. Readers put the whole
    version and its changes together with ``combine``, which gets all their rows
    and returns one per key. It must give the same result in any order and when
    a change comes twice, as happens when a batch is replayed. When there are more
    than ``compact_after`` parts, the newest are combined into one
    (``merged=<n>-<first part it replaces>``), together with older ones up to twice
    their size. A row is therefore rewritten only when its part grows by half, and a
    large table is not rewritten for the sake of small batches. One writer per table
    is assumed.
    """

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame] | None = None,
                 compact_after: int = 20, keep_seconds: float = KEEP_SECONDS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.combine = combine
        self.compact_after = compact_after
        self.keep_seconds = keep_seconds

    def _folders(self) -> list[tuple[int, int, str]]:
        """Number, first number replaced and name of every folder, unfinished ones included, in order."""
        found = []
        for name in list_dirs(self.spark, self.path):
            if m := re.fullmatch(r"(v|change|merged)=(\d+)(?:-(\d+))?", name):
                number = int(m[2])
                found.append((number, {"v": 0, "change": number}.get(m[1], int(m[3] or 0)), name))
        return sorted(found)

    def _complete(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def versions(self) -> list[int]:
        """Numbers of the whole versions present."""
        return [n for n, _, name in self._folders() if name.startswith("v=") and self._complete(name)]

    def _current(self) -> list[tuple[int, str]]:
        """First number covered and name of the folders that make up the current table, oldest first."""
        found: list[tuple[int, str]] = []
        replaced_from = None
        for number, first, name in reversed(self._folders()):
            if (replaced_from is None or number < replaced_from) and self._complete(name):
                found.append((first, name))
                replaced_from = first
        return found[::-1]

    def parts(self) -> list[str]:
        """Folders that make up the current table."""
        return [f"{self.path}/{name}" for _, name in self._current()]

    def rows(self) -> DataFrame | None:
        """The rows of all parts, not yet combined, or None for an empty table.

        Whoever needs a few keys only can select them here, before calling ``combine``.
        """
        parts = self.parts()
        return self.spark.read.parquet(*parts) if parts else None

    def read(self) -> DataFrame | None:
        """The current rows, or None for an empty table."""
        parts = self.parts()
        if not parts:
            return None
        rows = self.spark.read.parquet(*parts)
        return self.combine(rows) if len(parts) > 1 else rows

    def _next_number(self) -> int:
        return max((n for n, _, _ in self._folders()), default=-1) + 1

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        _WRITTEN[path] = None
        return path

    def _remove_replaced(self) -> None:
        """Remove folders written here that were replaced long enough ago."""
        now, current = time.monotonic(), set(self.parts())
        for _, _, name in self._folders():
            path = f"{self.path}/{name}"
            if path in _WRITTEN and path not in current:
                _WRITTEN[path] = replaced = _WRITTEN[path] or now
                if now - replaced >= self.keep_seconds:
                    delete_path(self.spark, path)
                    del _WRITTEN[path]

    def commit(self, df: DataFrame) -> int:
        """Replace the table by ``df``; returns the version number."""
        number = self._next_number()
        self._write(df, f"v={number}")
        self._remove_replaced()
        return number

    def merge(self, batch: DataFrame) -> DataFrame:
        """Append ``batch``, which has the table's columns and one row per key; returns it as stored."""
        stored = self.spark.read.schema(batch.schema).parquet(self._write(batch, f"change={self._next_number()}"))
        if len(self._current()) > self.compact_after:
            self._compact()
        return stored

    def _compact(self) -> None:
        """Combine the two newest parts, and older ones as long as these are at most twice as large as all newer ones."""
        parts = self._current()
        sizes = [size_of(self.spark, f"{self.path}/{name}") for _, name in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        rows = self.combine(self.spark.read.parquet(*[f"{self.path}/{name}" for _, name in parts[start:]]))
        number = self._next_number()
        self._write(rows, f"merged={number}-{parts[start][0]}" if start else f"v={number}")
        self._remove_replaced()
