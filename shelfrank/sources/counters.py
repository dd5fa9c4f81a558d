"""Incrementally updated counters in a persisted table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.table_set import TableSet

MAX_UNMERGED_ADDITIONS = 30


@dataclass(frozen=True)
class CounterTable:
    """A table in which every column other than ``keys`` is a count.

    Each update appends a delta with one row per key, so its cost does not grow with the table. Deltas are summed
    on read. Each file is sorted by key so that lookups can skip the Parquet pages of other keys.
    """

    table: str
    keys: tuple[str, ...]

    def reset(self, tables: TableSet, counts: DataFrame) -> None:
        """Replace the table's contents with ``counts``."""
        tables.replace(self.table, counts.sortWithinPartitions(*self.keys))

    def add(self, tables: TableSet, counts: DataFrame) -> None:
        """Append count deltas, which may be negative, and compact the table once too many accumulate."""
        tables.append(self.table, counts.sortWithinPartitions(*self.keys))
        if len(tables.folders(self.table)) > MAX_UNMERGED_ADDITIONS:
            self.reset(tables, self.read(tables))

    def read(self, tables: TableSet) -> DataFrame:
        """Return the total counts, one row per key."""
        counts = tables.read(self.table)
        if len(tables.folders(self.table)) == 1:
            return counts
        sums = (
            F.sum(column).alias(column)
            for column in counts.columns
            if column not in self.keys
        )
        return counts.groupBy(*self.keys).agg(*sums)
