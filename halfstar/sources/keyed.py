"""A table with one row per key, whose upsert cost scales with the change rather than the table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from halfstar.sources.store import ROW_VERSION, VersionedTable, null_safe_filter_join


class UpsertTable:
    """A merge-on-read table: upserts append only the changed rows, and reads return the latest row per key.

    After ``compact_after`` upserts the table is compacted into a single snapshot. Keys may be null.
    """

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], compact_after: int = 32
    ):
        self.stored = table
        self.keys = list(keys)
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.stored.exists()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self.stored.replace(self._stamped(df))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows by key. ``df`` must have one row per key."""
        self.stored.append(self._stamped(df), batch_id)
        if len(self.stored.folders()) > self.compact_after:
            self.replace(self.read())

    def add(self, totals_df: DataFrame, batch_id: int) -> None:
        """Add ``totals_df`` (one row per key) to the stored totals by summing every non-key column."""
        if self.exists():
            sum_exprs = [
                F.sum(name).alias(name)
                for name in totals_df.columns
                if name not in self.keys
            ]
            totals_df = (
                self.rows_for(totals_df)
                .unionByName(totals_df)
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
        self.upsert(totals_df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.stored.read()

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``, which must have one row per key."""
        return null_safe_filter_join(self.read(), keys_df, self.keys, "left_semi")

    def _stamped(self, df: DataFrame) -> DataFrame:
        """Add the row version column, with the key names in its metadata so readers need not know them."""
        return df.select(
            "*",
            lit(self.stored.version()).alias(ROW_VERSION, metadata={"keys": self.keys}),
        )
