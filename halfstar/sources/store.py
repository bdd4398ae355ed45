"""Versioned tables with atomic commits, so failed or retried runs cannot corrupt job outputs.

Spark's overwrite mode deletes a table before writing the new one, so a failure in between leaves
nothing to read. Here every write goes to a new subdirectory and becomes visible only once an empty
marker file with the same name is created in ``_commits``::

    dev/_commits/00000001-snapshot-5be1c0de
    dev/00000001-snapshot-5be1c0de/part-*.parquet

The commit log is paged into ``_commits-1``, ``_commits-2``, etc. and read newest first, so a long log stays cheap.
Nothing is ever deleted; :meth:`VersionedTable.stale_folders` lists what a retention job may remove.
A table supports one writer at a time, and batch IDs must increase.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from halfstar.operators.lookup import with_key_counts
from halfstar.operators.sizing import will_broadcast
from halfstar.sources import files

# Version column of upsert tables. Its metadata holds the names of the key columns.
ROW_VERSION = "_version"
# Directory alongside a job's tables that records the published run IDs.
PUBLISHED_RUNS = "_published"

_SCHEMA_FILE = "_schema.json"
# Large tables with both columns are stored with their most frequent key values, saving a scan in each later join.
_RATING_KEYS = ("user_id", "item_id")
_COMMITS_PER_PAGE = 32


class _Commit(NamedTuple):
    name: str
    version: int
    is_snapshot: bool
    batch: int | None

    @classmethod
    def named(cls, name: str) -> _Commit:
        version, commit_type, _, *batch_parts = name.split("-")
        return cls(
            name,
            int(version),
            commit_type == "snapshot",
            int(batch_parts[-1]) if batch_parts else None,
        )


def get_latest_published_run(spark: SparkSession, output_dir: str) -> int | None:
    """Return the ID of the latest run published in ``output_dir``, or None if there is none."""
    return max(
        map(int, files.list_names(spark, f"{output_dir}/{PUBLISHED_RUNS}")),
        default=None,
    )


def null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    right_keys_df = right_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return left_df.join(
        right_keys_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


class VersionedTable:
    """A table consisting of its latest snapshot and all subsequent appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._source = {"format": file_format, **options}
        # Data directory created by this instance's most recent write.
        self.last_written: str | None = None

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return next((commit.version for commit in self._newest_commits()), 0)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch ID, or a later one, has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch

    def last_batch(self) -> int | None:
        """Return the batch ID of the latest commit that has one."""
        return next(
            (
                commit.batch
                for commit in self._newest_commits()
                if commit.batch is not None
            ),
            None,
        )

    def replace(
        self, df: DataFrame, partition_by: str | None = None, batch: int | None = None
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored rows."""
        return self._write(df, "snapshot", batch, partition_by)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Atomically append ``df``. The write is skipped if its batch ID was already committed."""
        if batch is None or not self.has_batch(batch):
            self._write(df, "append", batch)

    def read(self) -> DataFrame:
        """Read the current version, isolated from later writes. Upsert tables return the latest row per key."""
        data_dirs = self.folders()
        df = self._load(data_dirs)
        if ROW_VERSION not in df.columns or len(data_dirs) == 1:
            return df.drop(ROW_VERSION)
        keys = df.schema[ROW_VERSION].metadata["keys"]
        base_df = self._load(data_dirs[:1]).drop(ROW_VERSION)
        latest_row = max_by(struct(*base_df.columns), ROW_VERSION).alias("row")
        updates_df = self._load(data_dirs[1:]).groupBy(*keys).agg(latest_row)
        return null_safe_filter_join(
            base_df, updates_df, keys, "left_anti"
        ).unionByName(updates_df.select("row.*"))

    def read_batch(self, batch: int | None) -> DataFrame:
        """Read the latest write with the given batch ID, even if the table has since been overwritten."""
        return self._load(self._batch_folders(batch))

    def folders(self) -> list[str]:
        """Return the current version's data directories, oldest first, for tools that read the files directly."""
        data_dirs = []
        for commit in self._newest_commits():
            data_dirs.append(f"{self.path}/{commit.name}")
            if commit.is_snapshot:
                break
        return data_dirs[::-1]

    def stale_folders(self) -> list[str]:
        """Return superseded and orphaned data directories, excluding the published run and any in-progress write."""
        version = self.version()
        active_dirs = {
            *self.folders(),
            *self._batch_folders(
                get_latest_published_run(self.spark, f"{self.path}/..")
            ),
        }
        writes = (
            _Commit.named(name)
            for name in files.list_names(self.spark, self.path)
            if name[0].isdigit()
        )
        candidate_dirs = (
            f"{self.path}/{write.name}" for write in writes if write.version <= version
        )
        return [data_dir for data_dir in candidate_dirs if data_dir not in active_dirs]

    def _batch_folders(self, batch: int | None) -> list[str]:
        commits = () if batch is None else self._newest_commits()
        return next(
            (
                [f"{self.path}/{commit.name}"]
                for commit in commits
                if commit.batch == batch
            ),
            [],
        )

    def _page(self, page_index: int) -> str:
        return f"{self.path}/_commits" + (f"-{page_index}" if page_index else "")

    def _newest_commits(self) -> Iterator[_Commit]:
        def is_page_missing(page_index: int) -> bool:
            return not files.exists(self.spark, self._page(page_index))

        upper_bound = 1
        while not is_page_missing(upper_bound):
            upper_bound *= 2
        for page_index in reversed(
            range(
                bisect_left(
                    range(upper_bound), True, upper_bound // 2 + 1, key=is_page_missing
                )
            )
        ):
            yield from map(
                _Commit.named,
                reversed(files.list_names(self.spark, self._page(page_index))),
            )

    def _write(
        self,
        df: DataFrame,
        commit_type: str,
        batch: int | None,
        partition_by: str | None = None,
    ) -> DataFrame:
        version = self.version()
        commit_name = f"{version + 1:08d}-{commit_type}-{uuid.uuid4().hex[:8]}"
        if batch is not None:
            commit_name += f"-batch-{batch}"
        data_dir = f"{self.path}/{commit_name}"
        df.write.save(data_dir, partitionBy=partition_by, **self._source)
        written_df = self.spark.read.load(
            data_dir, schema=df.schema, **self._source
        ).select(*df.columns)
        if (
            commit_type == "snapshot"
            and set(_RATING_KEYS) <= set(df.columns)
            and not will_broadcast(written_df)
        ):
            written_df = with_key_counts(written_df, _RATING_KEYS)
        files.create_text_file(
            self.spark, f"{data_dir}/{_SCHEMA_FILE}", written_df.schema.json()
        )
        files.create_text_file(
            self.spark, f"{self._page(version // _COMMITS_PER_PAGE)}/{commit_name}"
        )
        self.last_written = data_dir
        return written_df

    def _load(self, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{data_dirs[0]}/{_SCHEMA_FILE}"))
        )
        return self.spark.read.load(data_dirs, schema=schema, **self._source).select(
            *schema.names
        )
