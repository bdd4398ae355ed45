"""A job's output directory, which stores its tables and lets an interrupted run resume."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.keyed import UpsertTable
from halfstar.sources.store import (
    PUBLISHED_RUNS,
    VersionedTable,
    get_latest_published_run,
)


@dataclass(frozen=True)
class OutputFolder:
    """The output directory ``root``, scoped to one run. ``out / "name"`` is a subdirectory for a stage of that run.

    Without ``resume``, every table is rebuilt. With it, the latest run continues: tables it committed are reused,
    and the rest, including those left by older runs, are rebuilt. Resuming requires the same input.
    """

    spark: SparkSession
    root: str
    resume: bool = False
    stage: tuple[str, ...] = ()
    started: int = field(default_factory=time.time_ns)

    @property
    def path(self) -> str:
        """The full path of this directory."""
        return "/".join((self.root, *self.stage))

    def __truediv__(self, name: str) -> OutputFolder:
        return replace(self, stage=(*self.stage, name))

    def run_for(self, fingerprint: str) -> OutputFolder:
        """Resume the latest run if its input fingerprint matches; otherwise start a new run."""
        latest_run_id = max(
            map(int, files.list_names(self.spark, f"{self.root}/_runs")), default=None
        )
        if files.exists(self.spark, f"{self.root}/_runs/{latest_run_id}/{fingerprint}"):
            return replace(self, resume=True)
        new_run = replace(self, resume=False, started=time.time_ns())
        files.make_dirs(
            self.spark, f"{self.root}/_runs/{new_run.started}/{fingerprint}"
        )
        return new_run

    def table(self, name: str) -> VersionedTable:
        """Return the named table in this directory. It may not exist yet."""
        return VersionedTable(self.spark, (self / name).path)

    def keyed_table(self, name: str, *keys: str) -> UpsertTable:
        """Return the named table as an upsert table keyed by ``keys``. It may not exist yet."""
        return UpsertTable(self.table(name), keys)

    def make(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write the result of ``build_fn``, unless the resumed run already committed it, and return the stored rows."""
        table, run_id = self.table(name), self._run()
        if self.resume and table.last_batch() == run_id:
            return table.read()
        return table.replace(build_fn(), partition_by, run_id)

    def make_all(self, **build_fns: Callable[[], DataFrame]) -> list[DataFrame]:
        """Call :meth:`make` for several independent tables as concurrent Spark jobs."""
        return run_concurrently(
            self.spark,
            *(
                partial(self.make, name, build_fn)
                for name, build_fn in build_fns.items()
            ),
        )

    def publish(self) -> None:
        """Mark this run's tables here as complete. They are retained and served until a later run is published."""
        files.make_dirs(self.spark, f"{self.path}/{PUBLISHED_RUNS}/{self._run()}")

    def read_published(self, *names: str) -> list[DataFrame]:
        """Read the named tables from the latest published run, ignoring writes from later runs."""
        run_id = get_latest_published_run(self.spark, self.path)
        return [self.table(name).read_batch(run_id) for name in names]

    def _run(self) -> int:
        """Return the run ID used for commits. Every started run is registered in ``_runs``."""
        if self.resume and (
            run_ids := files.list_names(self.spark, f"{self.root}/_runs")
        ):
            return max(map(int, run_ids))
        files.make_dirs(self.spark, f"{self.root}/_runs/{self.started}")
        return self.started
