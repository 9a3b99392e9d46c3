"""The common job result type and helpers for running jobs, including as queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.inputs import Inputs


@dataclass(frozen=True)
class Outcome:
    """A job's stored `result` and its table `loads`, excluding reports and exports.

    Jobs may also provide `counts` to log and a `notice` with the rows of a notification to send.
    `signals` lists the loads that a bulletin depends on; if empty, it depends on all of them.
    """

    result: DataFrame
    loads: Sequence[LoadResult]
    counts: Mapping[str, int] = field(default_factory=dict)
    notice: DataFrame | None = None
    signals: Sequence[LoadResult] = ()

    @classmethod
    def of(cls, store: Store, load: LoadResult, **kwargs) -> Outcome:
        """Create the result of a job that loads a single table and returns its contents."""
        return cls(
            load.written if load.replaced else store.read(load.table), [load], **kwargs
        )

    @property
    def loaded(self) -> bool:
        """Whether any table changed, meaning that derived tables should be refreshed."""
        return any(load.changed for load in self.loads)

    @property
    def bulletin_due(self) -> bool:
        """Whether every table that the bulletin depends on changed."""
        return all(load.changed for load in self.signals or self.loads)

    @property
    def rows_written(self) -> dict[str, int]:
        row_counts: dict[str, int] = {}
        for load in self.loads:
            row_counts[load.table.name] = row_counts.get(load.table.name, 0) + load.rows
        return row_counts


Job = Callable[[Inputs, Store], Outcome]


def rebuild_table(store: Store, table: Table, df: DataFrame) -> Outcome:
    """Overwrite `table` with `df` and return the job result."""
    return Outcome.of(store, store.replace(table, df))


def run_job(job: Job, inputs: Inputs, store: Store, name: str) -> Outcome:
    """Run `job` and, if a table changed, save its notice (if any) as the report `aviso_<name>`."""
    job_result = job(inputs, store)
    if job_result.loaded and job_result.notice is not None:
        store.report(f"aviso_{name}", job_result.notice)
    return job_result


def run_on_empty_store(job: Job, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `job` on the tables in `data_dir`, writing to an empty store, and return its result."""
    return job(Inputs(spark, data_dir), Store.scratch(spark)).result
