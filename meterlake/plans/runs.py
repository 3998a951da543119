"""Orchestrate raw-to-gold runs for all configured datasets: single month, backfill or resume.

A dataset's tasks run in order: raw ingestion (if it has a publisher), bronze, silver, then marts.
Audits depend only on bronze. Each task reads the stored upstream output and writes all of the run's
months in bulk, so backfilling a year takes as many writes as a single month. Datasets run
concurrently, as do the marts or the audits within a dataset.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans.config import DatasetConfig
from meterlake.plans.lake import Lake
from meterlake.plans.tasks import DatasetTasks, Task
from meterlake.session import run_concurrently, create_small_dataframe
from meterlake.sources.partitions import Month

log = logging.getLogger(__name__)

LAYERS = ("raw", "bronze", "silver", "gold", "audit")

WRITTEN = "written"
UP_TO_DATE = "up_to_date"
NO_INPUT = "no_input"
FAILED = "failed"
BLOCKED = "blocked"

# Task factories by name. Tasks are created lazily because they inspect the stored upstream output.
_TaskFactories = Mapping[str, Callable[[], Task]]


@dataclass(frozen=True)
class TaskResult:
    """The outcome of a task. ``months`` lists the months written, or those that failed to ingest."""

    dataset_name: str
    task: str
    status: str
    row_count: int | None = None
    months: tuple[Month, ...] = ()
    error: Exception | None = None


def run_month(lake: Lake, month: Month, resume: bool = False) -> list[TaskResult]:
    """Process one month from raw to gold. A rerun overwrites that month."""
    return run_months(lake, [month], resume)


def backfill(
    lake: Lake, start: Month, end: Month, resume: bool = False
) -> list[TaskResult]:
    """Backfill a range of months from raw to gold in bulk, skipping months with no source file."""
    return run_months(lake, start.through(end), resume)


def run_months(
    lake: Lake,
    months: Sequence[Month] | None = None,
    resume: bool = False,
    only: Sequence[str] = LAYERS,
) -> list[TaskResult]:
    """Process ``months`` (default: all with a source file) through the layers in ``only``.

    Task failures are reported rather than raised, and block only downstream tasks. Explicitly
    requested months are first fetched for datasets with a publisher. A month that fails to ingest
    is blocked in all downstream layers, even if an older raw file exists; other months continue.

    With ``resume``, a task skips months that it completed after their input last changed.
    This state comes from the stored tables, so any process can resume another's run.
    """

    def run_dataset(dataset: DatasetConfig) -> list[TaskResult]:
        promote = partial(_promote, lake, dataset, resume, only)
        if not (months and "raw" in only and lake.fetches(dataset)):
            return promote(months, [])
        batches = _ingest_months(lake, dataset, months, resume)
        return [
            result
            for batch_months, raw in batches
            for result in (raw, *promote(batch_months, [raw]))
        ]

    dataset_results = run_concurrently(lake.spark, run_dataset, lake.config.datasets)
    return [result for results in dataset_results for result in results]


def fetch_months(
    lake: Lake, months: Sequence[Month], resume: bool = False
) -> list[TaskResult]:
    """Ingest each dataset's published files for the given months into the raw zone."""
    if not any(map(lake.fetches, lake.config.datasets)):
        raise ValueError(
            "Fetching needs the settings publisher_root and endpoint_template"
        )
    return run_months(lake, months, resume, only=["raw"])


def raise_failures(results: Iterable[TaskResult]) -> None:
    """Raise the first failed task's error, for callers that require a successful run."""
    for result in results:
        if result.error:
            raise result.error


def report(spark: SparkSession, results: Iterable[TaskResult]) -> DataFrame:
    """Return the results as a DataFrame with one row per dataset and task."""
    return create_small_dataframe(
        spark,
        [
            (result.dataset_name, result.task, result.status, result.row_count)
            for result in results
        ],
        "dataset_name string, task string, status string, row_count bigint",
    )


def _ingest_months(
    lake: Lake, dataset: DatasetConfig, months: Sequence[Month], resume: bool
) -> list[tuple[list[Month], TaskResult]]:
    """Fetch each month independently and group the months into successful and failed batches.

    Returns a ``(months, result)`` pair for each non-empty batch.
    """

    def fetch(month: Month) -> TaskResult:
        return _run_task(
            dataset.name, "raw", DatasetTasks(lake, dataset, [month]).raw, resume
        )

    results = dict(zip(months, run_concurrently(lake.spark, fetch, months)))
    batches = []
    if succeeded := [month for month in results if results[month].status != FAILED]:
        written_months = tuple(
            month for month in succeeded if results[month].status == WRITTEN
        )
        row_count = sum(results[month].row_count for month in written_months)
        written_result = TaskResult(
            dataset.name, "raw", WRITTEN, row_count, written_months
        )
        batches.append(
            (succeeded, written_result if written_months else results[succeeded[0]])
        )
    if failed := [month for month in results if month not in succeeded]:
        batches.append((failed, replace(results[failed[0]], months=tuple(failed))))
    return batches


def _promote(
    lake: Lake,
    dataset: DatasetConfig,
    resume: bool,
    only: Sequence[str],
    months: Sequence[Month] | None,
    raw: list[TaskResult],
) -> list[TaskResult]:
    def run_layer(
        layer: str, factories: _TaskFactories, upstream: list[TaskResult]
    ) -> list[TaskResult]:
        names = list(factories) if layer in only else []
        if failed := next(
            (result for result in upstream if result.status == FAILED), None
        ):
            return [
                TaskResult(dataset.name, name, BLOCKED, months=failed.months)
                for name in names
            ]
        return run_concurrently(
            lake.spark,
            lambda name: _run_task(dataset.name, name, factories[name], resume),
            names,
        )

    tasks = DatasetTasks(lake, dataset, months)
    marts = {f"gold_{name}": partial(tasks.gold, name) for name in dataset.marts}
    audits = {f"audit_{name}": partial(tasks.audit, name) for name in dataset.audits}
    bronze = run_layer("bronze", {"bronze": tasks.bronze}, upstream=raw)
    silver = run_layer("silver", {"silver": tasks.silver}, upstream=raw + bronze)
    gold = run_layer("gold", marts, upstream=raw + bronze + silver)
    return bronze + silver + gold + run_layer("audit", audits, upstream=raw + bronze)


def _run_task(
    dataset: str, name: str, create_task: Callable[[], Task], resume: bool
) -> TaskResult:
    try:
        task = create_task()
        if not task.inputs:
            log.warning(
                "%s: task %s has no input, so nothing is written", dataset, name
            )
            return TaskResult(dataset, name, NO_INPUT)
        pending_months = task.outdated_months() if resume else sorted(task.inputs)
        if not pending_months:
            return TaskResult(dataset, name, UP_TO_DATE)
        row_count = task.write(pending_months)
    except Exception as error:
        is_expected_error = isinstance(error, (ValueError, FileNotFoundError))
        log.error(
            "%s: task %s failed: %s",
            dataset,
            name,
            error,
            exc_info=not is_expected_error,
        )
        return TaskResult(dataset, name, FAILED, error=error)
    log.info(
        "%s: task %s wrote %d rows for %d months",
        dataset,
        name,
        row_count,
        len(pending_months),
    )
    return TaskResult(dataset, name, WRITTEN, row_count, tuple(pending_months))
