"""Pipeline tasks for a configured dataset: their inputs, completion times and write functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from meterlake.marts.mart import Mart
from meterlake.plans import layers, screening
from meterlake.plans.config import DatasetConfig
from meterlake.plans.lake import Lake
from meterlake.session import run_concurrently
from meterlake.sources import arrivals, files, raw
from meterlake.sources.partitions import (
    Month,
    partitions_to_months,
    months_to_partitions,
)
from meterlake.sources.table import Table

Writer = Callable[[list[Month]], int]


@dataclass(frozen=True)
class Task:
    """A task that writes one table. Timestamps are file modification times in milliseconds.

    Attributes:
        inputs: maps each month with input data to that input's last modification time.
        finished_at: returns the time of a month's last completed write, or None if there is none.
        write: overwrites the given months and returns the number of rows written.
    """

    inputs: Mapping[Month, int]
    finished_at: Callable[[Month], int | None]
    write: Writer

    def outdated_months(self) -> list[Month]:
        """Return the months with no completed write since their input last changed."""
        return [
            month
            for month, changed_at in sorted(self.inputs.items())
            if (finished_at := self.finished_at(month)) is None
            or finished_at < changed_at
        ]


@dataclass(frozen=True)
class DatasetTasks:
    """Task factory for one dataset. If ``months`` is None, tasks cover all months with input."""

    lake: Lake
    dataset: DatasetConfig
    months: Sequence[Month] | None

    def raw(self) -> Task:
        """Return a task that copies published files to the raw zone. Raise if any is missing."""
        spark = self.lake.spark
        root = self.lake.raw(self.dataset.name)
        sources = {
            month: self.lake.endpoint(self.dataset, month) for month in self.months
        }
        published_at = {
            month: files.modified_at(spark, path) for month, path in sources.items()
        }
        if missing := [
            sources[month] for month, mtime in published_at.items() if mtime is None
        ]:
            raise FileNotFoundError(f"Nothing is published at {', '.join(missing)}")

        def ingest_month(month: Month) -> int:
            return raw.land_file(spark, sources[month], root, month)

        return Task(
            published_at,
            lambda month: files.modified_at(spark, raw.month_folder(root, month)),
            lambda months: sum(run_concurrently(spark, ingest_month, months)),
        )

    def delivered(self) -> arrivals.MonthlyFiles:
        """Find the dataset's input files in its feeds, or in the raw zone if it has no feeds."""
        if self.dataset.feeds:
            return arrivals.find_feed_files(
                self.lake.spark, self.dataset.feeds, self.months
            )
        return arrivals.find_raw_files(
            self.lake.spark, self.lake.raw(self.dataset.name), self.months
        )

    def bronze(self) -> Task:
        """Return a task that loads input files into bronze, unless validation rejects one."""
        lake, dataset = self.lake, self.dataset
        bronze = lake.bronze(dataset.name)
        input_files = self.delivered()

        def write(months: list[Month]) -> int:
            partitions = months_to_partitions(months)
            incoming_df = layers.bronze_rows(
                bronze, input_files.read(months), dataset.columns, dataset.lenient
            )
            if dataset.max_loss_percent is not None and bronze.partitions(partitions):
                existing_df = bronze.read(partitions)
                rule = lake.rule(dataset.rule_name)
                results = screening.validate_deliveries(
                    incoming_df, existing_df, rule, dataset.max_loss_percent
                )
                screening.raise_if_rejected(results)
            return bronze.replace(incoming_df, partitions).row_count

        return self._in_parts(input_files.changed_at, bronze, write)

    def silver(self) -> Task:
        """Return a task that applies the dataset's cleaning rule to bronze and writes silver."""
        name = self.dataset.name
        rule = self.lake.rule(self.dataset.rule_name)
        bronze = self.lake.bronze(name)
        silver = self.lake.silver(name)
        quarantine = self.lake.quarantine(name) if self.dataset.quarantine else None

        def write(months: list[Month]) -> int:
            result = layers.clean_to_silver(
                rule, bronze, silver, months_to_partitions(months), quarantine
            )
            return result.row_count

        return self._in_parts(self._stored(bronze), silver, write)

    def gold(self, mart_name: str) -> Task:
        """Return a task that builds one mart from the silver table."""
        lake, name = self.lake, self.dataset.name
        return self._derive(
            lake.mart(mart_name), lake.silver(name), lake.gold(name, mart_name)
        )

    def audit(self, audit_name: str) -> Task:
        """Return a task that runs one audit on the bronze table and writes its findings."""
        lake, name = self.lake, self.dataset.name
        findings = lake.findings(name, audit_name)
        return self._derive(lake.audit(audit_name), lake.bronze(name), findings)

    def _in_parts(
        self, inputs: Mapping[Month, int], target: Table, write: Writer
    ) -> Task:
        """Return a task that batches months, oldest first, to limit trip-level write sizes."""
        batch_size = self.lake.config.months_per_write

        def write_batches(months: list[Month]) -> int:
            return sum(
                write(months[i : i + batch_size])
                for i in range(0, len(months), batch_size)
            )

        return Task(
            inputs, lambda month: target.finished_at(month.partition), write_batches
        )

    def _derive(self, mart: Mart, source: Table, target: Table) -> Task:
        def finished_at(month: Month) -> int | None:
            return target.finished_at(month.partition if mart.by_month else {})

        def write(months: list[Month]) -> int:
            result = layers.build_mart(
                mart, source, target, months_to_partitions(months), self.lake.lookup
            )
            return result.row_count

        return Task(self._stored(source), finished_at, write)

    def _stored(self, table: Table) -> dict[Month, int]:
        months = (
            partitions_to_months(table.partitions())
            if self.months is None
            else self.months
        )
        return _drop_null_timestamps(
            {month: table.changed_at(month.partition) for month in months}
        )


def _drop_null_timestamps(timestamps: Mapping[Month, int | None]) -> dict[Month, int]:
    return {
        month: timestamp
        for month, timestamp in timestamps.items()
        if timestamp is not None
    }
