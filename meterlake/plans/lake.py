"""Resolve configured names to a lake's paths, tables, rules, marts and audits."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.sql import literal
from meterlake.marts.mart import Mart
from meterlake.marts.registry import MARTS
from meterlake.plans.config import DatasetConfig, LakeConfig
from meterlake.quality.registry import AUDITS
from meterlake.quality.rules import RULES, Step, for_period
from meterlake.registry import Registry
from meterlake.session import create_scratch_folder
from meterlake.sources import files
from meterlake.sources.partitions import Month, escape
from meterlake.sources.table import Table

SOURCE_PLACEHOLDER = "{source}"


def sql_step(sql_text: str) -> Step:
    """Build a rule or mart step from a SQL query over ``{source}``; other braces are literal."""
    if SOURCE_PLACEHOLDER not in sql_text:
        raise ValueError(f"The query must select from {SOURCE_PLACEHOLDER}: {sql_text}")
    escaped_parts = (
        part.replace("{", "{{").replace("}", "}}")
        for part in sql_text.split(SOURCE_PLACEHOLDER)
    )
    query = SOURCE_PLACEHOLDER.join(escaped_parts)
    return lambda df: df.sparkSession.sql(query, source=df)


@dataclass(frozen=True)
class Lake:
    """A data lake defined by ``config``, with the rule and mart registries it can reference."""

    spark: SparkSession
    config: LakeConfig
    rules: Registry[Step] = RULES
    marts: Registry[Mart] = MARTS

    @classmethod
    def scratch(
        cls, spark: SparkSession, *datasets: DatasetConfig, **settings
    ) -> "Lake":
        """Create an empty temporary lake with its own database.

        Its files last for the lifetime of the application. Table names qualified with another
        database are flattened into the temporary one.
        """
        root = create_scratch_folder(spark)
        database = root.rpartition("/")[2]
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {literal(files.qualify_path(spark, root))}"
        )
        datasets = tuple(map(_strip_mart_qualifiers, datasets))
        return cls(spark, LakeConfig(root, datasets, database, **settings))

    def dataset(self, name: str) -> DatasetConfig:
        return Registry("dataset", {cfg.name: cfg for cfg in self.config.datasets}).get(
            name
        )

    def folder(self, prefix: str, *names: str) -> str:
        return "/".join(
            [self.config.root.rstrip("/"), prefix.strip("/"), *map(escape, names)]
        )

    def fetches(self, dataset: DatasetConfig) -> bool:
        """Return whether the dataset's files are fetched from a publisher."""
        uses_template = dataset.endpoint_template and self.config.publisher_root
        return bool(dataset.publisher_root or uses_template) and not dataset.feeds

    def endpoint(self, dataset: DatasetConfig, month: Month) -> str:
        """Return the publisher endpoint of the dataset's file for ``month``."""
        if not dataset.has_endpoint:
            raise ValueError(
                f"{dataset.name} needs a template with {{year}} and {{month}}"
            )
        year, month_number = month.partition.values()
        path = dataset.endpoint_template.replace("{year}", year).replace(
            "{month}", month_number
        )
        return f"{(dataset.publisher_root or self.config.publisher_root).rstrip('/')}/{path}"

    def raw(self, dataset: str) -> str:
        return self.folder(self.config.raw_prefix, dataset)

    def bronze(self, dataset: str) -> Table:
        return self._table(f"bronze_{dataset}", self.config.bronze_prefix, dataset)

    def silver(self, dataset: str) -> Table:
        return self._table(f"silver_{dataset}", self.config.silver_prefix, dataset)

    def quarantine(self, dataset: str) -> Table:
        return self._table(
            f"quarantine_{dataset}", self.config.quarantine_prefix, dataset
        )

    def gold(self, dataset: str, mart: str) -> Table:
        """Return the mart's gold table, using the configured table name if there is one."""
        table_names = (
            cfg.marts.get(mart) for cfg in self.config.datasets if cfg.name == dataset
        )
        name = next(table_names, None) or f"gold_{dataset}_{mart}"
        return self._table(name, self.config.gold_prefix, dataset, mart)

    def findings(self, dataset: str, audit: str) -> Table:
        return self._table(
            f"audit_{dataset}_{audit}", self.config.audit_prefix, dataset, audit
        )

    def live(self, dataset: str, name: str) -> Table:
        """Return a table maintained by one of the dataset's streaming queries."""
        return self._table(
            f"live_{dataset}_{name}", self.config.live_prefix, dataset, name
        )

    def checkpoint(self, dataset: str, stream: str) -> str:
        return self.folder(self.config.checkpoint_prefix, dataset, stream)

    def tables(self) -> list[Table]:
        """List the existing tables of all configured datasets."""
        tables = []
        for dataset in self.config.datasets:
            name = dataset.name
            tables += [self.bronze(name), self.silver(name), self.quarantine(name)]
            tables += [self.gold(name, mart) for mart in dataset.marts]
            tables += [self.findings(name, audit) for audit in dataset.audits]
            live_folders = files.subfolder_names(
                self.spark, self.folder(self.config.live_prefix, name)
            )
            tables += [self.live(name, folder) for folder in live_folders]
        return [table for table in tables if table.exists()]

    def rule(self, name: str) -> Step:
        """Resolve a rule by name. Configured SQL takes precedence over the registry."""
        if name in self.config.sql_rules:
            return sql_step(self.config.sql_rules[name])
        return for_period(self.rules.get(name), self.config.reporting_period)

    def mart(self, name: str) -> Mart:
        """Resolve a mart by name. Configured SQL takes precedence over the registry."""
        if name in self.config.sql_marts:
            return Mart(sql_step(self.config.sql_marts[name]))
        return self.marts.get(name).for_period(self.config.reporting_period)

    def audit(self, name: str) -> Mart:
        return AUDITS.get(name).for_period(self.config.reporting_period)

    def lookup(self, name: str) -> DataFrame:
        path = self.config.lookups.get(name)
        return self.spark.table(name) if path is None else self.spark.read.parquet(path)

    def _table(self, name: str, prefix: str, *folders: str) -> Table:
        full_name = name if "." in name else f"{self.config.database}.{name}"
        return Table(self.spark, self.folder(prefix, *folders), full_name)


def _strip_mart_qualifiers(dataset: DatasetConfig) -> DatasetConfig:
    names = {
        mart: name and re.sub(r"(?a)\W", "_", name)
        for mart, name in dataset.marts.items()
    }
    return replace(dataset, marts=names)
