"""Pipeline configuration: lake storage locations and per-dataset processing settings."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from meterlake.schemas import REPORTING_PERIOD, Columns, Period
from meterlake.sources.partitions import Month, period_between


@dataclass(frozen=True)
class DatasetConfig:
    """Ingestion and processing settings for one published dataset.

    Attributes:
        silver_rule: the cleaning rule's name; defaults to the dataset name.
        marts: the gold tables to build, mapping mart name to table name (None for the default).
        audits: the names of the audits whose tables are built from bronze.
        endpoint_template: the publisher's file path, with ``{year}`` and ``{month}`` placeholders.
        publisher_root: the base directory for the template, overriding the lake-level setting.
        feeds: paths of tables with a ``file_month`` column to load instead of the raw zone's files.
            If several contain the same month, the last one takes precedence.
        inboxes: the streaming source directories, each mapped to the DDL schema of its files,
            like ``"VendorID int, ..., file_month date"``.
        columns: the declared bronze schema. If omitted, the first file sets the types.
        lenient: replace values that can't be cast to their column's type with null, and count them.
        quarantine: write the rows that the rule rejects to a separate table.
        max_loss_percent: reject a file that would reduce its month's total or clean row count by
            more than this percentage.
    """

    name: str
    silver_rule: str | None = None
    marts: Mapping[str, str | None] = field(default_factory=dict)
    endpoint_template: str | None = None
    audits: Sequence[str] = ()
    feeds: Sequence[str] = ()
    inboxes: Mapping[str, str] = field(default_factory=dict)
    columns: Columns | None = None
    lenient: bool = False
    quarantine: bool = False
    max_loss_percent: int | None = None
    publisher_root: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.feeds, str) or isinstance(self.audits, str):
            raise ValueError(f"{self.name}: feeds and audits must be lists")
        if self.max_loss_percent is not None and not 0 <= self.max_loss_percent <= 100:
            raise ValueError(
                f"{self.name}: max_loss_percent must lie between 0 and 100"
            )

    @property
    def has_endpoint(self) -> bool:
        """Whether the endpoint template is set and has both year and month placeholders."""
        return all(
            placeholder in (self.endpoint_template or "")
            for placeholder in ("{year}", "{month}")
        )

    @property
    def rule_name(self) -> str:
        return self.name if self.silver_rule is None else self.silver_rule


@dataclass(frozen=True)
class LakeConfig:
    """Configuration for a lake and its datasets.

    Attributes:
        root: the base directory, with each layer stored under its prefix. Streams write their
            tables under ``live_prefix`` and their checkpoints under ``checkpoint_prefix``.
        database: the catalog database for unqualified table names.
        publisher_root: the base directory for the datasets' endpoint templates.
        sql_rules, sql_marts: rules and marts by name, as SQL that selects from ``{source}``.
        lookups: paths of the lookup tables that marts join; others are read from the catalog.
        reporting_period: the pickup date range that the strict rule and the calendar marts cover.
        months_per_write: the backfill batch size for bronze and silver writes. Limits how much data
            is staged at a time or reprocessed after a failure.
    """

    root: str
    datasets: tuple[DatasetConfig, ...] = ()
    database: str = "default"
    raw_prefix: str = "raw"
    bronze_prefix: str = "bronze"
    silver_prefix: str = "silver"
    quarantine_prefix: str = "quarantine"
    gold_prefix: str = "gold"
    audit_prefix: str = "audit"
    live_prefix: str = "live"
    checkpoint_prefix: str = "checkpoints"
    publisher_root: str | None = None
    sql_rules: Mapping[str, str] = field(default_factory=dict)
    sql_marts: Mapping[str, str] = field(default_factory=dict)
    lookups: Mapping[str, str] = field(default_factory=dict)
    reporting_period: Period = REPORTING_PERIOD
    months_per_write: int = 12

    def __post_init__(self) -> None:
        names = [dataset.name for dataset in self.datasets]
        if not self.root:
            raise ValueError("The lake needs a root folder")
        if self.months_per_write < 1:
            raise ValueError("months_per_write must be at least 1")
        if len(set(names)) < len(names):
            raise ValueError(f"A dataset is listed twice among {names}")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> "LakeConfig":
        """Build a configuration from parsed YAML or JSON, rejecting unknown or missing keys."""
        try:
            parsed = {
                "datasets": tuple(
                    map(_parse_dataset_config, settings.get("datasets") or ())
                )
            }
            if "reporting_period" in settings:
                parsed["reporting_period"] = _parse_period(
                    **settings["reporting_period"]
                )
            return cls(**{**settings, **parsed})
        except (KeyError, TypeError) as error:
            raise ValueError(f"Malformed configuration: {error}") from error

    @classmethod
    def load(cls, path: str | Path) -> "LakeConfig":
        """Read a ``.json`` file, or a YAML file if PyYAML is installed."""
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return cls.from_dict(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                f"Reading {path} needs PyYAML; JSON works without it"
            ) from error
        return cls.from_dict(yaml.safe_load(text) or {})


def datasets_from_table(config_df: DataFrame) -> tuple[DatasetConfig, ...]:
    """Parse a hand-edited table with one row per dataset, keeping the first of duplicate marts."""
    datasets = []
    for entry in config_df.collect():
        marts = {}
        for mart in entry.marts or ():
            if mart is not None and mart.mart_name is not None:
                marts.setdefault(mart.mart_name, mart.table_name)
        datasets.append(
            DatasetConfig(
                entry.dataset_name, entry.silver_rule, marts, entry.endpoint_template
            )
        )
    return tuple(datasets)


def _parse_period(first_month: str, last_month: str) -> Period:
    return period_between(Month.parse(first_month), Month.parse(last_month))


def _parse_dataset_config(entry: Mapping[str, Any]) -> DatasetConfig:
    marts = {mart["name"]: mart.get("table_name") for mart in entry.get("marts") or ()}
    columns = {
        name.lower(): "timestamp_ntz" if data_type == "timestamp" else data_type
        for name, data_type in (entry.get("columns") or {}).items()
    }
    return DatasetConfig(**{**entry, "marts": marts, "columns": columns or None})
