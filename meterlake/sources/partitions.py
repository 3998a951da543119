"""Partition specs and their representations as job arguments, paths and SQL predicates."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterlake.functions.sql import literal, quoted
from meterlake.schemas import Period

Partition = Mapping[str, str]

# An empty partition spec matches every row.
WHOLE_TABLE: Sequence[Partition] = ({},)

# Characters that Spark percent-encodes in partition directory names.
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class Month(NamedTuple):
    """A calendar month, the granularity at which files are published and tables are overwritten."""

    year: int
    month: int

    @classmethod
    def of(cls, day: date) -> "Month":
        return cls(day.year, day.month)

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a month in ``YYYY-MM`` format, such as ``2023-05``."""
        return cls.of(date.fromisoformat(f"{text}-01"))

    @property
    def partition(self) -> Partition:
        return {"ano": f"{self.year:04d}", "mes": f"{self.month:02d}"}

    @property
    def arguments(self) -> tuple[str, str]:
        """The partition keys and values, as the single-step jobs take them."""
        return ",".join(self.partition), ",".join(self.partition.values())

    @property
    def period(self) -> Period:
        return Period(date(*self, 1), date(*self.plus(1), 1))

    def plus(self, months: int) -> "Month":
        year_offset, month_index = divmod(self.month - 1 + months, 12)
        return Month(self.year + year_offset, month_index + 1)

    def through(self, end_month: "Month") -> list["Month"]:
        """Return every month from this one to ``end_month``, inclusive."""
        month_diff = (end_month.year - self.year) * 12 + end_month.month - self.month
        return [self.plus(offset) for offset in range(month_diff + 1)]

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def period_between(start_month: Month, end_month: Month) -> Period:
    """Return the date range covering ``start_month`` through ``end_month``, inclusive."""
    if end_month < start_month:
        raise ValueError(
            f"The reporting period ends in {end_month}, before it starts in {start_month}"
        )
    return Period(start_month.period.start, end_month.period.end)


def months_to_periods(months: Iterable[Month]) -> list[Period]:
    """Merge the months into as few contiguous date ranges as possible."""
    periods: list[Period] = []
    for month in sorted(set(months)):
        is_contiguous = periods and periods[-1].end == month.period.start
        start = periods.pop().start if is_contiguous else month.period.start
        periods.append(Period(start, month.period.end))
    return periods


def months_to_partitions(months: Sequence[Month]) -> list[Partition]:
    """Convert months to partition specs."""
    return [month.partition for month in months]


def partitions_to_months(partitions: Sequence[Partition]) -> list[Month]:
    """Convert partition specs to months. Inverse of :func:`months_to_partitions`."""
    return [
        Month(int(partition["ano"]), int(partition["mes"])) for partition in partitions
    ]


def with_partition_columns(df: DataFrame, partition: Partition) -> DataFrame:
    """Add the partition's keys and values to ``df`` as literal columns."""
    return df.withColumns({key: lit(value) for key, value in partition.items()})


def parse_partition(keys: str, values: str) -> Partition:
    """Parse comma-separated partition keys and values, such as ``"ano,mes"`` and ``"2023,01"``.

    Two empty strings select the whole table.
    """
    parsed_keys = _items(keys.lower())
    parsed_values = _items(values)
    if len(parsed_keys) != len(parsed_values):
        raise ValueError(
            f"Got {len(parsed_keys)} partition keys but {len(parsed_values)} partition values"
        )
    if "" in parsed_keys + parsed_values or len(set(parsed_keys)) < len(parsed_keys):
        raise ValueError(
            f"Blank or repeated entry in partition keys {keys!r} or values {values!r}"
        )
    return dict(zip(parsed_keys, parsed_values))


def common_partition_spec(partitions: Sequence[Partition]) -> Partition:
    """Return the key-value pairs shared by all the partitions."""
    return dict(set.intersection(*(set(partition.items()) for partition in partitions)))


def partitions_overlap(left: Partition, right: Partition) -> bool:
    """Return whether a row can match both partition specs."""
    return all(left[key] == right[key] for key in left.keys() & right.keys())


def escape(name: str) -> str:
    """Percent-encode reserved characters so that ``name`` is a single path segment."""
    return _RESERVED_CHARS.sub(lambda match: f"%{ord(match.group()):02X}", name)


def partition_to_path(root: str, keys: Sequence[str], partition: Partition) -> str:
    """Build the partition's path under ``root``, using a glob wildcard for unspecified keys."""
    values = (escape(partition[key]) if key in partition else "*" for key in keys)
    return "/".join(
        [root, *(f"{escape(key)}={value}" for key, value in zip(keys, values))]
    )


def path_to_partition(path: str, keys: Sequence[str]) -> Partition:
    """Parse a partition spec from a path. Inverse of :func:`partition_to_path`."""
    segments = path.rsplit("/", len(keys))[1:]
    return {
        key: unquote(segment.partition("=")[2]) for key, segment in zip(keys, segments)
    }


def build_partition_predicate(partitions: Sequence[Partition]) -> str:
    """Build a SQL predicate that matches rows in any of the partitions.

    Partitions that differ only in their last key share an IN clause, so a backfill evaluates one
    clause per year rather than one per month.
    """
    if not all(partitions):
        return "true"
    values_by_prefix = defaultdict(list)
    for partition in partitions:
        *leading_items, (last_key, last_value) = partition.items()
        conditions = [
            f"{quoted(key)} = {literal(value)}" for key, value in leading_items
        ]
        values_by_prefix[" AND ".join([*conditions, quoted(last_key)])].append(
            literal(last_value)
        )
    predicates = (
        f"({prefix} IN ({', '.join(values)}))"
        for prefix, values in values_by_prefix.items()
    )
    return " OR ".join(predicates) or "false"


def _items(text: str) -> list[str]:
    return [item.strip() for item in text.split(",")] if text.strip() else []
