"""Trip fact table for all fleets, conformed to a common schema and enriched with zone names.

The table is partitioned by fleet and file month, so loading one fleet does not affect the others.
Each load consists of a scan, two lookup joins and a write.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from meterlake.operators.lookups import join_lookup
from meterlake.operators.schema import conform_to_schema
from meterlake.quality import rules
from meterlake.schemas import DROPOFF, MONTH_COLUMNS, PICKUP, ROUTE_KEYS
from meterlake.sources.parquet import WriteResult
from meterlake.sources.partitions import Month, with_partition_columns
from meterlake.sources.table import Table

FACT_COLUMNS = {
    "fleet": "string",
    **MONTH_COLUMNS,
    "provider": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dolocationid": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "passenger_count": "double",
    "total_amount": "double",
}

_SILVER_COLUMNS_WITH_ROUTE = {
    **rules.SILVER_COLUMNS,
    **dict.fromkeys(ROUTE_KEYS, "bigint"),
}
# Silver cleaning rule for each fleet, also retaining the pickup and dropoff location IDs.
FLEET_RULES = {
    "yellow": replace(rules.STANDARD_RULE, columns=_SILVER_COLUMNS_WITH_ROUTE),
    "green": replace(rules.GREEN_RULE, columns=_SILVER_COLUMNS_WITH_ROUTE),
    "fhv": rules.FOR_HIRE_RULE,
}
_COLUMN_RENAMES = {
    "vendorid": "provider",
    "dispatching_base_num": "provider",
    PICKUP: "pickup_datetime",
    DROPOFF: "dropoff_datetime",
}


def trip_facts(fleet: str, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Conform a fleet's valid trips to ``FACT_COLUMNS``; missing fleet or zone fields are null."""
    facts = FLEET_RULES[fleet](trips).withColumnsRenamed(_COLUMN_RENAMES)
    zone_lookup = zones.select("location_id", "borough", "zone_name")
    for prefix, key in zip(("pickup", "dropoff"), ROUTE_KEYS):
        facts = join_lookup(
            facts, zone_lookup.toDF(key, f"{prefix}_borough", f"{prefix}_zone"), key
        )
    return conform_to_schema(
        with_partition_columns(facts, {"fleet": fleet}), FACT_COLUMNS
    )


def load_fleet(
    table: Table,
    fleet: str,
    trips: DataFrame,
    months: Sequence[Month],
    zones: DataFrame,
) -> WriteResult:
    """Overwrite the fleet's partitions for ``months``, including months with no valid trips."""
    partitions = [{"fleet": fleet, **month.partition} for month in months]
    return table.replace(
        trip_facts(fleet, trips, zones), partitions, ["fleet", *MONTH_COLUMNS]
    )
