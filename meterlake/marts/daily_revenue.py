"""Revenue by pickup date, updated incrementally one file at a time.

Late-arriving trips spread a day across several monthly files. Each row therefore stores partial
aggregates per file month, so a republished file can replace its previous contribution without
rescanning old trips. This state is stored in the same row as the totals, so an interrupted or
repeated merge cannot leave the two inconsistent.
"""

from pyspark.sql import DataFrame

from meterlake.functions.sql import named
from meterlake.schemas import PICKUP
from meterlake.sources.merge import read_for_rewrite
from meterlake.sources.partitions import Month
from meterlake.sources.table import Table

DAILY_COLUMNS = {
    "pickup_date": "date",
    "total_trips": "bigint",
    "sum_total_amount": "double",
    "source_months": "int",
}
_STATE_COLUMNS = {
    "pickup_date": "date",
    "parts": "array<struct<file_month:string,trips:bigint,amount:double>>",
}


def merge_file(table: Table, month: Month, trips: DataFrame) -> None:
    """Merge one file's clean ``trips``, replacing any previous contribution from ``month``.

    Existing days are updated, new days are inserted, and days with no remaining trips are deleted.
    """
    retained_partials = (
        read_for_rewrite(table, _STATE_COLUMNS)
        .selectExpr("pickup_date", "inline(parts)")
        .filter(f"file_month <> '{month}'")
    )
    new_partials = trips.groupBy(*named(pickup_date=f"DATE({PICKUP})")).agg(
        *named(file_month=f"'{month}'", trips="count(*)", amount="sum(total_amount)")
    )
    daily_totals = (
        retained_partials.unionByName(new_partials)
        .groupBy("pickup_date")
        .agg(
            *named(
                total_trips="sum(trips)",
                sum_total_amount="sum(amount)",
                source_months="INT(count(*))",
                parts="array_sort(collect_list(struct(file_month, trips, amount)))",
            )
        )
    )
    table.overwrite(daily_totals)
