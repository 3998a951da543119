"""Test helpers for building small DataFrames of synthetic trips and listing table data files."""

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import DROPOFF, FARE_COMPONENTS, PICKUP, YELLOW_COLUMNS
from meterlake.session import create_small_dataframe
from meterlake.sources.partitions import Month

JANUARY, FEBRUARY, MARCH = Month(2023, 1).through(Month(2023, 3))

DEFAULT_TRIP = {
    "vendorid": 1,
    PICKUP: datetime(2023, 1, 2, 10),
    DROPOFF: datetime(2023, 1, 2, 10, 30),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "ratecodeid": 1.0,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    **dict.fromkeys(FARE_COMPONENTS, 0.0),
    "fare_amount": 10.0,
    "total_amount": 10.0,
    "file_month": date(2023, 1, 1),
}
FEED_COLUMNS = {**YELLOW_COLUMNS, "file_month": "date"}
FEED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEED_COLUMNS.items()
)


def feed(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a DataFrame with one trip per dict of overrides to ``DEFAULT_TRIP``."""
    rows = [
        [{**DEFAULT_TRIP, **override}[name] for name in FEED_COLUMNS]
        for override in overrides
    ]
    return create_small_dataframe(spark, rows, FEED_SCHEMA)


def between(pickup: str, dropoff: str) -> dict:
    return {
        PICKUP: datetime.fromisoformat(pickup),
        DROPOFF: datetime.fromisoformat(dropoff),
    }


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def list_data_files(directory: str) -> set[Path]:
    """Return the Parquet files under a directory. Each write produces new file names."""
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))
