"""The publisher's data dictionary: declared columns, code ranges and the reporting period.

Timestamps are wall-clock times, so they use ``timestamp_ntz`` with no time zone conversion.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

Columns = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEYS = ("pulocationid", "dolocationid")

# Trips have no ID, so this is an approximate natural key. A refund has the same key as its charge.
JOURNEY_KEYS = ("vendorid", PICKUP, DROPOFF, *ROUTE_KEYS)

# Year and month of a row's source file; these are the partition columns in every layer.
MONTH_COLUMNS = {"ano": "string", "mes": "string"}
MONTH_KEYS = tuple(MONTH_COLUMNS)

# Yellow taxi columns in published order, with types wide enough for every schema version.
YELLOW_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# The charges that should add up to total_amount, in summation order.
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Names of the payment_type codes.
PAYMENT_TYPES = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}

# Names of the ratecodeid codes.
RATE_CODES = {
    1: "standard",
    2: "first_airport",
    3: "second_airport",
    4: "out_of_town",
    5: "negotiated",
    6: "group",
}

# IDs from 1 to MAX_KNOWN_ZONE_ID are real zones; higher IDs are placeholders for unknown zones.
MAX_KNOWN_ZONE_ID = 263
MAX_ZONE_ID = 265

# Column holding a row's source file path. Filtering on it prunes other files from the scan.
SOURCE_FILE = "_source_file"

STANDARD_RATE_CODE = 1
MAX_RATE_CODE = max(RATE_CODES)
MAX_PASSENGERS = 6


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def days(self) -> str:
        """SQL expression for the array of dates in the period."""
        return f"sequence(DATE '{self.start}', DATE '{self.end}' - 1, INTERVAL 1 DAY)"

    def holds(self, column: str) -> str:
        """Build a SQL predicate that is true when the timestamp in ``column`` is in the period."""
        return f"({column} >= TIMESTAMP_NTZ '{self.start}' AND {column} < TIMESTAMP_NTZ '{self.end}')"


REPORTING_PERIOD = Period(date(2023, 1, 1), date(2023, 6, 1))
