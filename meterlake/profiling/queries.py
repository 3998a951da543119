"""Profiling queries over a directory of published tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.numbers import is_finite
from meterlake.functions.trips import PLAUSIBLE_DISTANCE, with_trip_metrics
from meterlake.operators.clipping import sigma_clipped_mean
from meterlake.operators.sampling import stratified_sample
from meterlake.operators.schema import lower_names
from meterlake.plans.lake import Lake
from meterlake.profiling import columns, drift, report, sketches
from meterlake.profiling.correlation import correlations
from meterlake.quality.rules import DETAILED_RULE, STANDARD_RULE
from meterlake.schemas import DROPOFF, FARE_COMPONENTS, MONTH_KEYS, PICKUP, ROUTE_KEYS
from meterlake.sources.feeds import (
    CURRENT_FEED,
    DELIVERY_COLUMNS,
    EARLY_FEED,
    RESENT_FEED,
    Feeds,
    by_month,
)

MEASURE_COLUMNS = ("passenger_count", "trip_distance", *FARE_COMPONENTS, "total_amount")
CATEGORICAL_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    *ROUTE_KEYS,
    "payment_type",
)
CORRELATION_COLUMNS = (
    "fare_amount",
    "passenger_count",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_distance",
)


def union_drifted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three typed schema versions, keeping every row and column.

    Each version is read with its own schema and unioned by name. Missing columns are filled with
    null, and no file supersedes another.
    """
    trips = Feeds(spark, data_dir).yellow(EARLY_FEED, CURRENT_FEED, RESENT_FEED)
    return trips.select(*trips.drop(*DELIVERY_COLUMNS).columns, *DELIVERY_COLUMNS)


def trip_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trip with its pickup hour, duration, speed and sum of fare components.

    The quality checks use these metrics. Each is null if any of its inputs is null.
    """
    base_cols = (PICKUP, DROPOFF, "trip_distance", "total_amount")
    trips = Feeds(spark, data_dir).yellow().select(*base_cols, *FARE_COMPONENTS)
    return with_trip_metrics(trips).drop(*FARE_COMPONENTS)


def profile_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw data's row count, column count and pickup time range, including outliers."""
    return report.extent(_read_raw_trips(spark, data_dir))


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in each column of the raw data.

    Returns one row per column. Zeros and blank strings don't count as missing.
    """
    return columns.missing_values(_read_raw_trips(spark, data_dir))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are missing together, to distinguish feed failures from isolated errors."""
    return columns.missing_patterns(_read_raw_trips(spark, data_dir))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric and string column of the raw data.

    Returns one row per column. NaN is included, so it shows as the max and propagates to the mean.
    """
    return columns.summary(_read_raw_trips(spark, data_dir))


def profile_exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, p1 and p99 of the measure columns, for choosing cleaning thresholds.

    Returns one row per column. Each percentile is an observed value; nulls and NaN are ignored.
    """
    percents = {"p1": 1, **columns.QUARTILES, "p99": 99}
    return columns.percentiles(
        Feeds(spark, data_dir).yellow(), MEASURE_COLUMNS, percents
    )


def code_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical value, to find codes missing from the data dictionary.

    Values are reported as delivered, including null. ``first_month`` is when a code first appeared.
    """
    return columns.code_frequencies(
        lower_names(Feeds(spark, data_dir).read(CURRENT_FEED)), CATEGORICAL_COLUMNS
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate distance, passenger count and amounts over clean trips with a plausible distance.

    Returns one row per column pair, with the Pearson coefficient over trips that have both values.
    """
    trips = DETAILED_RULE(by_month(Feeds(spark, data_dir).yellow(CURRENT_FEED)))
    return correlations(trips.filter(PLAUSIBLE_DISTANCE), CORRELATION_COLUMNS)


def monthly_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in clean trips' amounts and distances between consecutive monthly files.

    ``distance`` ranges from 0 (identical distributions) to 1. A spike suggests a fare change or a
    broken feed.
    """
    trips = DETAILED_RULE(by_month(Feeds(spark, data_dir).yellow()))
    return drift.month_on_month_distance(drift.distributions(trips))


def clipped_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's sigma-clipped mean amount, excluding outliers such as mistyped fares.

    Amounts over three standard deviations from the mean are dropped, for up to 20 iterations.
    """
    trips = _read_clean_trips(spark, data_dir).filter(is_finite("total_amount"))
    return sigma_clipped_mean(trips, MONTH_KEYS, "total_amount").selectExpr(
        *MONTH_KEYS,
        "n AS trips",
        "n_kept AS kept_trips",
        "rounds",
        "mean AS clipped_avg",
        "greatest AS max_kept",
    )


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of clean trips, stratified by month and vendor.

    Intended for exploration on a single machine. Even the smallest vendor is included, and
    ``weight`` is the number of trips each row represents.
    """
    valid_trips = by_month(Feeds(spark, data_dir).located_yellow()).filter(
        STANDARD_RULE.accepts
    )
    trips = valid_trips.select(*STANDARD_RULE.columns, *MONTH_KEYS, "origin")
    return stratified_sample(trips, [*MONTH_KEYS, "vendorid"], "origin")


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of clean trips' amounts by month and hour.

    These complement the marts' means, which outliers inflate. A null hour marks the monthly rollup.
    """
    return sketches.amount_percentiles(_read_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route and journey counts from persisted monthly sketches.

    Distinct counts aren't additive across months, but sketches can be merged, so the ``all`` row
    needs no second scan of the trips.
    """
    sketch_table = Lake.scratch(spark).gold("yellow", "route_sketches")
    sketch_table.overwrite(
        sketches.monthly_sketches(by_month(Feeds(spark, data_dir).yellow())), MONTH_KEYS
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all trips.

    A route is an ordered pair of zone IDs; trips missing either ID are excluded.
    """
    return sketches.frequent_routes(Feeds(spark, data_dir).yellow())


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).yellow().drop(*DELIVERY_COLUMNS)


def _read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return STANDARD_RULE(by_month(Feeds(spark, data_dir).yellow()))
