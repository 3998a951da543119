from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.plans import bronze_queries, jobs
from meterlake.plans.layers import INGESTED_AT
from meterlake.session import create_scratch_folder, create_small_dataframe
from tests.rows import FEBRUARY, JANUARY, MARCH, between, feed, values


@pytest.fixture
def load(spark, lake):
    """Write a DataFrame as a raw file and load it into the bronze table for the given month."""

    def load_month(df, month, **options):
        raw_path = f"{create_scratch_folder(spark)}/file"
        bronze = lake.bronze("yellow")
        df.write.parquet(raw_path)
        arguments = (
            raw_path,
            bronze.path,
            bronze.name,
            *(month.arguments if month else ()),
        )
        return jobs.raw_to_bronze(spark, "yellow", *arguments, **options)

    return load_month


@pytest.fixture
def promote(spark, lake):
    """Run the silver job and then a gold job, and return the row count each reports."""

    def promote_month(month, mart="monthly_revenue"):
        silver = lake.silver("yellow")
        gold = lake.gold("yellow", mart)
        tables = (lake.bronze("yellow").path, silver.path, silver.name)
        return (
            jobs.bronze_to_silver(
                spark, "yellow", "yellow_taxi", *tables, *month.arguments
            ),
            jobs.silver_to_gold(
                spark, mart, silver.path, gold.path, gold.name, *month.arguments
            ),
        )

    return promote_month


def test_first_load_sets_bronze_column_types(spark, lake, load):
    load(
        create_small_dataframe(spark, [(1, 1.5)], "VendorID bigint, count double"),
        JANUARY,
    )
    load(
        create_small_dataframe(
            spark, [(2, 2, "x")], "COUNT bigint, vendorid int, note string"
        ),
        FEBRUARY,
    )
    bronze_df = spark.table(lake.bronze("yellow").name)
    assert bronze_df.dtypes[:2] == [("vendorid", "bigint"), ("count", "double")]
    assert values(bronze_df.drop(INGESTED_AT)) == [
        (1, 1.5, None, "2023", "01"),
        (2, 2.0, "x", "2023", "02"),
    ]
    assert bronze_df.filter(bronze_df[INGESTED_AT].isNull()).isEmpty()


def test_load_without_partition_arguments_overwrites_table(spark, lake, load):
    for number in (1, 2):
        load(create_small_dataframe(spark, [(number,)], "n int"), None)
    assert values(spark.table(lake.bronze("yellow").name), "n") == [(2,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "value, kind", [(float("nan"), "double"), (2**40, "bigint"), ("1.0", "string")]
)
def test_invalid_cast_fails_bronze_load(spark, lake, load, value, kind, ansi):
    load(create_small_dataframe(spark, [(1,)], "n int"), JANUARY)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="no valid int"):
            load(create_small_dataframe(spark, [(value,)], f"n {kind}"), JANUARY)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert values(lake.bronze("yellow").read(), "n") == [(1,)]


def test_malformed_text_fails_strict_load_and_is_counted_in_lenient_load(
    spark, lake, load
):
    # The malformed values are synthetic.
    text_df = create_small_dataframe(
        spark, [(" 3 ", "1.5"), ("two", "1,5"), (None, "")], "N string, X string"
    )
    declared_types = {"n": "bigint", "x": "double"}
    with pytest.raises(Exception, match="no valid"):
        load(text_df, JANUARY, declared=declared_types)
    assert not lake.bronze("yellow").exists()
    assert not spark.catalog.tableExists(lake.bronze("yellow").name)

    load(text_df, JANUARY, declared=declared_types, lenient=True)
    bronze_rows = values(lake.bronze("yellow").read(), "n", "x", "bad_values")
    assert bronze_rows == [(3, 1.5, 0), (None, None, 1), (None, None, 2)]


def test_published_text_file_fails_in_strict_mode(spark, sample_dir):
    with pytest.raises(Exception, match="no valid"):
        bronze_queries.text_file_to_bronze(spark, sample_dir, lenient=False)


def test_rejects_declared_type_that_conflicts_with_table_schema(spark, load):
    df = create_small_dataframe(spark, [(1,)], "n int")
    load(df, JANUARY)
    with pytest.raises(ValueError, match="declared double"):
        load(df, FEBRUARY, declared={"n": "double"})


def test_rejects_column_names_that_differ_only_in_case(spark, lake, tmp_path):
    pq.write_table(pa.table({"Fee": [1.0], "fee": [2.0]}), tmp_path / "data.parquet")
    bronze = lake.bronze("yellow")
    with pytest.raises(ValueError, match="collide"):
        jobs.raw_to_bronze(spark, "yellow", str(tmp_path), bronze.path, bronze.name)
    assert not bronze.exists()


def test_missing_input_warns_and_writes_nothing(spark, lake, promote, tmp_path, caplog):
    bronze = lake.bronze("yellow")
    for raw_path in (tmp_path, tmp_path / "absent.parquet"):
        assert (
            jobs.raw_to_bronze(spark, "yellow", str(raw_path), bronze.path, bronze.name)
            is None
        )
    assert promote(JANUARY) == (None, None)
    assert caplog.text.count("nothing is written") == 4
    assert list(Path(lake.config.root.removeprefix("file:")).iterdir()) == []


def test_corrupt_file_raises_instead_of_being_treated_as_missing(spark, lake, tmp_path):
    # The corrupt file is synthetic.
    (tmp_path / "data.parquet").write_text("this is not Parquet")
    bronze = lake.bronze("yellow")
    with pytest.raises(Exception, match="(?i)footer"):
        jobs.raw_to_bronze(spark, "yellow", str(tmp_path), bronze.path, bronze.name)


def test_validates_names_then_partition_arguments_before_reading():
    mismatched_args = ("ano,mes", "2023")
    with pytest.raises(ValueError, match="Unknown rule"):
        jobs.bronze_to_silver(None, "yellow", "nope", "a", "b", "c", *mismatched_args)
    with pytest.raises(ValueError, match="Unknown mart"):
        jobs.silver_to_gold(None, "nope", "a", "b", "c", *mismatched_args)
    with pytest.raises(ValueError, match="partition keys"):
        jobs.raw_to_bronze(None, "yellow", "a", "b", "c", *mismatched_args)
    with pytest.raises(ValueError, match="partition keys"):
        jobs.bronze_to_silver(
            None, "yellow", "yellow_taxi", "a", "b", "c", *mismatched_args
        )
    with pytest.raises(ValueError, match="partition keys"):
        jobs.silver_to_gold(None, "monthly_revenue", "a", "b", "c", *mismatched_args)


def test_reload_without_valid_trips_clears_downstream_partitions(
    spark, lake, load, promote
):
    for month in (JANUARY, FEBRUARY):
        load(feed(spark, {}, {}), month)
        assert promote(month) == (2, 1)
    load(feed(spark, {"passenger_count": 0.0}), JANUARY)
    assert promote(JANUARY) == (0, 0)
    assert values(lake.silver("yellow").read(), "mes") == [("02",), ("02",)]
    gold_df = spark.table(lake.gold("yellow", "monthly_revenue").name)
    assert values(gold_df, "mes", "total_trips") == [("02", 2)]


def test_cross_month_mart_always_reads_all_silver_partitions(
    spark, lake, load, promote
):
    for month in (JANUARY, FEBRUARY):
        load(feed(spark, {}), month)
        promote(month, "revenue_rollup")
    silver = lake.silver("yellow")
    gold = lake.gold("yellow", "revenue_rollup")
    tables = (silver.path, gold.path, gold.name)
    for partition in (MARCH.arguments, ()):
        assert jobs.silver_to_gold(spark, "revenue_rollup", *tables, *partition) == 10
    totals_df = gold.read().filter("period = 'all'")
    assert values(totals_df, "vendorid", "total_trips") == [(1, 2), (None, 2)]


def test_bronze_load_logs_lossy_cast_counts(spark, load, caplog):
    load(create_small_dataframe(spark, [(1, 1.0)], "n bigint, x float"), JANUARY)
    rows = [(1.5, 1e300), (0.5, 0.5), (2.0, None)]
    load(create_small_dataframe(spark, rows, "n double, x double"), FEBRUARY)
    assert "2 values of n change as bigint" in caplog.text
    assert "1 values of x change as float" in caplog.text


def test_strict_rule_filters_by_given_period(spark, lake, load, caplog):
    load(feed(spark, between("2024-01-02 10:00", "2024-01-02 11:00")), JANUARY.plus(12))
    tables = (
        lake.bronze("yellow").path,
        lake.silver("yellow").path,
        lake.silver("yellow").name,
    )
    arguments = (
        spark,
        "yellow",
        "yellow_taxi_strict",
        *tables,
        *JANUARY.plus(12).arguments,
    )
    assert (
        jobs.bronze_to_silver(*arguments) == 0 and "rejected every row" in caplog.text
    )
    assert jobs.bronze_to_silver(*arguments, period="2024-01,2024-12") == 1
