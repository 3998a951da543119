import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error

from meterlake.operators import prefilter
from meterlake.session import run_concurrently, create_small_dataframe
from meterlake.sources import compaction, layout, merge
from meterlake.sources.partitions import (
    Month,
    parse_partition,
    months_to_partitions,
    months_to_periods,
)
from meterlake.sources.table import PartitionMismatchError, Table
from tests.rows import FEBRUARY, JANUARY, MARCH, list_data_files, values


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "n int, ano string, mes string"
    )


@pytest.fixture
def table(lake, frame) -> Table:
    """Create a table with n=1 in the January partition and n=2 in the February partition."""
    table = lake.bronze("numbers")
    table.replace(
        frame((1, "2023", "01"), (2, "2023", "02")),
        months_to_partitions([JANUARY, FEBRUARY]),
    )
    return table


def held(table: Table) -> list[tuple]:
    """Return the table's (n, mes) rows, asserting that reads by path and catalog name match."""
    rows_by_path = values(table.read(), "n", "mes")
    assert values(table.spark.table(table.name), "n", "mes") == rows_by_path
    return rows_by_path


def make_replace_crash_after_delete(table: Table, partition_dir: str):
    """Return a ``Table.replace`` stub that raises after deleting the partition's existing rows."""
    original_replace = Table.replace

    def failing_replace(target, df, *args):
        if target != table:
            return original_replace(target, df, *args)
        no_marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        empty_df = df.drop(*table.layout().keys).limit(0)
        empty_df.write.options(**no_marker_options).parquet(
            f"{table.path}/{partition_dir}", "overwrite"
        )
        raise InterruptedError

    return failing_replace


def test_replace_is_idempotent_and_only_affects_target_partition(table, frame):
    january_files = list_data_files(f"{table.path}/ano=2023/mes=01")
    for _ in range(2):
        result = table.replace(
            frame((3, "2023", "02"), (3, "2023", "02")), [FEBRUARY.partition]
        )
        assert result == (2, [FEBRUARY.partition])
        assert held(table) == [(1, "01"), (3, "02"), (3, "02")]
    assert list_data_files(f"{table.path}/ano=2023/mes=01") == january_files


def test_replace_truncates_target_partition_with_no_input_rows(table, frame):
    table.replace(frame((3, "2023", "03")), months_to_partitions([FEBRUARY, MARCH]))
    assert held(table) == [(1, "01"), (3, "03")]
    assert table.finished_at(FEBRUARY.partition) is not None


def test_partial_partition_spec_replaces_all_subpartitions(table, frame):
    table.replace(frame((9, "2024", "01")), [Month(2024, 1).partition])
    table.replace(frame((3, "2023", "03")), [{"ano": "2023"}])
    assert held(table) == [(3, "03"), (9, "01")]


def test_overwrite_replaces_all_partitions_and_preserves_partition_keys(table, frame):
    table.overwrite(frame((3, "2023", "03")))
    assert held(table) == [(3, "03")]
    assert table.layout().keys == ("ano", "mes")


@pytest.mark.parametrize("keys", [("ano", "mes"), ()])
def test_overwrite_replaces_schema_and_partitions(spark, table, frame, keys):
    table.append(frame((3, "2023", "01")).withColumn("old", lit("gone")))
    table.overwrite(frame((2, "2023", "03")).selectExpr("n + 0.75D AS n", *keys))
    for df in (table.read(), spark.table(table.name), spark.read.parquet(table.path)):
        assert df.columns == ["n", *keys] and values(df, "n") == [(2.75,)]
    assert table.partitions() == [MARCH.partition if keys else {}]
    if keys:
        assert values(spark.sql(f"SHOW PARTITIONS {table.name}")) == [
            ("ano=2023/mes=03",)
        ]


def test_replace_rejects_lossy_cast_to_table_schema(table, frame):
    february_df = frame((3, "2023", "02"))
    with pytest.raises(Exception, match="would alter the value 2.75"):
        table.replace(
            february_df.withColumn("n", col("n") - 0.25), [FEBRUARY.partition]
        )
    assert held(table) == [(1, "01"), (2, "02")]
    table.replace(february_df.withColumn("n", col("n") * 1.0), [FEBRUARY.partition])
    assert held(table) == [(1, "01"), (3, "02")]


@pytest.mark.parametrize(
    "stray", [("2023", "01"), ("2024", "02"), ("2023", None), (None, None)]
)
def test_row_outside_target_partitions_aborts_write(table, frame, stray):
    finished_at = table.finished_at(FEBRUARY.partition)
    with pytest.raises(PartitionMismatchError):
        table.replace(
            frame((3, "2023", "02"), (4, *stray)).repartition(2), [FEBRUARY.partition]
        )
    assert held(table) == [(1, "01"), (2, "02")]
    assert table.finished_at(FEBRUARY.partition) == finished_at


@pytest.mark.parametrize("partition_by", [(), ("ano", "mes")])
def test_failed_write_preserves_existing_rows(lake, frame, partition_by):
    table = lake.bronze("numbers")
    table.overwrite(frame((1, "2023", "01")), partition_by)
    failing_df = (
        frame((2, "2023", "01"))
        .repartition(2)
        .withColumn("n", raise_error(lit("lost")))
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert held(table) == [(1, "01")]


def test_retried_task_writes_and_counts_rows_exactly_once(table, frame):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The machine is lost")

    df = frame(*((n, "2023", "02") for n in (3, 4, 5))).repartition(2)
    result = table.replace(df.mapInArrow(fail_first_attempt, df.schema), None)
    assert result == (3, [FEBRUARY.partition])
    assert held(table) == [(1, "01"), (3, "02"), (4, "02"), (5, "02")]


def test_append_ignores_uncommitted_output_of_crashed_job(table, frame):
    # This is where Hadoop keeps the output of a finished task until its job is committed.
    uncommitted_path = f"{table.path}/_temporary/0/task_202301010000_0001_m_000000"
    frame((3, "2023", "02")).write.partitionBy("ano", "mes").parquet(uncommitted_path)
    table.append(frame((3, "2023", "02")))
    assert held(table) == [(1, "01"), (2, "02"), (3, "02")]


def test_initial_write_reports_only_non_empty_partitions(lake, frame):
    table = lake.bronze("numbers")
    result = table.replace(
        frame((1, "2023", "02")), months_to_partitions([JANUARY, FEBRUARY])
    )
    assert result == (1, [FEBRUARY.partition])
    assert table.finished_at(JANUARY.partition) is not None


def test_compaction_preserves_rows_and_skips_compacted_partitions(table, frame):
    january_files = list_data_files(f"{table.path}/ano=2023/mes=01")
    table.append(
        frame(*((n, "2023", "02") for n in (2, 3, None, 4, 5, 6))).repartition(4)
    )
    rows_before = held(table)
    january_result, (partition, files_before, files_after) = compaction.compact(table)
    assert january_result == (JANUARY.partition, 1, 1)
    assert (partition, files_after) == (FEBRUARY.partition, 1) and files_before > 2
    assert held(table) == rows_before
    assert list_data_files(f"{table.path}/ano=2023/mes=01") == january_files
    assert [result[1:] for result in compaction.compact(table)] == [(1, 1), (1, 1)]


def test_compaction_recovers_from_crash_during_partition_swap(
    table, frame, monkeypatch
):
    table.append(frame(*((n, "2023", "02") for n in range(6))).repartition(4))
    rows_before = held(table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Table, "replace", make_replace_crash_after_delete(table, "ano=2023/mes=02")
        )
        compaction.compact(table)
    assert values(table.read(), "n") == [(1,)]
    compaction.compact(table)
    assert held(table) == rows_before
    assert merge.get_backup_table(table).read().isEmpty()


def test_new_column_is_visible_to_all_readers_without_rewrite(spark, table, frame):
    january_files = list_data_files(f"{table.path}/ano=2023/mes=01")
    spark.table(table.name).collect()
    table.replace(
        frame((3, "2023", "02")).withColumn("Fee", lit(0.5)), [FEBRUARY.partition]
    )
    for df in (table.read(), spark.table(table.name), spark.read.parquet(table.path)):
        assert values(df, "n", "fee") == [(1, None), (3, 0.5)]
    assert values(table.read([JANUARY.partition]), "n", "fee") == [(1, None)]
    assert list_data_files(f"{table.path}/ano=2023/mes=01") == january_files


def test_read_prunes_partitions(table):
    files = table.read([FEBRUARY.partition]).inputFiles()
    assert files and all("/mes=02/" in path for path in files)
    assert table.read([MARCH.partition]).collect() == []


def test_replace_rejects_missing_partition_columns(lake, frame):
    table = lake.bronze("numbers")
    with pytest.raises(ValueError, match="lack the partition columns"):
        table.replace(frame((1, "2023", "01")).drop("mes"), [JANUARY.partition])
    assert not table.exists()


def test_replace_rejects_unknown_partition_keys(table, frame):
    with pytest.raises(ValueError, match="is partitioned by"):
        table.replace(frame((1, "2023", "01")), [{"n": "1"}])


@pytest.mark.parametrize(
    "value", ["o'clock", "a/b=c", "50% *", "{x}", "back\\slash", "a b+c"]
)
def test_partition_values_support_special_characters(spark, lake, value):
    table = lake.bronze("labels")
    table.overwrite(
        create_small_dataframe(spark, [(1, value), (2, "other")], "n int, k string"),
        ["k"],
    )
    assert values(table.read([{"k": value}])) == [(1, value)]
    table.replace(table.read().limit(0), [{"k": value}])
    assert values(table.read()) == values(spark.table(table.name)) == [(2, "other")]


def test_partitions_can_be_written_concurrently(spark, lake, frame):
    table = lake.bronze("numbers")
    months = JANUARY.through(Month(2023, 8))

    def write_month(month):
        table.replace(
            frame((month.month, *month.partition.values())), [month.partition]
        )

    run_concurrently(spark, write_month, months)
    assert held(table) == [(month.month, month.partition["mes"]) for month in months]


def test_layout_is_detected_during_concurrent_initial_write(
    spark, frame, tmp_path, monkeypatch
):
    def read_after_concurrent_write(*args, **kwargs):
        frame((1, "2023", "01")).write.partitionBy("ano", "mes").parquet(
            str(tmp_path), "append"
        )
        (tmp_path / "ano=2022").mkdir()
        return original_read(*args, **kwargs)

    original_read = layout.read_if_present
    monkeypatch.setattr(layout, "read_if_present", read_after_concurrent_write)
    assert Table(spark, str(tmp_path)).layout().keys == ("ano", "mes")


def test_register_is_idempotent_and_does_not_rewrite_files(spark, table):
    files = list_data_files(table.path)
    table.unregister()
    assert not spark.catalog.tableExists(table.name)
    table.register()
    table.register()
    assert held(table) == [(1, "01"), (2, "02")]
    assert list_data_files(table.path) == files


def test_first_write_in_new_session_registers_existing_partitions(table, frame):
    table.unregister()
    table.replace(frame((3, "2023", "03")), [MARCH.partition])
    assert held(table) == [(1, "01"), (2, "02"), (3, "03")]


def test_plain_parquet_directory_can_be_registered_and_updated(lake, frame):
    table = lake.bronze("numbers")
    frame((1, "2023", "01"), (2, "2023", "02")).write.partitionBy("ano", "mes").parquet(
        table.path
    )
    table.register()
    table.replace(frame((3, "2023", "02")), [FEBRUARY.partition])
    assert held(table) == [(1, "01"), (3, "02")]


def test_rejects_table_name_registered_at_another_location(spark, lake, table, frame):
    conflicting_table = Table(spark, lake.folder("elsewhere"), table.name)
    with pytest.raises(ValueError, match="stands for"):
        conflicting_table.overwrite(frame((3, "2023", "03")))
    with pytest.raises(ValueError, match="stands for"):
        conflicting_table.unregister()
    assert not conflicting_table.exists()


def test_overwrite_rejects_directory_containing_other_tables(spark, lake, table, frame):
    with pytest.raises(ValueError, match="other than a table"):
        Table(spark, lake.config.root).overwrite(frame((3, "2023", "03")))
    assert held(table) == [(1, "01"), (2, "02")]


def test_read_rejects_directory_with_transaction_log(spark, frame, tmp_path):
    frame((1, "2023", "01")).write.parquet(str(tmp_path), mode="append")
    (tmp_path / "_delta_log").mkdir()
    with pytest.raises(ValueError, match="transaction log"):
        Table(spark, str(tmp_path)).read()


def test_write_creates_missing_database(spark, lake, frame):
    table = Table(
        spark, lake.folder("numbers"), f"{lake.config.database}_other.numbers"
    )
    table.replace(frame((1, "2023", "01")), [JANUARY.partition])
    assert held(table) == [(1, "01")]


def test_table_path_supports_spaces_and_trailing_slash(spark, lake, frame):
    table = Table(spark, lake.folder("two words") + "/", lake.bronze("numbers").name)
    for number in (1, 2):
        table.replace(frame((number, "2023", "01")), [JANUARY.partition])
    assert held(table) == [(2, "01")]


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(spark, lake):
    def upsert(*rows):
        merge.upsert(
            table,
            create_small_dataframe(spark, rows, "k int, v int, p string"),
            ["k", "p"],
            ["p"],
        )

    table = lake.gold("any", "totals")
    upsert((1, 1, "a"), (None, 1, "a"), (2, 1, "a"), (1, 1, "b"))
    other_partition_files = list_data_files(f"{table.path}/p=b")
    for _ in range(2):
        upsert((1, 2, "a"), (None, 2, "a"), (3, 2, "a"))
    expected = [(1, 1, "b"), (1, 2, "a"), (2, 1, "a"), (3, 2, "a"), (None, 2, "a")]
    assert values(table.read()) == expected
    assert list_data_files(f"{table.path}/p=b") == other_partition_files


def test_upsert_recovers_from_crash_during_partition_swap(spark, lake, monkeypatch):
    def upsert(*rows):
        merge.upsert(
            table,
            create_small_dataframe(spark, rows, "k int, v int, p string"),
            ["k"],
            ["p"],
        )

    table = lake.gold("any", "totals")
    upsert((1, 1, "a"))
    upsert((2, 1, "a"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", make_replace_crash_after_delete(table, "p=a"))
        upsert((1, 2, "a"))
    assert values(table.read()) == []
    upsert((1, 2, "a"))
    assert (
        values(table.read())
        == values(spark.table(table.name))
        == [(1, 2, "a"), (2, 1, "a")]
    )


@pytest.mark.parametrize("max_cells", [1, 100])
def test_append_new_rows_skips_duplicates(spark, lake, monkeypatch, max_cells):
    monkeypatch.setattr(prefilter, "MAX_FILTER_CELLS", max_cells)
    table = lake.bronze("numbers")
    times = [None, -5, 10**9]
    rows = [(n, time, p) for n in (1, None) for time in times for p in "ab"]
    for batch in (rows[::3], rows * 2, rows):
        frame = create_small_dataframe(spark, batch, "n int, t bigint, p string")
        merge.append_new_rows(table, frame, ["p"], "t")
    assert (
        values(table.read())
        == values(spark.table(table.name))
        == sorted(rows, key=repr)
    )


def test_writes_preserve_session_config(spark, table, frame):
    conf_before = spark.conf.getAll
    run_concurrently(
        spark,
        lambda month: table.replace(frame((3, "2024", month)), None),
        ["01", "02"],
    )
    assert spark.conf.getAll == conf_before


def test_parse_partition_trims_whitespace_and_accepts_empty_input():
    assert parse_partition(" ano , MES", "2023, 01 ") == {"ano": "2023", "mes": "01"}
    assert parse_partition("", " ") == {}


@pytest.mark.parametrize(
    "keys, values",
    [("ano,mes", "2023"), ("", "2023"), ("ano,mes", "2023,"), ("ano,ano", "1,2")],
)
def test_parse_partition_rejects_invalid_arguments(keys, values):
    with pytest.raises(ValueError, match="partition"):
        parse_partition(keys, values)


def test_month_arithmetic_crosses_year_boundaries():
    months = Month.parse("2022-11").through(Month.parse("2023-02"))
    assert list(map(str, months)) == ["2022-11", "2022-12", "2023-01", "2023-02"]
    assert JANUARY.plus(-1) == Month(2022, 12)
    assert FEBRUARY.through(JANUARY) == []


def test_adjacent_months_merge_into_one_period():
    periods = months_to_periods([MARCH, JANUARY, Month(2022, 12), JANUARY])
    assert [(str(period.start), str(period.end)) for period in periods] == [
        ("2022-12-01", "2023-02-01"),
        ("2023-03-01", "2023-04-01"),
    ]
