"""Tests for the CLI, run against a lake built from the example configuration."""

from pathlib import Path

import pytest

from meterlake import cli
from meterlake.plans.config import LakeConfig
from meterlake.plans.lake import Lake
from meterlake.sources import raw
from meterlake.sources.feeds import (
    CURRENT_FEED,
    FOR_HIRE_FEED,
    ZONES_TABLE,
    Feeds,
    filter_by_months,
)
from tests.compare import assert_matches_sql, select, with_shared_views
from tests.rows import FEBRUARY, JANUARY, MARCH, list_data_files, feed, values

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "lake.yaml"
MARCH_TRIPS = "FROM current_clean WHERE mes = '03'"


@pytest.fixture(scope="module")
def config(spark, small_dir, tmp_path_factory) -> str:
    """Path to the example config, rooted in a scratch folder with March data for two datasets."""
    pytest.importorskip("yaml")
    scratch = Lake.scratch(spark).config
    feeds = Feeds(spark, small_dir)
    for dataset, table in (("yellow", CURRENT_FEED), ("fhv", FOR_HIRE_FEED)):
        march_df = filter_by_months(feeds.read(table), [MARCH]).drop("file_month")
        march_df.write.parquet(
            f"{scratch.root}/published/drops/{dataset}/2023-03.parquet"
        )
    feeds.read(ZONES_TABLE).write.parquet(
        f"{scratch.root}/published/taxi_zones.parquet"
    )
    text = EXAMPLE_CONFIG_PATH.read_text().replace("/data/", f"{scratch.root}/")
    path = tmp_path_factory.mktemp("config") / "lake.yaml"
    path.write_text(text.replace("database: default", f"database: {scratch.database}"))
    return str(path)


@pytest.fixture(scope="module")
def example(spark, config) -> Lake:
    """The example lake after a February-March run, which exits 1 due to missing source files."""
    arguments = ["run", "--config", config, "--month", "2023-02", "--until", "2023-03"]
    assert cli.main(arguments, spark) == 1
    return Lake(spark, LakeConfig.load(config))


@pytest.fixture
def command(spark, config, example, capsys):
    """Run a command on the example lake, check its exit status and return its stdout."""

    def run(command_line: str, status: int = 0) -> str:
        capsys.readouterr()
        assert cli.main([*command_line.split(), "--config", config], spark) == status
        return capsys.readouterr().out

    return run


def test_resume_skips_completed_tasks(command):
    lines = [line.split() for line in command("run --resume").splitlines()]
    assert len(lines) == 14
    assert {(dataset, status) for dataset, _, status in lines} == {
        ("yellow", "up_to_date"),
        ("green", "no_input"),
        ("fhv", "up_to_date"),
    }
    fetch_lines = command("fetch --month 2023-03 --resume", status=1).splitlines()
    assert fetch_lines == [
        "yellow raw up_to_date",
        "green raw failed",
        "fhv raw up_to_date",
    ]


def test_answer_output_matches_reference_sql(spark, small_dir, command, tmp_path):
    command(f"answer --dataset yellow --output {tmp_path}")
    expected = {
        "amount_by_month": "ano, mes, round(avg(total_amount), 2) AS media_valor_total_recebido",
        "passengers_by_hour_2023-03": "hour(pickup)::INT AS hora_do_dia, "
        "round(avg(passenger_count)::DECIMAL(18, 9), 2)::DOUBLE AS media_passageiros",
    }
    for name, columns in expected.items():
        sql = with_shared_views(f"SELECT {columns} {MARCH_TRIPS} GROUP BY ALL")
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), small_dir, sql)


def test_profile_flags_pickups_outside_requested_months(
    spark, small_dir, command, tmp_path
):
    command(f"profile --dataset yellow --month 2023-03 --output {tmp_path}")
    sections = {
        "extent",
        "schema",
        "missing_values",
        "summary",
        "violations",
        "samples",
    }
    assert {folder.name for folder in tmp_path.iterdir()} == sections
    violations_df = spark.read.parquet(str(tmp_path / "violations"))
    out_of_scope_sql = "FROM current_rows WHERE mes = '03' AND date_trunc('month', pickup) <> file_month"
    counts = dict(values(violations_df, "check_name", "n_violations"))
    assert counts["out_of_scope"] == len(select(small_dir, out_of_scope_sql)) > 0


def test_verify_reports_only_columns_dropped_by_declared_schema(
    spark, command, tmp_path
):
    for dataset, dropped in (
        ("yellow", []),
        ("fhv", [("affiliated_base_number",), ("sr_flag",)]),
    ):
        command(f"verify --dataset {dataset} --output {tmp_path / dataset}")
        altered_df = spark.read.parquet(str(tmp_path / dataset / "altered"))
        assert values(altered_df, "column_name") == dropped


def test_reconcile_reports_no_stale_months_after_run(spark, command, tmp_path):
    command(f"reconcile --dataset yellow --output {tmp_path}")
    assert values(spark.read.parquet(str(tmp_path / "months")), "mes", "stale") == [
        ("03", False)
    ]


def test_register_restores_catalog_without_rewriting_data(spark, example, command):
    files_before = list_data_files(example.config.root)
    for table in example.tables():
        table.unregister()
    command("register")
    assert spark.table(f"{example.config.database}.gold_monthly_revenue").count() == 1
    assert all(spark.catalog.tableExists(table.name) for table in example.tables())
    assert list_data_files(example.config.root) == files_before


def test_stream_processes_new_inbox_files(spark, small_dir, example, command):
    [inbox] = example.dataset("yellow").inboxes
    for month in (FEBRUARY, MARCH):
        filter_by_months(
            Feeds(spark, small_dir).read(CURRENT_FEED), [month]
        ).write.parquet(inbox, "append")
        command("stream --dataset yellow --name monthly_revenue")
    live_table = example.live("yellow", "monthly_revenue")
    sql = "SELECT mes, count(*) AS total_trips FROM current_clean WHERE mes <= '03' GROUP BY mes"
    assert_matches_sql(
        live_table.read().select("mes", "total_trips"),
        small_dir,
        with_shared_views(sql),
    )
    assert live_table in example.tables()


def test_compact_rewrites_only_fragmented_tables(spark, example, command):
    fragmented_table = example.live("yellow", "scattered")
    fragmented_table.append(
        spark.range(0, 9, 1, 3).selectExpr("id", "'a' AS key"), ["key"]
    )
    [report_line] = [line for line in command("compact").splitlines() if "/" in line]
    assert [cell.strip() for cell in report_line.split("|")[2:4]] == ["3", "1"]
    assert fragmented_table.read().count() == 9


def test_failed_task_sets_exit_status(spark, lake, tmp_path, capsys):
    config = tmp_path / "lake.json"
    config.write_text(
        f'{{"root": "{lake.config.root}", "datasets": [{{"name": "pedicab"}}]}}'
    )
    assert cli.main(["run", "--config", str(config), "--month", "2023-01"], spark) == 1
    assert capsys.readouterr().out == "pedicab bronze no_input\npedicab silver failed\n"


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("fetch", "which months"),
        ("run --until 2023-03", "needs a --month"),
        ("profile --dataset green", "no table"),
        ("verify --dataset green", "no delivered files"),
        ("stream --dataset green --name silver", "no inboxes"),
        ("reconcile --dataset pedicab", "Unknown dataset"),
    ],
)
def test_invalid_command_prints_error(spark, config, capsys, line, complaint):
    assert cli.main([*line.split(), "--config", config], spark) == 2
    assert complaint in capsys.readouterr().err


def test_single_job_runs_without_config(spark, lake, capsys):
    raw.land_feed(feed(spark, {}, {}), lake.raw("yellow"))
    bronze = lake.bronze("yellow")
    folder = raw.month_folder(lake.raw("yellow"), JANUARY)
    command_line = (
        f"raw-to-bronze --dataset yellow --raw-path {folder} --bronze-path {bronze.path} "
        f"--table-name {bronze.name} --partition-keys ano,mes --partition-values 2023,01"
    )
    assert cli.main(command_line.split(), spark) == 0
    assert capsys.readouterr().out == "written 2\n"


def test_query_prints_results(spark, small_dir, capsys):
    assert cli.main(["query", "quality_report", "--data-dir", small_dir], spark) == 0
    assert "zero_distance_charged" in capsys.readouterr().out
