from contextlib import suppress
from datetime import date

import pytest

from meterlake.marts.registry import MARTS as ALL_MARTS
from meterlake.plans import run_queries, runs, schedule
from meterlake.plans.config import DatasetConfig, LakeConfig
from meterlake.plans.lake import Lake, sql_step
from meterlake.quality.registry import AUDITS
from meterlake.quality.rules import STANDARD_RULE
from meterlake.sources import catalog, files, parquet, raw
from meterlake.sources.feeds import (
    CURRENT_FEED,
    FOR_HIRE_FEED,
    ZONES_TABLE,
    Feeds,
    by_month,
)
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    DEFAULT_TRIP,
    between,
    list_data_files,
    feed,
    values,
)
from tests.work import measured

MARTS = {"monthly_revenue": "takings", "hourly_passengers": None}
IN_FEBRUARY = {"file_month": date(2023, 2, 1)}


def landed(spark, dataset: DatasetConfig, **settings) -> Lake:
    """Create a lake whose raw zone has two January trips (one invalid) and two February trips."""
    lake = Lake.scratch(spark, dataset, **settings)
    trips = feed(spark, {}, {"total_amount": -1.0}, IN_FEBRUARY, IN_FEBRUARY)
    assert raw.land_feed(trips, lake.raw(dataset.name)) == [JANUARY, FEBRUARY]
    return lake


@pytest.fixture
def lake(spark) -> Lake:
    return landed(spark, DatasetConfig("yellow", "yellow_taxi", MARTS))


def get_task_statuses(results) -> dict[str, str]:
    return {result.task: result.status for result in results}


def snapshot_tables(lake: Lake) -> list[tuple]:
    """Return each table's schema and rows, read by path and by name, without ingestion time."""
    tables = lake.tables()
    assert len(tables) == 4
    table_dfs = [
        df for table in tables for df in (table.read(), lake.spark.table(table.name))
    ]
    comparable_dfs = [df.drop("_ingestion_timestamp") for df in table_dfs]
    return [(df.dtypes, values(df)) for df in comparable_dfs]


def test_run_month_writes_all_layers_and_is_idempotent(spark, lake):
    for _ in range(2):
        assert [
            (r.task, r.status, r.row_count) for r in runs.run_month(lake, JANUARY)
        ] == [
            ("bronze", "written", 2),
            ("silver", "written", 1),
            ("gold_monthly_revenue", "written", 1),
            ("gold_hourly_passengers", "written", 1),
        ]
    revenue_df = spark.table(f"{lake.config.database}.takings")
    assert values(revenue_df, "mes", "total_trips") == [("01", 1)]


def test_month_without_input_file_is_noop(lake):
    runs.run_month(lake, JANUARY)
    files_before = list_data_files(lake.config.root)
    assert set(get_task_statuses(runs.run_month(lake, MARCH)).values()) == {"no_input"}
    assert list_data_files(lake.config.root) == files_before


def test_backfill_with_schema_drift_matches_monthly_runs(spark):
    backfill_lake, monthly_lake = (
        landed(spark, DatasetConfig("yellow", "yellow_taxi", MARTS)) for _ in range(2)
    )
    drifted_df = feed(spark, IN_FEBRUARY).selectExpr(
        "INT(passenger_count) AS Passenger_Count",
        "0.5D AS fee",
        "* EXCEPT (passenger_count, extra)",
    )
    for lake in (backfill_lake, monthly_lake):
        raw.land_feed(drifted_df, lake.raw("yellow"))
    runs.raise_failures(runs.backfill(backfill_lake, JANUARY, MARCH))
    for month in JANUARY.through(MARCH):
        runs.raise_failures(runs.run_month(monthly_lake, month))
    assert snapshot_tables(backfill_lake) == snapshot_tables(monthly_lake)


def test_resume_skips_completed_partitions_and_overwrites_partial_writes(lake):
    runs.run_month(lake, JANUARY)
    runs.run_months(lake, [FEBRUARY], only=["bronze"])
    completed_files = list_data_files(lake.config.root)
    partial_df = STANDARD_RULE(lake.bronze("yellow").read([FEBRUARY.partition])).limit(
        1
    )
    partial_df.write.partitionBy("ano", "mes").parquet(
        lake.silver("yellow").path, mode="append"
    )

    bronze, *downstream = runs.backfill(lake, JANUARY, FEBRUARY, resume=True)
    assert bronze.status == "up_to_date"
    assert {(result.status, result.months) for result in downstream} == {
        ("written", (FEBRUARY,))
    }
    assert completed_files <= list_data_files(lake.config.root)
    assert values(lake.silver("yellow").read(), "mes") == [("01",), ("02",), ("02",)]


class SimulatedCrash(BaseException):
    """Simulate a process crash. Extends BaseException to bypass the pipeline's error handlers."""


def test_resume_after_crash_at_every_step_matches_uninterrupted_run(
    spark, lake, monkeypatch
):
    baseline_lake = landed(spark, lake.dataset("yellow"))
    runs.raise_failures(runs.run_months(baseline_lake))
    crash_points = set()

    def crash_once_per_target(
        module, name, before_crash=lambda func, *args: func(*args)
    ):
        original_func = getattr(module, name)

        def crashing_wrapper(first_arg, target, *args):
            if (name, target) in crash_points:
                return original_func(first_arg, target, *args)
            crash_points.add((name, target))
            before_crash(original_func, first_arg, target, *args)
            raise SimulatedCrash

        monkeypatch.setattr(module, name, crashing_wrapper)

    def write_truncated(write, session, path, content):
        write(session, path, content[: len(content) // 2])

    crash_once_per_target(parquet, "_write")
    crash_once_per_target(files, "write_bytes", write_truncated)
    crash_once_per_target(catalog, "create_or_extend")
    results = None
    while results is None:
        with suppress(SimulatedCrash):
            results = runs.run_months(lake, resume=True)
    runs.raise_failures(results)
    assert len(crash_points) == 20
    assert snapshot_tables(lake) == snapshot_tables(baseline_lake)


def test_resume_reprocesses_republished_file_in_all_layers(spark):
    lake = landed(
        spark, DatasetConfig("yellow", "yellow_taxi", {**MARTS, "revenue_rollup": None})
    )
    runs.backfill(lake, JANUARY, FEBRUARY)
    assert set(
        get_task_statuses(runs.backfill(lake, JANUARY, FEBRUARY, True)).values()
    ) == {"up_to_date"}
    raw.land_feed(feed(spark, {}, {}, {}), lake.raw("yellow"))
    assert {r.months for r in runs.backfill(lake, JANUARY, FEBRUARY, True)} == {
        (JANUARY,)
    }
    gold_df = lake.gold("yellow", "monthly_revenue").read()
    assert values(gold_df, "mes", "total_trips") == [("01", 3), ("02", 2)]


def test_failed_backfill_preserves_completed_batches(spark):
    dataset = DatasetConfig("yellow", "yellow_taxi", columns={"vendorid": "int"})
    lake = landed(spark, dataset, months_per_write=2)
    raw.land_feed(
        feed(spark, {"file_month": date(2023, 3, 1), "vendorid": 2**40}),
        lake.raw("yellow"),
    )
    assert get_task_statuses(runs.run_months(lake)) == {
        "bronze": "failed",
        "silver": "blocked",
    }
    raw.land_feed(feed(spark, {"file_month": date(2023, 3, 1)}), lake.raw("yellow"))
    bronze, silver = runs.run_months(lake, resume=True)
    assert (bronze.months, silver.months) == ((MARCH,), (JANUARY, FEBRUARY, MARCH))
    assert lake.bronze("yellow").read().count() == 5


def test_cross_month_mart_reads_only_changed_partitions(spark):
    def refresh_and_get_total_trips(month):
        runs.raise_failures(runs.run_months(lake, [month], only=["gold"]))
        rollup_df = lake.gold("yellow", "revenue_rollup").read()
        return (
            rollup_df.filter("period = 'all' AND vendorid IS NULL").first().total_trips
        )

    lake = landed(
        spark, DatasetConfig("yellow", "yellow_taxi", {"revenue_rollup": None})
    )
    runs.run_months(lake, only=["bronze", "silver"])
    assert refresh_and_get_total_trips(FEBRUARY) == 3

    raw.land_feed(feed(spark, {}, {}, {}), lake.raw("yellow"))
    runs.run_months(lake, [JANUARY], only=["bronze", "silver"])
    assert refresh_and_get_total_trips(FEBRUARY) == 5

    # Deliberately corrupt the January partition so that rereading it would fail.
    for file in list_data_files(f"{lake.silver('yellow').path}/ano=2023/mes=01"):
        file.write_text("this is not Parquet")
    assert refresh_and_get_total_trips(FEBRUARY) == 5


def test_rollup_drops_partitions_removed_by_overwrite(spark):
    lake = landed(
        spark, DatasetConfig("yellow", "yellow_taxi", {"revenue_rollup": None})
    )
    runs.raise_failures(runs.run_months(lake))
    lake.silver("yellow").overwrite(lake.silver("yellow").read([FEBRUARY.partition]))
    runs.raise_failures(runs.run_months(lake, [FEBRUARY], only=["gold"]))
    assert set(values(lake.gold("yellow", "revenue_rollup").read(), "total_trips")) == {
        (2,)
    }


def test_republished_empty_file_clears_partition(spark, tmp_path):
    dataset = DatasetConfig(
        "yellow", "yellow_taxi", MARTS, endpoint_template="{year}/{month}"
    )
    lake = Lake.scratch(spark, dataset, publisher_root=str(tmp_path))
    for trips in ([{}], []):
        feed(spark, *trips).write.parquet(
            lake.endpoint(dataset, JANUARY), mode="overwrite"
        )
        results = runs.run_month(lake, JANUARY, resume=True)
        assert [result.row_count for result in results] == [len(trips)] * 5
    assert all(table.read().isEmpty() for table in lake.tables())


def test_failed_fetch_blocks_month_despite_existing_raw_file(spark, tmp_path):
    dataset = DatasetConfig("yellow", "yellow_taxi", endpoint_template="{year}/{month}")
    lake = landed(spark, dataset, publisher_root=str(tmp_path))
    feed(spark, {}).write.parquet(lake.endpoint(dataset, FEBRUARY))
    assert [
        (r.task, r.status, *r.months) for r in runs.backfill(lake, JANUARY, FEBRUARY)
    ] == [
        *((task, "written", FEBRUARY) for task in ("raw", "bronze", "silver")),
        ("raw", "failed", JANUARY),
        *((task, "blocked", JANUARY) for task in ("bronze", "silver")),
    ]
    assert values(schedule.ingest_and_promote(lake, [JANUARY, FEBRUARY])) == [
        ("yellow", "2023", "01", "failed", "blocked", 2, 0, 0),
        ("yellow", "2023", "02", "landed", "written", 1, 1, 1),
    ]


def test_run_report_does_not_rescan_trips(spark, tmp_path):
    dataset = DatasetConfig("yellow", "yellow_taxi", endpoint_template="{year}/{month}")
    lake = Lake.scratch(spark, dataset, publisher_root=str(tmp_path))
    feed(spark, *[{}] * 1000).coalesce(2).write.parquet(lake.endpoint(dataset, JANUARY))
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        report_rows = values(schedule.ingest_and_promote(lake, [JANUARY]))
    assert report_rows == [
        ("yellow", "2023", "01", "landed", "written", 1000, 1000, 1000)
    ]
    # Landing, bronze and silver each read the trips once.
    assert 3000 <= metrics["read"] < 3100
    assert spark.conf.getAll == original_conf


def test_run_report_handles_duplicates_nulls_empty_files_and_schema_drift(
    spark, tmp_path
):
    dataset = DatasetConfig("yellow", "yellow_taxi", endpoint_template="{year}/{month}")
    unpublished_dataset = DatasetConfig(
        "green", endpoint_template="green/{year}/{month}"
    )
    lake = Lake.scratch(
        spark, dataset, unpublished_dataset, publisher_root=str(tmp_path)
    )
    trips = feed(spark, {}, {}, {"vendorid": None}, dict.fromkeys(DEFAULT_TRIP))
    trips.repartition(3).write.parquet(lake.endpoint(dataset, JANUARY))
    feed(spark).write.parquet(lake.endpoint(dataset, FEBRUARY))
    existing_df = feed(spark, IN_FEBRUARY, {"file_month": date(2023, 3, 1)})
    raw.land_feed(
        existing_df.withColumn("vendorid", existing_df.vendorid.cast("int")),
        lake.raw("yellow"),
    )
    runs.raise_failures(runs.run_months(lake))
    assert values(schedule.ingest_and_promote(lake, JANUARY.through(MARCH))) == [
        *(
            ("green", "2023", month, "failed", "blocked", 0, 0, 0)
            for month in ("01", "02", "03")
        ),
        ("yellow", "2023", "01", "landed", "written", 4, 4, 2),
        ("yellow", "2023", "02", "landed", "written", 0, 0, 0),
        ("yellow", "2023", "03", "failed", "blocked", 1, 1, 1),
    ]


def test_configured_monthly_run_uses_isolated_registries_and_fresh_state(
    spark, awkward_dir
):
    for _ in range(2):
        report_df = run_queries.configured_monthly_run(spark, awkward_dir)
        statuses = {row[:2]: row.status for row in report_df.collect()}
        assert statuses["green", "gold_monthly_revenue"] == "written"
        assert (
            statuses["green", "gold_lateness"] == statuses["fhv", "silver"] == "failed"
        )


def test_daily_marts_recompute_only_affected_days(spark):
    def land_and_run(month, *trips):
        raw.land_feed(
            feed(spark, *({**trip, "file_month": date(*month, 1)} for trip in trips)),
            raw_zone,
        )
        runs.raise_failures(runs.run_month(lake, month))
        peaks_df = lake.gold("yellow", "peak_trips_in_progress").read()
        refunds_df = lake.findings("yellow", "refunds").read()
        return {f"{row[0]:%m-%d}": row[1] for row in peaks_df.collect()}, values(
            refunds_df, "matched"
        )

    dataset = DatasetConfig(
        "yellow", "yellow_taxi", {"peak_trips_in_progress": None}, audits=["refunds"]
    )
    lake = Lake.scratch(spark, dataset)
    raw_zone = lake.raw("yellow")
    overnight_trip = between("2023-02-28 23:50", "2023-03-01 00:20")
    land_and_run(JANUARY, {}, {})
    land_and_run(FEBRUARY, overnight_trip)
    # Deliberately corrupt the January partitions so that rereading them would fail.
    for table in (lake.bronze("yellow"), lake.silver("yellow")):
        for file in list_data_files(f"{table.path}/ano=2023/mes=01"):
            file.write_text("this is not Parquet")
    early_trip = between("2023-03-01 00:10", "2023-03-01 01:00")
    refund = {"total_amount": -10.0}
    prior_peaks = {"01-02": 2, "02-28": 1}
    assert land_and_run(MARCH, early_trip, overnight_trip | refund) == (
        prior_peaks | {"03-01": 2},
        [(0,), (0,), (1,)],
    )
    revised_trip = between("2023-03-09 10:00", "2023-03-09 11:00")
    assert land_and_run(MARCH, revised_trip) == (
        prior_peaks | {"03-01": 1, "03-09": 1},
        [(0,)] * 3,
    )


def test_task_failure_does_not_block_independent_tasks(spark):
    lake = landed(
        spark, DatasetConfig("yellow", "yellow_taxi", {"misspelt": None, **MARTS})
    )
    results = runs.run_month(lake, JANUARY)
    assert [result.task for result in results if result.status != "written"] == [
        "gold_misspelt"
    ]
    with pytest.raises(ValueError, match="Unknown mart"):
        runs.raise_failures(results)


def test_failed_load_blocks_downstream_layers(spark):
    invalid_schema = {"store_and_fwd_flag": "int"}
    lake = landed(
        spark, DatasetConfig("yellow", "yellow_taxi", MARTS, columns=invalid_schema)
    )
    assert list(get_task_statuses(runs.run_month(lake, JANUARY)).values()) == [
        "failed",
        *["blocked"] * 3,
    ]


def test_rerun_overwrites_silver_and_quarantine_partitions(spark):
    lake = landed(spark, DatasetConfig("yellow", "yellow_taxi", quarantine=True))
    runs.run_month(lake, JANUARY)
    assert values(lake.quarantine("yellow").read(), "reason") == [("negative_amount",)]
    raw.land_feed(feed(spark, {}, {}), lake.raw("yellow"))
    runs.run_month(lake, JANUARY)
    assert lake.silver("yellow").read().count() == 2
    assert lake.quarantine("yellow").read().count() == 0


def test_audits_depend_on_bronze_but_not_silver(spark):
    lake = landed(
        spark,
        DatasetConfig("yellow", "misspelt", MARTS, audits=["faulty_trips", "nope"]),
    )
    assert list(get_task_statuses(runs.run_month(lake, JANUARY)).items())[-3:] == [
        ("gold_hourly_passengers", "blocked"),
        ("audit_faulty_trips", "written"),
        ("audit_nope", "failed"),
    ]
    failed_checks = values(
        lake.findings("yellow", "faulty_trips").read(), "failed_checks"
    )
    assert failed_checks == [("amount_mismatch,nonpositive_amount",)]


def test_every_registered_mart_and_audit_can_be_configured(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    marts = dict.fromkeys(ALL_MARTS.names())
    fhv_marts = {"base_activity": marts.pop("base_activity")}
    yellow_options = {"audits": AUDITS.names(), "feeds": feeds.paths(CURRENT_FEED)}
    lake = Lake.scratch(
        spark,
        DatasetConfig("yellow", "yellow_taxi_detailed", marts, **yellow_options),
        DatasetConfig("fhv", "for_hire", fhv_marts, feeds=feeds.paths(FOR_HIRE_FEED)),
        lookups={ZONES_TABLE: feeds.path(ZONES_TABLE)},
    )
    results = runs.run_months(lake)
    runs.raise_failures(results)
    assert all(result.row_count for result in results)
    assert {result.status for result in runs.run_months(lake, resume=True)} == {
        "up_to_date"
    }


def test_reporting_period_applies_to_rules_marts_and_audits(spark):
    marts = {"daily_revenue_trend": None}
    dataset = DatasetConfig(
        "yellow", "yellow_taxi_strict", marts, audits=["faulty_trips"]
    )
    lake = Lake.scratch(spark, dataset, reporting_period=FEBRUARY.period)
    raw.land_feed(
        feed(spark, {}, between("2023-02-03 10:00", "2023-02-03 10:30")),
        lake.raw("yellow"),
    )
    runs.raise_failures(runs.run_month(lake, JANUARY))
    trend_df = lake.gold("yellow", "daily_revenue_trend").read()
    assert lake.silver("yellow").read().count() == 1 and trend_df.count() == 28
    violations_df = lake.findings("yellow", "faulty_trips").read()
    assert values(violations_df, "failed_checks") == [("out_of_scope",)]


@pytest.mark.parametrize(
    "resent, verdict",
    [
        ([IN_FEBRUARY], "cut_short"),
        ([{**IN_FEBRUARY, "passenger_count": None}] * 2, "spoilt"),
    ],
)
def test_redelivery_exceeding_loss_threshold_is_rejected(spark, resent, verdict):
    lake = landed(spark, DatasetConfig("yellow", "yellow_taxi", max_loss_percent=20))
    runs.raise_failures(runs.run_month(lake, FEBRUARY))
    files_before = list_data_files(lake.bronze("yellow").path)
    raw.land_feed(feed(spark, *resent), lake.raw("yellow"))
    bronze, silver = runs.run_month(lake, FEBRUARY)
    assert f"2023-02 is {verdict}" in str(bronze.error) and silver.status == "blocked"
    assert list_data_files(lake.bronze("yellow").path) == files_before


def test_sql_mart_without_partition_columns_fails_before_writing(spark):
    dataset = DatasetConfig("yellow", "yellow_taxi", {"trips": None})
    lake = landed(
        spark, dataset, sql_marts={"trips": "SELECT count(*) AS trips FROM {source}"}
    )
    assert "lack the partition columns" in str(runs.run_month(lake, JANUARY)[-1].error)
    assert not lake.gold("yellow", "trips").exists()


def test_sql_step_substitutes_only_source_placeholder(spark):
    step = sql_step("SELECT mes FROM {source} WHERE ano RLIKE '^[0-9]{4}$'")
    assert values(step(by_month(feed(spark, {})))) == [("01",)]
    with pytest.raises(ValueError, match="must select from"):
        sql_step("SELECT 1")


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"root": ""},
        {"root": "lake", "prefix": "x"},
        {"root": "lake", "months_per_write": 0},
        {"root": "lake", "datasets": [{"silver_rule": "green"}]},
        {"root": "lake", "datasets": [{"name": "a"}, {"name": "a"}]},
        {"root": "lake", "datasets": [{"name": "a", "marts": [{"table_name": "t"}]}]},
        {"root": "lake", "datasets": [{"name": "a", "audits": "violations"}]},
        {"root": "lake", "reporting_period": {"first_month": "2023-02"}},
        {
            "root": "lake",
            "reporting_period": {"first_month": "2023-02", "last_month": "2023-01"},
        },
    ],
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises(ValueError):
        LakeConfig.from_dict(settings)
