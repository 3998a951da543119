"""Tests that streaming results don't depend on arrival order, batch sizes, restarts or replays."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, signum
from meterlake.functions.clock import hour_start
from meterlake.operators import prefilter
from meterlake.quality.rules import STANDARD_RULE
from meterlake.schemas import DROPOFF, PICKUP
from meterlake.sources.feeds import by_month
from meterlake.sources.table import Table
from meterlake.streaming import jobs, matching
from meterlake.streaming.closing import HourlyWindowFinalizer
from meterlake.streaming.registry import STREAMS
from meterlake.streaming.sinks import run_available_now
from meterlake.streaming.sources import read_file_stream, create_stream_session
from tests.compare import database
from tests.rows import FEED_SCHEMA, JANUARY, between, feed, values
from tests.work import measured


def copy_checkpoint_without_last_commit(checkpoint: Path) -> str:
    """Copy the checkpoint, simulating a crash between the last batch's write and its commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    commit_files = [str(last_batch_id), f".{last_batch_id}.crc"]
    copy_path = checkpoint.with_name("crashed")
    shutil.copytree(
        checkpoint,
        copy_path,
        ignore=lambda folder, _: commit_files if folder.endswith("commits") else [],
    )
    return str(copy_path)


def test_out_of_order_file_does_not_replace_latest_delivery(spark, lake):
    input_dir = lake.folder("inbox")
    gold = lake.gold("yellow", "newest")
    for landed_at, trips in (
        ("2023-07-02", [{"vendorid": None}]),
        ("2023-07-01", [{}, {}]),
    ):
        df = feed(spark, *trips).withColumn(
            "landed_at", expr(f"TIMESTAMP_NTZ '{landed_at}'")
        )
        df.write.parquet(input_dir, mode="append")
        stream = jobs.track_newest_delivery(
            read_file_stream(spark, input_dir, df.schema), gold
        )
        run_available_now(stream, lake.folder("checkpoint"))
    assert values(gold.read(), "file_rows", "total_trips", "sum_total_amount") == [
        (1, 0, 0.0)
    ]


def test_refunds_are_matched_when_prefilter_size_limit_is_exceeded(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(prefilter, "MAX_FILTER_CELLS", 1)
    monkeypatch.setattr(prefilter, "HASHES_PER_CELL", 2)
    input_dir = lake.folder("inbox")
    tables = lake.live("yellow", "refunds"), lake.live("yellow", "ledger")
    for amounts in ([1.0, -2.0, -3.0, 4.0, -4.0, 5.0], [-1.0, 2.0, 4.0, 6.0]):
        trips = (
            {"pulocationid": int(abs(amount)), "total_amount": amount}
            for amount in amounts
        )
        feed(spark, *trips).write.parquet(input_dir, mode="append")
        stream = matching.report_refunds(
            read_file_stream(spark, input_dir, FEED_SCHEMA), *tables
        )
        run_available_now(stream, lake.folder("checkpoint"))
    assert values(tables[0].read(), "amount") == [(1.0,), (2.0,), (4.0,)]


def test_stream_session_uses_configured_state_store_count(spark, lake, tmp_path):
    input_dir = lake.folder("inbox")
    original_conf = spark.conf.getAll
    feed(spark, {}).write.parquet(input_dir)
    session = create_stream_session(spark, stores=2)
    source_df = read_file_stream(session, input_dir, FEED_SCHEMA)
    stream = jobs.track_monthly_revenue(source_df, lake.live("yellow", "revenue"))
    run_available_now(stream, str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert (
        session.conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
    assert {store.name for store in tmp_path.glob("state/0/[0-9]*")} == {"0", "1"}


def test_streaming_table_allows_partition_reads_but_rejects_batch_writes(spark, lake):
    input_dir = lake.folder("inbox")
    bronze = lake.bronze("yellow")
    feed(spark, {}, {"file_month": date(2023, 2, 1)}).write.parquet(input_dir)
    stream = jobs.ingest(read_file_stream(spark, input_dir, FEED_SCHEMA), bronze)
    run_available_now(stream, lake.folder("checkpoint"))
    assert values(Table(spark, bronze.path).read([JANUARY.partition]), "mes") == [
        ("01",)
    ]
    with pytest.raises(ValueError, match="written by a stream"):
        bronze.replace(bronze.read([JANUARY.partition]), [JANUARY.partition])


def test_hourly_windows_finalize_once_and_late_events_are_quarantined(
    spark, lake, tmp_path
):
    input_dir = lake.folder("inbox")
    checkpoint = tmp_path / "checkpoint"
    tables = (lake.live("yellow", name) for name in ("closed", "open", "aside"))
    finalizer = HourlyWindowFinalizer(*tables, wait_hours=2, witnesses=1)

    def run_and_get_counts(checkpoint_dir=str(checkpoint)):
        run_available_now(
            finalizer.stream(read_file_stream(spark, input_dir, FEED_SCHEMA)),
            checkpoint_dir,
        )
        rows = values(finalizer.account(), "hour_start", "status", "total_trips")
        return {
            (f"{hour:%Y %H}", status): trip_count for hour, status, trip_count in rows
        }

    def append_trips(*pickups):
        trips = feed(spark, *(between(pickup, "2090-01-01") for pickup in pickups))
        trips.write.parquet(input_dir, mode="append")

    future_counts = {("2084 00", "ahead"): 1}
    append_trips("2023-01-02 10:10", "2023-01-02 12:59", "2084-01-01 00:00")
    assert run_and_get_counts() == {
        ("2023 10", "open"): 1,
        ("2023 12", "open"): 1,
        **future_counts,
    }

    append_trips("2023-01-02 10:20", "2023-01-02 13:00")
    published_counts = {("2023 10", "closed"): 2, **future_counts}
    assert run_and_get_counts() == {
        **published_counts,
        ("2023 12", "open"): 1,
        ("2023 13", "open"): 1,
    }

    append_trips("2023-01-02 10:30", "2023-01-02 11:00", "2023-01-02 20:00")
    published_counts |= {(f"2023 {hour}", "closed"): 1 for hour in (11, 12, 13)}
    final_counts = {**published_counts, ("2023 10", "late"): 1, ("2023 20", "open"): 1}
    assert run_and_get_counts() == final_counts
    assert (
        run_and_get_counts(copy_checkpoint_without_last_commit(checkpoint))
        == final_counts
    )
    assert finalizer.closed_hours.read().count() == 4


def test_future_outlier_does_not_mark_on_time_trips_late(spark, lake):
    finalizer = HourlyWindowFinalizer(
        *(lake.live("yellow", name) for name in ("closed", "open", "aside")), 24
    )
    outlier_batch = [datetime(2023, 1, 31, 23)]
    daily_batches = [
        [datetime(2023, 1, day, hour) for hour in range(24)] * 3 for day in range(1, 5)
    ]
    for batch_id, pickups in enumerate(
        [outlier_batch, *daily_batches[:2], outlier_batch, *daily_batches[2:]]
    ):
        trips = feed(
            spark,
            *({PICKUP: pickup, DROPOFF: datetime(2024, 1, 1)} for pickup in pickups),
        )
        valid_df = STANDARD_RULE(by_month(trips)).withColumn(
            "hour_start", hour_start(PICKUP)
        )
        finalizer.take_batch(valid_df, batch_id)
    report_rows = values(finalizer.account(), "hour_start", "total_trips", "status")
    on_time_counts = {(hour, 3) for batch in daily_batches for hour in batch}
    assert sorted(row[:2] for row in report_rows) == sorted(
        {*on_time_counts, (outlier_batch[0], 2)}
    )
    assert {status for _, _, status in report_rows} == {"closed", "open"}


@pytest.mark.parametrize("name, found", [("first_copies", 300_201), ("refunds", 1)])
def test_daily_batch_with_late_trips_avoids_full_history_scan(spark, lake, name, found):
    def append_and_process(trip_ids_sql):
        """Append and process trips at 10 seconds per ID into 2023. Negative IDs denote refunds."""
        pickup = expr("TIMESTAMP_NTZ '2023-01-01' + abs(number) * INTERVAL 10 SECONDS")
        trips = feed(spark, {}).selectExpr("*", f"explode({trip_ids_sql}) AS number")
        trips = trips.withColumns({PICKUP: pickup, "total_amount": signum("number")})
        trips.drop("number").write.parquet(input_dir, mode="append")
        stream = STREAMS.get(name).build(
            lake, "yellow", read_file_stream(spark, input_dir, FEED_SCHEMA)
        )
        run_available_now(stream, lake.folder("checkpoint"))

    input_dir = lake.folder("inbox")
    append_and_process("sequence(1, 300000)")
    with measured(spark) as metrics:
        append_and_process("sequence(300040, 308000, 40) || array(77, 280000, -150000)")
    assert lake.live("yellow", name).read().count() == found
    assert 0 < metrics["read"] < 10_000
