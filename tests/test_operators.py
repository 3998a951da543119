import random
import re
from collections import Counter
from datetime import datetime
from math import inf, isnan, nan

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterlake.functions.clock import hour_start, to_epoch_seconds
from meterlake.functions.numbers import cents, log_bucket
from meterlake.operators import lookups, prefilter, sampling
from meterlake.operators.clipping import sigma_clipped_mean
from meterlake.operators.combinations import count_combinations
from meterlake.operators.ordered import (
    exact_quantiles,
    add_running_totals,
    value_counts,
)
from meterlake.operators.regression import Factor, fit_linear
from meterlake.operators.schema import (
    cast_columns,
    conform_to_schema,
    lower_names,
    union_by_name,
)
from meterlake.operators.spans import MAX_RANGES, build_range_predicate
from meterlake.schemas import SOURCE_FILE
from meterlake.session import create_small_dataframe
from tests.compare import assert_same_rows
from tests.rows import values
from tests.work import measured

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def test_lower_names_rejects_columns_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="collide once lower-cased: fee"):
        lower_names(spark.sql("SELECT 1 AS Fee, 2 AS fee"))


def test_conform_to_schema_adds_and_drops_columns_while_cast_columns_only_casts(spark):
    df = spark.sql("SELECT 1 AS `A.b`, 'x' AS other")
    target_schema = {"a.b": "double", "absent": "bigint"}
    assert conform_to_schema(df, target_schema).dtypes == [
        ("a.b", "double"),
        ("absent", "bigint"),
    ]
    assert values(conform_to_schema(df, target_schema)) == [(1.0, None)]
    assert cast_columns(df, target_schema).dtypes == [
        ("a.b", "double"),
        ("other", "string"),
    ]


def test_union_by_name_matches_columns_in_any_order(spark):
    dfs = [
        spark.sql("SELECT 1 AS A, 'x' AS b"),
        spark.sql("SELECT true AS c, 2.5D AS a"),
    ]
    for ordered_dfs in (dfs, dfs[::-1]):
        union_df = union_by_name(ordered_dfs, {"a": "double"})
        assert values(union_df, "a", "b", "c") == [(1.0, "x", None), (2.5, None, True)]


def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
        datetime(2023, 3, 12, 2, 30, 0, 700),
    ]
    df = create_small_dataframe(spark, zip(times), "t timestamp_ntz")
    assert values(df.select(to_epoch_seconds("t"), hour_start("t"))) == [
        (-2, datetime(1969, 12, 31, 23)),
        (1678588200, datetime(2023, 3, 12, 2)),
    ]


def test_cents_rounds_half_away_from_zero(spark):
    amounts = {
        0.125: 13,
        -0.125: -13,
        1.005: 101,
        0.1249: 12,
        19.99: 1999,
        999999999.995: 10**11,
    }
    df = create_small_dataframe(spark, [(amount,) for amount in amounts], "a double")
    assert dict(df.select("a", cents("a")).collect()) == amounts


@few_examples
@given(st.lists(st.floats(allow_nan=False), max_size=200))
def test_log_bucket_is_monotonic(spark, numbers):
    sorted_numbers = [*sorted([*numbers, -inf, -5e-324, -0.0, 0.0, 5e-324, inf]), nan]
    df = create_small_dataframe(
        spark, [(number,) for number in sorted_numbers], "x double"
    )
    buckets = [bucket for (bucket,) in df.select(log_bucket("x")).collect()]
    assert buckets == sorted(buckets)


@few_examples
@given(
    st.lists(st.tuples(st.sampled_from(["a", None]), st.floats() | st.floats(1, 1.01)))
)
def test_exact_quantiles_match_sort_based_reference(spark, pairs):
    df = create_small_dataframe(spark, pairs + pairs[:5], "k string, x double")
    percents = {"low": 1, "middle": 50, "high": 90}
    result = exact_quantiles(
        value_counts(df, ["k"], "x"), ["k"], "x", percents
    ).collect()
    assert {row.k for row in result} == {key for key, _ in pairs}
    for row in result:
        group = [x for key, x in pairs + pairs[:5] if key == row.k]
        group.sort(key=lambda x: (isnan(x), x))
        expected = [
            group[-(-len(group) * percent // 100) - 1] for percent in percents.values()
        ]
        assert list(row[1:]) == pytest.approx(
            [len(group), *expected], rel=0, abs=0, nan_ok=True
        )


def test_bucketed_running_totals_match_plain_window(spark):
    columns = ("nullif(id % 3, 0) AS k", "id DIV 7 AS at", "id % 11 - 5 AS w")
    df = spark.range(500).selectExpr(*columns)
    bucketed_df = add_running_totals(df, ["k"], ["at"], ["w"], expr("at DIV 10"))
    assert values(bucketed_df) == values(
        add_running_totals(df, ["k"], ["at"], ["w"], None)
    )


@pytest.fixture
def population(spark):
    """Strata of 1, 100, 101 and 4798 rows; a third of the rows have the duplicate value x = -1."""
    return spark.range(5000).selectExpr(
        "CASE WHEN id > 201 THEN 'c' WHEN id > 100 THEN 'b' WHEN id > 0 THEN 'a' END AS s",
        "IF(id % 3 = 0, -1, id) AS x",
        "id",
    )


def test_sample_is_independent_of_row_order_cutoff_and_batch_size(
    population, monkeypatch
):
    sample = values(sampling.stratified_sample(population, ["s"], "id"))
    assert Counter(row[0] for row in sample) == {None: 1, "a": 1, "b": 2, "c": 48}
    assert values(sampling.stratified_sample(population, ["s"], "id", seed=1)) != sample
    monkeypatch.setattr(sampling, "BATCH", 7)
    shuffled_df = population.repartition(5)
    assert (
        values(sampling.stratified_sample(shuffled_df, ["s"], "id", margin=-1))
        == sample
    )


def test_duplicates_are_sampled_independently(population):
    sample = sampling.stratified_sample(population, ["s"], "id", one_in=5).toPandas()
    assert (sample.x == -1).mean() == pytest.approx(1 / 3, abs=0.05)
    assert sample.x[sample.x >= 0].is_unique


def test_sigma_clipping_edge_cases(spark):
    cases = [
        ([0.1] * 7, 7, 0),
        ([10.1] * 9 + [77.7], 10, 0),
        ([10.1] * 10 + [77.7], 10, 1),
        ([1e9 + i / 100 for i in range(20)] + [0.0], 20, 1),
        ([1.0, 2.0] * 10 + [50.0, 1e15], 20, 2),
        ([1.0, 2.0] * 10 + [1e300], 20, 1),
        ([1.0] * 20 + [10.0**power for power in range(1, 26)], 25, 20),
    ]
    rows = [
        (k, number) for k, (numbers, _, _) in enumerate(cases) for number in numbers
    ]
    result_df = sigma_clipped_mean(
        create_small_dataframe(spark, rows, "k int, x double"), ["k"], "x"
    )
    expected = [
        (k, len(numbers), *outcome) for k, (numbers, *outcome) in enumerate(cases)
    ]
    assert values(result_df, "k", "n", "n_kept", "rounds") == expected


def test_sigma_clipping_matches_exact_arithmetic_for_many_groups(spark):
    def sigma_clip(numbers, rounds=0):
        n, total = len(numbers), sum(numbers)
        threshold = 9 * (n * sum(x * x for x in numbers) - total**2)
        inliers = [x for x in numbers if (n * x - total) ** 2 <= threshold]
        return (
            sigma_clip(inliers, rounds + 1)
            if len(inliers) < n
            else (n, rounds, total / n, max(inliers))
        )

    rng = random.Random(0)
    groups = {
        k or None: [int(rng.paretovariate(0.8)) for _ in range(16)]
        for k in range(20_000)
    }
    df = create_small_dataframe(
        spark, ((k, x) for k in groups for x in groups[k]), "k int, x bigint"
    )
    expected = [
        (k, len(numbers), *sigma_clip(numbers)) for k, numbers in groups.items()
    ]
    assert_same_rows(sigma_clipped_mean(df, ["k"], "x"), expected)


def test_fit_linear_recovers_categorical_and_numeric_effects(spark):
    columns = ("INT(id % 3) AS kind", "id % 7 AS x", "2 * x + kind * kind AS y")
    df = spark.range(300).selectExpr(*columns)
    prediction = fit_linear(df, col("y"), [Factor(col("kind"), 3)], [col("x")])
    assert df.agg(F.max(F.abs(prediction - col("y")))).first()[0] < 0.01


@pytest.mark.parametrize("max_cells", [8, 1000])
def test_prefilter_finds_duplicates_in_bounded_scans_regardless_of_filter_count(
    spark, tmp_path, monkeypatch, max_cells
):
    monkeypatch.setattr(prefilter, "MAX_FILTER_CELLS", max_cells)
    duplicates = [*[None, nan, *map(float, range(30, 3000, 30))] * 2, 0.0, -0.0]
    rows = [
        *((x, True) for x in duplicates),
        *((x + 0.5, False) for x in range(30_000)),
    ]
    folder = str(tmp_path / "two words")
    create_small_dataframe(spark, rows, "x double, repeat boolean").repartition(
        12
    ).write.parquet(folder)
    df = spark.read.parquet(folder).withColumn(SOURCE_FILE, col("_metadata.file_path"))
    with measured(spark) as metrics:
        counts = Counter(
            row.repeat for row in prefilter.prefilter_duplicates(df, ["x"]).collect()
        )
    assert counts[True] == len(duplicates) and counts[False] < len(rows) / 20
    assert metrics["read"] < 3.5 * len(rows)


@given(st.lists(st.tuples(st.integers(-999, 999), st.integers(0, 99))))
@settings(deadline=None, max_examples=30)
def test_range_predicate_has_bounded_size_and_covers_all_ranges(start_length_pairs):
    ranges = [(start, start + length) for start, length in start_length_pairs]
    ranges += [*((number, number) for number in range(0, 5000, 50)), (None, None)]
    predicate = build_range_predicate("t", ranges, min_gap=5)
    endpoints = pa.table({"t": [endpoint for bounds in ranges for endpoint in bounds]})
    assert predicate.count(" OR ") <= MAX_RANGES
    assert len(
        duckdb.from_arrow(endpoints).filter(re.sub(r"(\d)L", r"\1", predicate))
    ) == len(endpoints)


def test_count_combinations_handles_more_conditions_than_fit_in_one_bitmask(spark):
    conditions = {
        f"c{number:02}": f"id = {number} OR id = -{number}" for number in range(1, 71)
    }
    df = create_small_dataframe(
        spark, [(0,), (None,), (1,), (63,), (70,), (-70,)], "id int"
    )
    counts_df = count_combinations(df, {**conditions, "positive": "id > 0"})
    assert values(counts_df) == [
        ("c01,positive", 2, 1),
        ("c63,positive", 2, 1),
        ("c70", 1, 1),
        ("c70,positive", 2, 1),
        ("none", 0, 2),
    ]


@pytest.mark.parametrize("limit", [0, 2])
def test_broadcast_and_salted_lookups_match_left_join(spark, monkeypatch, limit):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(0, 200, 1, 70).selectExpr("nullif(id % 4, 0) AS k", "id")
    lookup_df = create_small_dataframe(
        spark, [(1, "one"), (2, None)], "k bigint, name string"
    )
    assert values(lookups.join_lookup(df, lookup_df, "k")) == values(
        df.join(lookup_df, "k", "left")
    )
