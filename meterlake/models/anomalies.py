"""Anomaly scoring of trips against peer-group baselines.

Rule-based checks catch impossible values but miss contextual outliers, such as a fare with a
misplaced decimal point or a ten-mile trip between adjacent zones. To detect these, each signal
(e.g. the fare) is compared with its median and spread within a peer group of similar trips.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnull, lit, when

from meterlake.functions.sql import literal, named
from meterlake.operators.ordered import exact_quantiles, value_counts
from meterlake.quality.checks import Checks, build_checks, flag_violations
from meterlake.quality.rules import STANDARD_RULE
from meterlake.schemas import MAX_KNOWN_ZONE_ID, MAX_RATE_CODE, REPORTING_PERIOD, Period
from meterlake.session import materialize

log = logging.getLogger(__name__)


class Signal(NamedTuple):
    """SQL expressions for the ``value`` to score and its numeric peer group ID (``kind``)."""

    value: str
    kind: str


_DISTANCE_BUCKET = (
    "IF(trip_distance BETWEEN 0 AND 100, floor(8 * ln(1 + trip_distance)), NULL)"
)
_RATE = f"IF(ratecodeid BETWEEN 1 AND {MAX_RATE_CODE}, floor(ratecodeid), 0)"
_ROUTE = f"""IF(pulocationid BETWEEN 1 AND {MAX_KNOWN_ZONE_ID} AND dolocationid BETWEEN 1 AND {MAX_KNOWN_ZONE_ID},
                pulocationid * 1000 + dolocationid, NULL)"""

SIGNALS = {
    "fare_for_distance": Signal("fare_amount", f"{_RATE} * 100 + {_DISTANCE_BUCKET}"),
    "total_for_distance": Signal("total_amount", f"{_RATE} * 100 + {_DISTANCE_BUCKET}"),
    "minutes_for_distance": Signal("duracao_minutos", _DISTANCE_BUCKET),
    "distance_for_route": Signal("trip_distance", _ROUTE),
}

# Peer group of all trips, used as the fallback for groups with fewer than MIN_PEERS valid trips.
GLOBAL_PEER_GROUP = -1
MIN_PEERS = 10

# Values are compared on a signed log1p scale, quantized into levels 1% apart.
LEVELS_PER_LOG_UNIT = 100
MAX_LEVEL = 3000
# Floor the spread at 10% so that small deviations from flat fares don't produce huge scores.
MIN_SPREAD = 10
IQR_PER_STDDEV = 1.349

ANOMALY_THRESHOLD = 6


def score_trips(trips: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Compute baselines from ``trips`` and score each trip, adding these columns:

    - ``passes_checks``: clean and passes all checks for ``period``. Baselines use only these trips.
    - ``anomaly_score``: the largest absolute robust z-score of its signals; 0 if it has none.
    - ``oddest_signal``: the name of the highest-scoring signal.
    - ``anomalous``: whether the score exceeds ``ANOMALY_THRESHOLD``.

    If one of a trip's signals has too few valid trips for a baseline, the trip can't be scored:
    the last three columns are null and a warning is logged for that signal.
    """
    features = _with_signals(trips, build_checks(period))
    baselines = materialize(_compute_baselines(features.filter("passes_checks")))
    global_baselines = {
        row.signal: row
        for row in baselines.filter(f"kind = {GLOBAL_PEER_GROUP}").collect()
    }
    scores = ["struct(0D AS score, STRING(NULL) AS signal)"]
    is_scorable = lit(True)
    for i, name in enumerate(SIGNALS):
        if i not in global_baselines:
            log.warning(
                "Fewer than %d ordinary trips have the signal %s", MIN_PEERS, name
            )
            is_scorable &= isnull(f"level_{i}")
            continue
        peer_baselines = baselines.filter(f"signal = {i}").selectExpr(
            f"kind AS kind_{i}", f"usual AS usual_{i}", f"spread AS spread_{i}"
        )
        # Safe to broadcast: a signal has at most one peer group per zone pair.
        features = features.join(broadcast(peer_baselines), f"kind_{i}", "left")
        median = f"coalesce(usual_{i}, {global_baselines[i].usual})"
        spread = f"coalesce(spread_{i}, {global_baselines[i].spread}D)"
        score = f"abs(level_{i} - {median}) / {spread}"
        scores.append(f"struct({score} AS score, {literal(name)} AS signal)")
    top_signal = when(is_scorable, expr(f"array_max(array({', '.join(scores)}))"))
    return features.withColumn("oddest", top_signal).selectExpr(
        *trips.columns,
        "passes_checks",
        "oddest.score AS anomaly_score",
        "oddest.signal AS oddest_signal",
        f"oddest.score > {ANOMALY_THRESHOLD} AS anomalous",
    )


def _with_signals(trips: DataFrame, checks: Checks) -> DataFrame:
    """Add ``passes_checks`` and each signal's peer group and quantized log level."""
    columns = {
        "passes_checks": f"({STANDARD_RULE.accepts}) IS TRUE AND NOT ({' OR '.join(checks)})"
    }
    for i, (value, peer_group) in enumerate(SIGNALS.values()):
        magnitude = (
            f"least(rint(ln(1 + abs({value})) * {LEVELS_PER_LOG_UNIT}), {MAX_LEVEL})"
        )
        columns[f"kind_{i}"] = f"BIGINT({peer_group})"
        columns[f"level_{i}"] = (
            f"IF(isnan({value}), NULL, INT(sign({value}) * {magnitude}))"
        )
    flagged_trips = flag_violations(trips, [*trips.columns, "duracao_minutos"], checks)
    return flagged_trips.select(*trips.columns, *named(**columns))


def _compute_baselines(valid_trips: DataFrame) -> DataFrame:
    """Compute the median level (``usual``) and IQR-based ``spread`` per signal and peer group."""
    stack_args = ", ".join(f"{i}, kind_{i}, level_{i}" for i in range(len(SIGNALS)))
    levels = valid_trips.selectExpr(
        f"stack({len(SIGNALS)}, {stack_args}) AS (signal, kind, level)"
    )
    counts = (
        value_counts(levels.filter("level IS NOT NULL"), ["signal", "kind"], "level")
        .withColumn(
            "kind", expr(f"explode(array_compact(array(kind, {GLOBAL_PEER_GROUP})))")
        )
        .groupBy("signal", "kind", "level")
        .agg(*named(n="sum(n)"))
    )
    quartiles = {"low": 25, "usual": 50, "high": 75}
    spread = f"greatest((high - low) / {IQR_PER_STDDEV}D, {MIN_SPREAD}) AS spread"
    return (
        exact_quantiles(counts, ["signal", "kind"], "level", quartiles, few_values=True)
        .filter(f"n >= {MIN_PEERS}")
        .selectExpr("signal", "kind", "usual", spread)
    )
