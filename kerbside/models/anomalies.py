"""Anomaly scoring for metered trips, to detect faulty meters that pass the cleaning rules.

Each signal compares one trip metric with the same metric in the trip's peer group:

``distance``  miles, among trips on the same route
``duration``  seconds, among trips of similar distance in the same hour of day
``fare``      the fare, among trips with the same rate code and similar distance and duration
``total``     the discrepancy between the total and the itemized charges, among the vendor's trips

Values are compared on a log scale using medians and quartiles, which are robust to the outliers
being detected. A peer group that is too small falls back to the statistics of a broader one.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.quality import total_amount_discrepancy
from kerbside.functions.clock import month_start
from kerbside.functions.money import percent
from kerbside.functions.predicates import is_finite, all_not_null
from kerbside.operators.cleaning import trip_seconds
from kerbside.operators.joins import join_lookup
from kerbside.operators.ranks import exact_percentiles
from kerbside.operators.summaries import stack_rows, total_trips
from kerbside.schemas import DROPOFF, PICKUP, ROUTE
from kerbside.sources.workspace import Workspace

MIN_PEERS = 12

# Z-score assigned to NaN or infinite values.
NON_FINITE_DEVIATION = 100.0

_IQR_PER_STDDEV = 1.349
_STEPS_PER_UNIT = 100
_PEER_LEVELS = ("close", "wide", "everyone")
_OUTPUT_COLUMNS = (
    "vendor_id",
    PICKUP,
    DROPOFF,
    *ROUTE,
    "trip_distance",
    "fare_amount",
    "total_amount",
)


class _Signal(NamedTuple):
    """A trip metric and the grouping keys of its peer groups.

    The broad group is keyed by ``wide`` and the narrow group by ``wide`` plus ``close``.
    ``min_spread`` is a lower bound on the spread, needed for groups with flat fares.
    """

    value: Column
    wide: list[Column]
    close: list[Column]
    min_spread: float


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    return F.floor(F.log2(value) * buckets_per_doubling)


def _build_signals() -> dict[str, _Signal]:
    miles = F.col("trip_distance")
    seconds = trip_seconds()
    discrepancy = F.coalesce(total_amount_discrepancy().cast("double"), "total_amount")
    return {
        "distance": _Signal(F.log(miles), [F.col(ROUTE[0])], [F.col(ROUTE[1])], 0.2),
        "duration": _Signal(
            F.log(seconds), [_log_bucket(miles, 2)], [F.hour(PICKUP)], 0.15
        ),
        "fare": _Signal(
            F.log("fare_amount"),
            [F.col("rate_code_id"), _log_bucket(miles, 2)],
            [_log_bucket(seconds, 2)],
            0.1,
        ),
        "total": _Signal(F.log1p(F.abs(discrepancy)), [], [F.col("vendor_id")], 0.5),
    }


def _peer_group_id(signal_name: str, level: str, keys: list[Column]) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each key.
    return F.xxhash64(
        F.lit(f"{signal_name} {level}"), *keys, *[key.isNull() for key in keys]
    )


def _compute_signals(trips: DataFrame, signals: dict[str, _Signal]) -> DataFrame:
    """Return each trip with the value and peer group ids of every signal."""
    columns = {}
    for name, signal in signals.items():
        columns[f"{name}_value"] = signal.value
        for level, keys in zip(
            _PEER_LEVELS, (signal.wide + signal.close, signal.wide, []), strict=True
        ):
            columns[f"{name}_{level}"] = _peer_group_id(name, level, keys)
    return trips.select(
        *_OUTPUT_COLUMNS, *[value.alias(name) for name, value in columns.items()]
    )


def _compute_baselines(
    trip_signals: DataFrame, signal_names: list[str], workspace: Workspace
) -> DataFrame:
    """Return the baseline ``median`` and ``spread`` for each ``close`` peer group."""
    signal_columns = [
        {suffix: F.col(f"{name}_{suffix}") for suffix in (*_PEER_LEVELS, "value")}
        for name in signal_names
    ]
    histogram = workspace.store(
        trip_signals.select(stack_rows(*signal_columns))
        .filter(is_finite("value"))
        .groupBy(*_PEER_LEVELS, F.rint(F.col("value") * _STEPS_PER_UNIT).alias("step"))
        .count()
    )
    memberships = histogram.select(
        "close",
        "step",
        "count",
        F.posexplode(F.array(*_PEER_LEVELS)).alias("width", "peers"),
    )
    quartiles = exact_percentiles(
        memberships,
        ["peers"],
        "step",
        {"q1": 25, "q2": 50, "q3": 75},
        weight="count",
        few_values=True,
    )
    is_eligible = (F.col("total_trips") >= MIN_PEERS) | (
        F.col("width") == len(_PEER_LEVELS) - 1
    )
    spread = (F.col("q3") - F.col("q1")) / _IQR_PER_STDDEV
    return (
        memberships.select("close", "width", "peers")
        .distinct()
        .join(quartiles, "peers")
        .filter(is_eligible)
        .groupBy("close")
        .agg(
            (F.min_by("q2", "width") / _STEPS_PER_UNIT).alias("median"),
            (F.min_by(spread, "width") / _STEPS_PER_UNIT).alias("spread"),
        )
    )


def _robust_z_score(value: Column, min_spread: float) -> Column:
    """Return the robust z-score relative to the peer median, or 0 if the value or baseline is null."""
    z_score = (value - F.col("median")) / F.greatest("spread", F.lit(min_spread))
    return (
        F.when(~is_finite(value), NON_FINITE_DEVIATION)
        .when(all_not_null(z_score), z_score)
        .otherwise(0.0)
    )


def score_anomalies(trips: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each clean trip with a signed z-score per signal, its ``anomaly_score`` and its ``main_signal``.

    ``anomaly_score`` is the Euclidean norm of the four z-scores. Typical trips score
    below about 4.
    """
    signals = _build_signals()
    scored = workspace.store(_compute_signals(trips, signals))
    baselines = workspace.store(_compute_baselines(scored, list(signals), workspace))
    for name, signal in signals.items():
        join_key = f"{name}_close"
        scored = (
            join_lookup(
                scored, baselines.withColumnRenamed("close", join_key), [join_key]
            )
            .withColumn(
                f"{name}_deviation",
                _robust_z_score(F.col(f"{name}_value"), signal.min_spread),
            )
            .drop("median", "spread")
        )
    z_scores = {name: F.col(f"{name}_deviation") for name in signals}
    magnitudes = [
        F.struct(F.abs(z).alias("size"), F.lit(name).alias("name"))
        for name, z in z_scores.items()
    ]
    return scored.select(
        *_OUTPUT_COLUMNS,
        *z_scores.values(),
        F.sqrt(sum(z * z for z in z_scores.values())).alias("anomaly_score"),
        F.greatest(*magnitudes)["name"].alias("main_signal"),
    )


def summarize_meter_health(scores: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Aggregate ``score_anomalies`` output by vendor and month: the suspect trip percentage and counts per signal."""
    is_suspect = F.col("anomaly_score") > threshold
    signal_counts = [
        F.count_if(is_suspect & (F.col("main_signal") == name)).alias(f"odd_{name}")
        for name in _build_signals()
    ]
    return scores.groupBy("vendor_id", month_start(PICKUP).alias("month_start")).agg(
        total_trips(),
        percent(F.count_if(is_suspect), F.count("*")).alias("suspect_pct"),
        *signal_counts,
    )
