"""Time-ordered operators: gap detection, sessionization, event proximity and interval overlap.

Events are pre-aggregated into short time slots and only those aggregates are sorted, so the work
per task is bounded by the time range, regardless of how many events a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    SECONDS_PER_MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    add_seconds,
    seconds_between,
    time_bucket_index,
)
from kerbside.functions.predicates import is_true, all_not_null
from kerbside.operators.summaries import stack_rows


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], time_col: str, slot_seconds: int
) -> DataFrame:
    """Aggregate events by key and time ``slot`` into ``first_at``, ``last_at`` and an ``events`` count.

    Events in the same slot are always less than ``slot_seconds`` apart. Supports streaming DataFrames.
    """
    return (
        events.filter(all_not_null(*keys, time_col))
        .groupBy(*keys, time_bucket_index(time_col, slot_seconds).alias("slot"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.count("*").alias("events"),
        )
    )


def _slot_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("slot")


def _is_within_gap(keys: Sequence[str], max_gap_seconds: int) -> Column:
    """Check whether a slot's first event is at most ``max_gap_seconds`` after the key's previous event."""
    previous_event_at = F.lag("last_at").over(_slot_window(keys))
    return is_true(F.col("first_at") <= add_seconds(previous_event_at, max_gap_seconds))


def find_event_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str, threshold_seconds: int
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a key's consecutive events, in whole seconds."""
    return (
        aggregate_time_slots(events, keys, time_col, threshold_seconds)
        .withColumn("previous_at", F.lag("last_at").over(_slot_window(keys)))
        .select(
            *keys,
            from_epoch_seconds(epoch_seconds("previous_at")).alias("gap_start"),
            from_epoch_seconds(epoch_seconds("first_at")).alias("gap_end"),
            seconds_between("previous_at", "first_at").alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > threshold_seconds)
    )


def sessionize(
    slots: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge time slots into sessions, starting a new one after any gap longer than ``max_gap_seconds``.

    ``slots`` must come from ``aggregate_time_slots`` with a slot length of at most ``max_gap_seconds``.
    """
    running_window = _slot_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return (
        slots.withColumn("opens", ~_is_within_gap(keys, max_gap_seconds))
        .withColumn("spell", F.count_if("opens").over(running_window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_at").alias("spell_start"),
            F.max("last_at").alias("spell_end"),
            F.sum("events").alias("events"),
        )
        .drop("spell")
    )


def count_events_with_neighbors(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Return time slots with ``accompanied``, the count of events with a neighbor within ``max_gap_seconds``.

    Events in the same slot are always neighbors, so only single-event slots need to check adjacent slots.
    """
    next_event_at = F.lead("first_at").over(_slot_window(keys))
    is_next_within_gap = is_true(
        next_event_at <= add_seconds("last_at", max_gap_seconds)
    )
    has_neighbor = (
        (F.col("events") > 1)
        | _is_within_gap(keys, max_gap_seconds)
        | is_next_within_gap
    )
    return aggregate_time_slots(events, keys, time_col, max_gap_seconds).withColumn(
        "accompanied", F.when(has_neighbor, F.col("events")).otherwise(0)
    )


def _offset_peak(window: WindowSpec) -> Column:
    """Offset a span's peak by the net change of all preceding spans in the window."""
    running_window = window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return F.sum("change").over(running_window) - F.col("change") + F.col("peak")


def _merge_spans(spans: DataFrame, block_key: Column) -> DataFrame:
    """Merge each block's spans into one row with the net change and highest peak (earliest on ties)."""
    offset_spans = spans.withColumn("block", block_key).withColumn(
        "peak", _offset_peak(Window.partitionBy("block"))
    )
    peak_sort_key = F.when(all_not_null("peak"), F.struct(-F.col("peak"), "peak_at"))
    return offset_spans.groupBy("block").agg(
        F.min("at").alias("at"),
        F.sum("change").alias("change"),
        F.max("peak").alias("peak"),
        F.min_by("peak_at", peak_sort_key).alias("peak_at"),
    )


def daily_peak_overlap(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Return the ``peak`` number of concurrent intervals per ``day`` and its timestamp, ``peak_at``.

    Intervals are half-open, ``[start, end)``. Concurrency is measured at interval starts, so days
    without a start are omitted. The running count is rolled up from timestamps to minutes to days,
    so the only unpartitioned window processes one row per day.
    """
    net_change = F.sum("change")
    timestamp_spans = (
        intervals.select(
            stack_rows(
                {"at": F.col(start), "change": F.lit(1)},
                {"at": F.col(end), "change": F.lit(-1)},
            )
        )
        .groupBy("at")
        .agg(
            net_change.alias("change"),
            F.when(F.max("change") > 0, net_change).alias("peak"),
        )
        .withColumn("peak_at", F.col("at"))
    )
    daily_spans = _merge_spans(
        _merge_spans(timestamp_spans, time_bucket_index("at", SECONDS_PER_MINUTE)),
        F.to_date("at"),
    )
    return daily_spans.select(
        F.col("block").alias("day"),
        _offset_peak(Window.partitionBy()).alias("peak"),
        "peak_at",
    ).filter(all_not_null("peak"))
