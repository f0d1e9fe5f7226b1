"""Diff two releases of the lake to decide whether a full load should be rolled back."""

from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.money import to_money, money_sum_or_zero
from kerbside.operators.changes import compare_groups, row_changes
from kerbside.operators.joins import join_lookup
from kerbside.sources.history import read_release
from kerbside.sources.lake import MONTH_PARTITION_COLUMNS
from kerbside.sources.versions import Dataset
from kerbside.sources.workspace import Workspace

_DAY_KEYS = [*MONTH_PARTITION_COLUMNS, "pickup_date"]


class ReleaseDiff(NamedTuple):
    """``trips`` holds each added or removed trip with its signed ``change``; ``days`` compares every pickup date."""

    trips: DataFrame
    days: DataFrame

    def by_day(self) -> DataFrame:
        """Return trips before, after, added and removed, and the revenue change, for each date in either release."""
        daily_changes = self.trips.groupBy(*_DAY_KEYS).agg(
            F.expr("sum(greatest(change, 0))").alias("added"),
            F.expr("sum(greatest(-change, 0))").alias("removed"),
            money_sum_or_zero(to_money("total_amount") * F.col("change")).alias(
                "revenue"
            ),
        )
        return self.days.join(daily_changes, _DAY_KEYS, "left").selectExpr(
            "pickup_date",
            "rows_before AS trips_before",
            "rows_after AS trips_after",
            "coalesce(added, 0) AS trips_added",
            "coalesce(removed, 0) AS trips_removed",
            "coalesce(revenue, 0) AS revenue_change",
        )


def diff_releases(
    workspace: Workspace, path: str, numbers: tuple[int, int] | None = None
) -> ReleaseDiff:
    """Compare two releases of a processed zone, by default the last two. The result is stored in ``workspace``.

    A nightly load rewrites every file but changes few days, so days are first compared by checksum.
    Only the trips of changed days are shuffled and compared row by row.
    """
    dataset = Dataset(workspace.spark, path)
    numbers = numbers or sorted(
        version.number for version in islice(dataset.published(), 2)
    )
    if len(numbers) < 2:
        raise ValueError(f"{path} has no earlier release to compare with")
    snapshots = [read_release(dataset, number) for number in numbers]
    daily_comparison = workspace.store(compare_groups(*snapshots, _DAY_KEYS))
    changed_days = workspace.store(daily_comparison.filter("differs").select(_DAY_KEYS))
    changed_trips = row_changes(
        *(
            join_lookup(snapshot, changed_days, _DAY_KEYS, "semi").select(
                snapshot.columns
            )
            for snapshot in snapshots
        )
    )
    return ReleaseDiff(workspace.store(changed_trips), daily_comparison)
