"""The six standard reports on the warehouse table.

Persistent views require SQL text, so each report has a single definition that generates both
the view and the DataFrame, keeping the two consistent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.labels import TRIP_BUCKET_ORDER, duration_bucket_sql
from kerbside.functions.sql import qualified_name


def _sum_sql(column: str) -> str:
    return f"CAST(sum({column}) AS DECIMAL(20,2))"


def _mean_sql(column: str) -> str:
    return f"CAST(try_divide(sum({column}), count({column})) AS DECIMAL(10,2))"


# In measure names, "fare" refers to the total amount paid by the passenger.
MEASURES = {
    "total_trips": "count(*)",
    "total_revenue": _sum_sql("total_amount"),
    "total_tips": _sum_sql("tip_amount"),
    "avg_fare": _mean_sql("total_amount"),
    "avg_fare_per_trip": _mean_sql("total_amount"),
    "avg_distance": _mean_sql("trip_distance"),
    "avg_trip_distance": _mean_sql("trip_distance"),
    "avg_distance_miles": _mean_sql("trip_distance"),
    "avg_duration_minutes": _mean_sql("trip_duration_minutes"),
    "percentage_share": "CAST(count(*) * 100.0 / sum(count(*)) OVER () AS DECIMAL(5,2))",
}


@dataclass(frozen=True)
class Report:
    """A grouped aggregation of trips, sorted by group keys unless ``ranked_by`` or ``position`` is set.

    ``ranked_by`` adds a ``sort_position`` row number, descending by that measure with ties broken by group
    keys, and ``top`` limits the row count. Alternatively, ``position`` defines that column as a SQL expression.
    """

    groups: Mapping[str, str]
    measures: Sequence[str]
    skip_null_groups: bool = False
    more_trips_than: int = 0
    ranked_by: str | None = None
    top: int | None = None
    position: str | None = None

    def sql(self, source: str) -> str:
        """Build the report's SQL query against the table or view ``source``."""
        columns = {**self.groups, **{name: MEASURES[name] for name in self.measures}}
        select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
        query = f"SELECT {select_list} FROM {source}"
        if self.skip_null_groups:
            query += " WHERE " + " AND ".join(
                f"{key} IS NOT NULL" for key in self.groups.values()
            )
        query += f" GROUP BY {', '.join(self.groups.values())}"
        if self.more_trips_than:
            query += f" HAVING count(*) > {self.more_trips_than:d}"

        order_by = ", ".join(self.groups)
        position_expr = self.position
        if self.ranked_by:
            order_by = f"{self.ranked_by} DESC NULLS LAST, {order_by}"
            position_expr = f"row_number() OVER (ORDER BY {order_by})"
        if self.top is not None:
            query += f" ORDER BY {order_by} LIMIT {self.top:d}"
        if position_expr:
            return f"SELECT *, {position_expr} AS sort_position FROM ({query}) ORDER BY sort_position"
        return f"SELECT * FROM ({query}) ORDER BY {order_by}"

    def __call__(self, facts: DataFrame) -> DataFrame:
        return facts.sparkSession.sql(self.sql("{facts}"), facts=facts)


daily_revenue = Report(
    {"pickup_date": "pickup_date"},
    (
        "total_trips",
        "total_revenue",
        "avg_fare_per_trip",
        "total_tips",
        "avg_trip_distance",
    ),
)

weekly_revenue = Report(
    {"week_start": "trunc(pickup_date, 'week')"},
    ("total_trips", "total_revenue", "avg_fare", "total_tips"),
)

peak_hours = Report(
    {"pickup_hour": "pickup_hour"},
    (
        "total_trips",
        "avg_fare",
        "avg_distance",
        "avg_duration_minutes",
        "total_revenue",
    ),
)

payment_distribution = Report(
    {"payment_type_desc": "payment_type_desc"},
    ("total_trips", "total_revenue", "avg_fare", "percentage_share"),
    ranked_by="total_trips",
)

top_routes = Report(
    {"pickup_zone": "pu_location_id", "dropoff_zone": "do_location_id"},
    ("total_trips", "avg_fare", "total_revenue", "avg_distance_miles"),
    skip_null_groups=True,
    more_trips_than=100,
    ranked_by="total_revenue",
    top=50,
)

trip_duration = Report(
    {"duration_bucket": duration_bucket_sql("trip_duration_minutes")},
    ("total_trips", "avg_fare", "avg_distance", "total_revenue"),
    position=f"CAST(array_position(array{TRIP_BUCKET_ORDER}, duration_bucket) AS INT)",
)

# Reports keyed by dataset name in the data lake's curated zone.
DATASETS = {
    "daily_revenue": daily_revenue,
    "peak_hours": peak_hours,
    "payment_distribution": payment_distribution,
    "top_routes": top_routes,
    "trip_duration": trip_duration,
    "weekly_revenue": weekly_revenue,
}

# Reports keyed by view name. Dashboards depend on these names.
VIEWS = {
    "vw_daily_revenue": daily_revenue,
    "vw_peak_hour_analysis": peak_hours,
    "vw_payment_distribution": payment_distribution,
    "vw_top_routes": top_routes,
    "vw_trip_duration_analysis": trip_duration,
    "vw_weekly_revenue": weekly_revenue,
}


def publish_views(spark: SparkSession, database: str, table: str) -> list[str]:
    """Create or replace the six views in the warehouse table's database and return their names.

    The views are not materialized, so they reflect all subsequent loads.
    """
    source = qualified_name(f"{database}.{table}")
    for view, report in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(f'{database}.{view}')} AS {report.sql(source)}"
        )
    return [f"{database}.{view}" for view in VIEWS]
