"""Catalog objects scoped to a plan's workspace and isolated from production tables."""

from kerbside.sources import catalog, warehouse
from kerbside.sources.workspace import Workspace

TRIP_TABLE = "trips"


def new_database_name(workspace: Workspace) -> str:
    catalog.ensure_namespace(
        workspace.spark, workspace.name, workspace.path("tables"), use=False
    )
    return workspace.name


def create_trip_table(workspace: Workspace) -> str:
    """Create an empty warehouse table in the workspace's database and return its qualified name."""
    table = f"{new_database_name(workspace)}.{TRIP_TABLE}"
    warehouse.ensure_trip_table(workspace.spark, table)
    return table
