"""Fault injection helpers for crash recovery tests."""

from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from kerbside.sources import catalog, files, warehouse


class SimulatedCrash(BaseException):
    """A simulated process kill. Extends BaseException to bypass the job's error handling."""


def stop(*_) -> None:
    raise SimulatedCrash


def crash_at_each_step(
    monkeypatch: pytest.MonkeyPatch, job: Callable[[], object]
) -> Iterator[int]:
    """Rerun a job, crashing one step later each time until it completes. Yield the step limit after each run.

    A step is a metadata file write, a file or directory move, or an ALTER TABLE.
    """

    def with_step_limit(
        step: Callable, max_steps: int, step_counter: Iterator[int]
    ) -> Callable:
        return lambda *args: step(*args) if next(step_counter) < max_steps else stop()

    for max_steps in count():
        step_counter, finished = count(), False
        with monkeypatch.context() as patch:
            for module, name in (
                (files, "write_note"),
                (files, "move"),
                (catalog, "_alter"),
            ):
                patch.setattr(
                    module,
                    name,
                    with_step_limit(getattr(module, name), max_steps, step_counter),
                )
            try:
                job()
                finished = True
            except SimulatedCrash:
                pass
        yield max_steps
        if finished:
            return


def simulate_catalog_restart(spark: SparkSession, table: str) -> None:
    """Drop and re-register the table to simulate an application restart with an in-memory catalog."""
    spark.sql(f"DROP TABLE {table}")
    warehouse.ensure_trip_table(spark, table)
