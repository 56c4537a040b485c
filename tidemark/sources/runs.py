"""The log of a store's daily runs: one row per run and step, with its outcome, rows and seconds.

Every run, rejected and failed ones included, adds a partition of its own to the log; a run number is
taken by creating that partition, so two runs at once can't share one.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from tidemark.sources.files import names_in
from tidemark.sources.store import HistoryStore

STEP_SCHEMA = "snapshot_date date, step string, succeeded boolean, row_count bigint, seconds double"


@dataclass
class Step:
    """One step of a run."""

    snapshot_date: dt.date
    name: str
    succeeded: bool = False
    row_count: int | None = None
    seconds: float = 0.0


class RunLog:
    """Collects the steps of one run and appends them to the log when the run ends, however it ends."""

    def __init__(self, store: HistoryStore, snapshot_date: dt.date):
        self.store, self.snapshot_date = store, snapshot_date
        self.steps: list[Step] = []

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Time a step; it has succeeded if its block ends without an exception."""
        step, start = Step(self.snapshot_date, name), time.monotonic()
        self.steps.append(step)
        try:
            yield step
            step.succeeded = True
        finally:
            step.seconds = time.monotonic() - start

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, *failure: object) -> None:
        spark, folder = self.store.spark, runs_folder(self.store)
        numbers = [int(name.partition("=")[2]) for name in names_in(spark, folder) if name.startswith("run_number=")]
        rows = spark.createDataFrame([astuple(step) for step in self.steps], STEP_SCHEMA)
        rows.coalesce(1).write.parquet(f"{folder}/run_number={max(numbers, default=0) + 1}")


def runs_folder(store: HistoryStore) -> str:
    return f"{store.root}/runs"


def read_run_log(store: HistoryStore) -> DataFrame:
    """Every logged step of the store's runs."""
    schema = f"run_number bigint, {STEP_SCHEMA}"
    if not names_in(store.spark, runs_folder(store)):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(runs_folder(store)).select("run_number", "snapshot_date", "step", "succeeded", "row_count", "seconds")
