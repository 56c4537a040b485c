"""Physical plans: filters reach the scan, partitions are pruned, reductions aggregate before the
shuffle, per-group top-k is limited early, and no query runs Python code per row."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.scd2 import visible_as_of
from tidemark.plans import history, logs, profiling, quality, rankings
from tidemark.plans.jobs import open_store
from tidemark.sources.tables import tables_at

READ_ONLY = [
    logs.cdc_latest, logs.consolidate_purchases, logs.gmv_accumulated, logs.gmv_inner_join,
    history.gmv_current, history.gmv_view_diff, history.gmv_summary, history.top_gmv_days,
    history.snapshot_inventory, rankings.top_producers, rankings.top_products_per_producer,
    quality.check_history_intervals, quality.volume_anomaly, quality.history_reconcile,
    profiling.cdc_hot_keys, profiling.subsidiary_reassignments, profiling.release_withdrawals,
    profiling.late_arrival_profile,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", READ_ONLY, ids=[q.__name__ for q in READ_ONLY])
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_cut_off_and_range_filters_reach_the_scan(spark, sf001):
    plan = _plan(logs.purchase_as_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(transaction_date), LessThanOrEqual(transaction_date" in plan
    plan = _plan(logs.filter_date_range(spark, sf001))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThanOrEqual(order_date" in plan


def test_latest_state_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(logs.cdc_latest(spark, sf001))
    assert plan.index("partial_max") > plan.index("Exchange")  # the partial step sits below the exchange
    assert "Window" not in plan


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(history.gmv_current(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "sk_gmv" not in schema and "created_at" not in schema


@pytest.mark.parametrize(
    "query", [rankings.top_products_per_producer, history.top_gmv_days], ids=["products_per_producer", "top_days"]
)
def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "WindowGroupLimit" in plan and ", Partial" in plan[plan.index("WindowGroupLimit"):]


def test_global_top_k_keeps_k_rows_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(rankings.top_producers(spark, sf001))
    # One ordered limit per log, also for a k beyond the threshold of Spark's grouped limit.
    assert _plan(profiling.cdc_hot_keys(spark, sf001, k=2000)).count("TakeOrderedAndProject") >= 3


def test_as_of_read_prunes_later_partitions(spark, sf001, tmp_path):
    store = open_store(spark, "x", str(tmp_path / "p"))
    store.import_history(tables_at(spark, sf001).history())
    plan = _plan(visible_as_of(store.read_history(), dt.date(2023, 3, 31)))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(snapshot_date" in scan and "snapshot_date#" in scan
    assert "<= 2023-03-31" in scan


def test_version_read_scans_one_partition(spark, sf001, tmp_path):
    store = open_store(spark, "x", str(tmp_path / "v"))
    store.import_history(tables_at(spark, sf001).history())
    df = history.rows_of_version(store.read_history(), 1)
    scan = [line for line in _plan(df).split("\n") if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(snapshot_date" in scan and "= 2023-01-31" in scan
