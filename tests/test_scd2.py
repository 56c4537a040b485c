"""Snapshots and type 2 history: the worked example, merge rules and job equivalences."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import example
from tests.example import D
from tidemark.functions.columns import run_timestamp
from tidemark.operators.gmv import build_snapshot
from tidemark.operators.scd2 import backfill_snapshots, fold_snapshots, merge_snapshot, visible_as_of
from tidemark.plans import jobs
from tidemark.schemas import EXTRA_INFO_SCHEMA, HISTORY_COLUMNS, HISTORY_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA
from tidemark.sources.copies import Copy
from tidemark.sources.store import HistoryStore
from tidemark.sources.tables import tables_at


def _versions(history):
    return {
        (r.reference_date, r.subsidiary, r.gmv_daily, r.gmv_accumulated, r.valid_from, r.valid_to)
        for r in history.collect()
    }


def _days(first, last):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def test_snapshot_of_worked_example(spark):
    p, i, e = example.logs(spark)
    snap = build_snapshot(p, i, e, D(2023, 7, 15), dt.datetime(2023, 7, 16, 6))
    got = {(r.sk_gmv, r.gmv_daily, r.gmv_accumulated, r.transaction_count, r.is_current, r.valid_to) for r in snap.collect()}
    assert got == {
        ("2023-01-20_nacional_2023-07-15", Decimal("150.00"), Decimal("150.00"), 1, True, None),
        ("2023-02-26_internacional_2023-07-15", Decimal("350.00"), Decimal("350.00"), 1, True, None),
    }


def test_replay_by_fold_gives_six_versions(spark):
    p, i, e = example.logs(spark)
    days = _days(D(2023, 1, 20), D(2023, 7, 15))
    history = fold_snapshots(backfill_snapshots(p, i, e, days), days)
    assert _versions(history) == example.EXPECTED_VERSIONS
    rows = history.collect()
    assert all(r.transaction_count == 1 for r in rows)
    assert all(r.is_current == (r.valid_to is None) for r in rows)
    assert all(r.created_at == run_timestamp(r.valid_from) for r in rows)


def test_replay_by_merges_equals_fold(spark):
    p, i, e = example.logs(spark)
    # Between these event days nothing changes, so merging only them replays every day.
    days = [D(2023, 1, 20), D(2023, 1, 23), D(2023, 2, 5), D(2023, 2, 26), D(2023, 2, 28), D(2023, 3, 12), D(2023, 7, 15)]
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for d in days:
        snap = build_snapshot(p, i, e, d, run_timestamp(d))
        history = spark.createDataFrame(merge_snapshot(history, snap, d, run_timestamp(d)).collect(), HISTORY_SCHEMA)
    assert _versions(history) == example.EXPECTED_VERSIONS
    folded = fold_snapshots(backfill_snapshots(p, i, e, days), days)
    assert sorted(map(tuple, history.select(*HISTORY_COLUMNS).collect())) == sorted(map(tuple, folded.collect()))


def test_merge_twice_changes_nothing(spark):
    p, i, e = example.logs(spark)
    d1, d2 = D(2023, 2, 26), D(2023, 3, 12)
    h1 = merge_snapshot(spark.createDataFrame([], HISTORY_SCHEMA), build_snapshot(p, i, e, d1, run_timestamp(d1)), d1, run_timestamp(d1))
    s2 = build_snapshot(p, i, e, d2, run_timestamp(d2))
    h2 = spark.createDataFrame(merge_snapshot(h1, s2, d2, run_timestamp(d2)).collect(), HISTORY_SCHEMA)
    h3 = merge_snapshot(h2, s2, d2, run_timestamp(d2))
    assert sorted(map(tuple, h2.collect())) == sorted(map(tuple, h3.collect()))


def test_empty_snapshot_closes_every_current_row(spark):
    p, i, e = example.logs(spark)
    d = D(2023, 3, 12)
    h = merge_snapshot(spark.createDataFrame([], HISTORY_SCHEMA), build_snapshot(p, i, e, d, run_timestamp(d)), d, run_timestamp(d))
    later = D(2023, 3, 13)
    closed = merge_snapshot(h, spark.createDataFrame([], HISTORY_SCHEMA), later, run_timestamp(later)).collect()
    assert closed and all(not r.is_current and r.valid_to == later for r in closed)


def test_as_of_on_valid_to_shows_next_version(spark):
    p, i, e = example.logs(spark)
    days = _days(D(2023, 1, 20), D(2023, 7, 15))
    history = fold_snapshots(backfill_snapshots(p, i, e, days), days)
    seen = visible_as_of(history, D(2023, 2, 28)).where(F.col("reference_date") == F.lit(D(2023, 2, 26))).collect()
    assert [(r.subsidiary, r.valid_from) for r in seen] == [("nacional", D(2023, 2, 28))]


def test_backfill_equals_daily_snapshots(spark, sf001):
    t = tables_at(spark, sf001)
    dates = [D(2023, 1, 31), D(2023, 6, 30), D(2024, 6, 30)]
    many = backfill_snapshots(t.purchase(), t.product_item(), t.extra_info(), dates)
    for d in dates:
        one = build_snapshot(t.purchase(), t.product_item(), t.extra_info(), d, run_timestamp(d))
        got = many.where(F.col("snapshot_date") == F.lit(d))
        assert got.exceptAll(one).count() == 0 and one.exceptAll(got).count() == 0


def test_rebuild_in_chunks_resumes_with_same_result(spark, sf001, tmp_path):
    first, last = D(2023, 1, 1), D(2023, 1, 20)
    whole = jobs.history_rebuild(spark, sf001, first, last, store_root=str(tmp_path / "a"), chunk_days=20)
    part = jobs.history_rebuild(spark, sf001, first, D(2023, 1, 7), store_root=str(tmp_path / "b"), chunk_days=3)
    resumed = jobs.history_rebuild(spark, sf001, first, last, store_root=str(tmp_path / "b"), chunk_days=5)
    assert part.count() > 0
    assert whole.exceptAll(resumed).count() == 0 and resumed.exceptAll(whole).count() == 0
    days = _days(first, last)
    t = tables_at(spark, sf001)
    direct = fold_snapshots(backfill_snapshots(t.purchase(), t.product_item(), t.extra_info(), days), days)
    assert whole.exceptAll(direct).count() == 0 and direct.exceptAll(whole).count() == 0


def test_stopped_rebuild_resumes_after_the_last_stored_day(spark, sf0001, tmp_path, monkeypatch):
    first, last, stop = D(2023, 1, 1), D(2023, 1, 6), D(2023, 1, 4)
    merge = jobs.merge_into_store

    def merge_until_stop(store, day, run_ts):
        if day == stop:
            raise RuntimeError("stopped")
        return merge(store, day, run_ts)

    root = str(tmp_path / "stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(jobs, "merge_into_store", merge_until_stop)
        jobs.history_rebuild(spark, sf0001, first, last, store_root=root)
    store = HistoryStore(spark, root)
    assert store.last_merged_snapshot() == D(2023, 1, 3)
    resumed = jobs.history_rebuild(spark, sf0001, first, last, store_root=root)
    assert [copy.up_to for copy in store.copies.all()] == _days(first, last)
    whole = jobs.history_rebuild(spark, sf0001, first, last, store_root=str(tmp_path / "whole"))
    assert whole.count() > 0
    assert whole.exceptAll(resumed).count() == 0 and resumed.exceptAll(whole).count() == 0


def test_daily_run_is_idempotent_and_rejects_old_dates(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    run_ts = dt.datetime(2024, 1, 1, 6)
    h1 = jobs.gmv_daily_run(spark, sf001, run_day=D(2024, 1, 2), run_ts=run_ts, store_root=root)
    rows1 = sorted(map(tuple, h1.collect()))
    h2 = jobs.gmv_daily_run(spark, sf001, run_day=D(2024, 1, 2), run_ts=run_ts, store_root=root)
    assert rows1 == sorted(map(tuple, h2.collect()))
    with pytest.raises(ValueError):
        jobs.scd2_merge(spark, sf001, snapshot_date=D(2023, 6, 30), run_ts=run_ts, store_root=root)


def test_snapshot_rerun_replaces_only_its_partition(spark, sf001, tmp_path):
    root = str(tmp_path / "snaps")
    a = sorted(map(tuple, jobs.gmv_snapshot(spark, sf001, D(2023, 1, 31), dt.datetime(2023, 2, 1, 6), store_root=root).collect()))
    b = sorted(map(tuple, jobs.gmv_snapshot(spark, sf001, D(2023, 2, 28), dt.datetime(2023, 3, 1, 6), store_root=root).collect()))
    again = jobs.gmv_snapshot(spark, sf001, D(2023, 1, 31), dt.datetime(2023, 2, 1, 6), store_root=root)
    assert a == sorted(map(tuple, again.collect()))
    store_rows = jobs.open_store(spark, "x", root).read_snapshots()
    assert sorted(map(tuple, store_rows.collect())) == sorted(a + b)


def test_command_line_runs_a_daily_run(spark, sf001, tmp_path):
    from tidemark.__main__ import parser, run

    root = str(tmp_path / "cli")
    args = parser().parse_args(["daily-run", "--tables", sf001, "--store", root, "--run-day", "2024-01-02"])
    line = run(spark, args)
    assert line.startswith("daily-run: ") and root in line
    assert jobs.open_store(spark, "x", root).last_merged_snapshot() == D(2024, 1, 1)


def test_backfill_with_a_shared_item_whose_value_keeps_changing(spark):
    from tidemark.schemas import EXTRA_INFO_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA

    # Made-up logs: forty purchases share item 7, whose value changes on six days; some releases
    # are withdrawn later, one purchase switches to item 8, one has no item id at all.
    t0 = dt.datetime(2023, 1, 1, 8)
    purchases, extras = [], []
    for k in range(40):
        pid = 1000 + k
        order = D(2023, 1, 1) + dt.timedelta(days=k % 3)
        ts = t0 + dt.timedelta(hours=k)
        item = None if k == 39 else 7
        purchases.append((ts, ts.date(), pid, 1, item, order, order, 5, None, "approved"))
        extras.append((ts, ts.date(), pid, None, "nacional" if k % 2 else "internacional"))
        if k % 5 == 0:
            later = ts + dt.timedelta(days=4)
            purchases.append((later, later.date(), pid, 1, item, order, None, 5, None, "refunded"))
    switch = t0 + dt.timedelta(days=6)
    purchases.append((switch, switch.date(), 1001, 1, 8, D(2023, 1, 2), D(2023, 1, 2), 5, None, "approved"))
    items = [(t0 + dt.timedelta(days=2 * j), (t0 + dt.timedelta(days=2 * j)).date(), 7, None, 70, 1,
              Decimal(f"{10 + j}.25")) for j in range(6)]
    items.append((t0 + dt.timedelta(days=3), (t0 + dt.timedelta(days=3)).date(), 8, None, 80, 1, None))
    p = spark.createDataFrame(purchases, PURCHASE_SCHEMA)
    i = spark.createDataFrame(items, PRODUCT_ITEM_SCHEMA)
    e = spark.createDataFrame(extras, EXTRA_INFO_SCHEMA)
    days = _days(D(2023, 1, 1), D(2023, 1, 12))
    many = backfill_snapshots(p, i, e, days)
    each = [build_snapshot(p, i, e, d, run_timestamp(d)) for d in days]
    one_by_one = each[0]
    for snap in each[1:]:
        one_by_one = one_by_one.unionByName(snap)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, one_by_one.collect()))


def test_as_of_each_snapshot_date_returns_that_snapshot(spark, sf001):
    t = tables_at(spark, sf001)
    dates = [D(2023, 1, 31), D(2023, 2, 28), D(2023, 3, 31), D(2023, 6, 30)]
    snaps = backfill_snapshots(t.purchase(), t.product_item(), t.extra_info(), dates)
    history = fold_snapshots(snaps, dates)
    cols = ["reference_date", "subsidiary", "gmv_daily", "gmv_accumulated", "transaction_count"]
    for d in dates:
        seen = visible_as_of(history, d).select(*cols)
        snap = snaps.where(F.col("snapshot_date") == F.lit(d)).select(*cols)
        assert seen.exceptAll(snap).count() == 0 and snap.exceptAll(seen).count() == 0, d


def test_snapshot_defaults_to_yesterday_and_the_clock(spark, sf001, tmp_path):
    before = dt.datetime.now()
    rows = jobs.gmv_snapshot(spark, sf001, store_root=str(tmp_path / "clock")).collect()
    after = dt.datetime.now()
    yesterday = dt.date.today() - dt.timedelta(days=1)
    assert rows and all(r.snapshot_date == yesterday and r.valid_from == yesterday for r in rows)
    assert all(before <= r.created_at <= after and r.created_at == r.updated_at for r in rows)


def test_merge_into_an_adopted_history_rejects_its_latest_date(spark, sf001, tmp_path):
    latest = spark.read.parquet(f"{sf001}/gmv_history.parquet").agg({"snapshot_date": "max"}).first()[0]
    with pytest.raises(ValueError, match="not later"):
        jobs.scd2_merge(spark, sf001, snapshot_date=latest, store_root=str(tmp_path / "store"))


def test_two_switches_to_one_version_conflict(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    store.copies.publish(Copy(3, str(tmp_path / "a")))
    with pytest.raises(Exception, match="exist"):
        store.copies.publish(Copy(3, str(tmp_path / "b")))
    assert store.current_location() == str(tmp_path / "a")


def test_backfill_keeps_the_newest_image_when_an_older_one_is_delivered_late(spark):
    def at(day):
        return dt.datetime(2023, 1, day)

    purchase = spark.createDataFrame(
        [
            (at(5), dt.date(2023, 1, 5), 1, 1, 10, dt.date(2023, 1, 1), dt.date(2023, 1, 4), 7, None, "complete"),
            (at(3), dt.date(2023, 1, 20), 1, 1, 10, dt.date(2023, 1, 1), None, 7, None, "waiting_payment"),
        ],
        PURCHASE_SCHEMA,
    )
    item = spark.createDataFrame([(at(1), dt.date(2023, 1, 1), 10, None, 1, 1, Decimal("5.00"))], PRODUCT_ITEM_SCHEMA)
    extra = spark.createDataFrame([(at(1), dt.date(2023, 1, 1), 1, None, "nacional")], EXTRA_INFO_SCHEMA)
    rows = backfill_snapshots(purchase, item, extra, [dt.date(2023, 1, 10), dt.date(2023, 1, 31)]).collect()
    assert sorted((r.snapshot_date.day, r.gmv_daily) for r in rows) == [(10, Decimal("5.00")), (31, Decimal("5.00"))]


def test_no_dates_give_no_snapshots(spark, sf0001):
    assert jobs.gmv_backfill(spark, sf0001, dates=[]).count() == 0
    assert jobs.scd2_history(spark, sf0001, dates=[]).count() == 0
