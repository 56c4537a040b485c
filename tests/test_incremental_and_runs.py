"""Incremental snapshots, reprocessing of faulty runs, the run log and the expiry of old copies."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidemark.functions.columns import run_timestamp
from tidemark.operators.gmv import build_snapshot
from tidemark.operators.scd2 import merge_snapshot
from tidemark.plans import incremental, jobs, maintenance
from tidemark.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from tidemark.sources.copies import Copies, Copy
from tidemark.sources.store import HistoryStore
from tidemark.sources.tables import tables_at

D = dt.date


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def snapshot(tables, day):
    return build_snapshot(tables.purchase(), tables.product_item(), tables.extra_info(), day, run_timestamp(day))


def test_incremental_snapshot_equals_the_one_from_whole_logs(spark, sf001):
    assert assert_same(incremental.gmv_incremental(spark, sf001), duck(sf001), incremental.INCREMENTAL_SQL) > 0


def test_later_runs_read_new_log_days_only(spark, odd, tmp_path):
    tables, store = tables_at(spark, odd), HistoryStore(spark, str(tmp_path / "store"))
    days = [D(2023, 3, 31), D(2023, 4, 1), D(2023, 9, 30), D(2024, 6, 30)]
    incremental.advance_snapshot(store, tables, days[0], run_timestamp(days[0]))
    for before, day in zip(days, days[1:]):
        # Only the days since the last run are still there to be read.
        for name in incremental.STATE_COLUMNS:
            recent = tables.read(name).where(F.col("transaction_date") > F.lit(before))
            recent.write.parquet(str(tmp_path / str(day) / f"{name}.parquet"))
        for _ in range(2):
            incremental.advance_snapshot(store, tables_at(spark, str(tmp_path / str(day))), day, run_timestamp(day))
        assert same(jobs.stored_snapshot(store, day), snapshot(tables, day))
    assert same(jobs.stored_snapshot(store, days[0]), snapshot(tables, days[0]))
    with pytest.raises(ValueError, match="already processed"):
        incremental.advance_snapshot(store, tables, days[1], run_timestamp(days[1]))


@pytest.mark.parametrize("folder, first", [("odd", D(2023, 6, 30)), ("sf0.01", D(2023, 3, 1)), ("odd", D(2025, 1, 1))])
def test_reprocessed_history_equals_one_merge_after_another(spark, data_root, tmp_path, folder, first):
    path = os.path.join(data_root, folder)
    tables = tables_at(spark, path)
    before = tables.history()
    got = jobs.history_reprocess(spark, path, first, str(tmp_path / "store"))
    s = F.lit(first)
    opened = F.coalesce(F.col("valid_to") >= s, F.lit(False))
    want = before.where(F.col("snapshot_date") < s).withColumns(
        {
            "updated_at": F.when(opened, F.col("created_at")).otherwise(F.col("updated_at")),
            "is_current": F.when(opened, True).otherwise(F.col("is_current")),
            "valid_to": F.when(opened, None).otherwise(F.col("valid_to")),
        }
    )
    dates = sorted(r[0] for r in before.where(F.col("snapshot_date") >= s).select("snapshot_date").distinct().collect())
    for i, day in enumerate(dates):
        merge_snapshot(want, snapshot(tables, day), day, run_timestamp(day)).write.parquet(str(tmp_path / f"merged-{i}"))
        want = spark.read.schema(HISTORY_SCHEMA).parquet(str(tmp_path / f"merged-{i}"))
    assert same(got, want)
    kept = [c for c in HISTORY_COLUMNS if c not in ("valid_to", "is_current", "updated_at")]
    assert same(got.where(F.col("snapshot_date") < s).select(kept), before.where(F.col("snapshot_date") < s).select(kept))
    store = HistoryStore(spark, str(tmp_path / "store"))
    assert store.recorded_snapshot_dates() == dates


def test_run_log_keeps_rejected_runs_and_earlier_rows(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    rows = jobs.run_log(spark, sf0001, store_root=root).orderBy("run_number", "seconds").collect()
    by_run = {n: {r.step: r for r in rows if r.run_number == n} for n in (1, 2, 3)}
    assert set(by_run[1]) == set(by_run[3]) == {"check_date", "snapshot", "merge", "check"}
    assert {s: (r.succeeded, r.row_count) for s, r in by_run[2].items()} == {"check_date": (False, None)}
    assert all(r.succeeded for n in (1, 3) for r in by_run[n].values()) and all(r.seconds >= 0 for r in rows)
    store = HistoryStore(spark, root)
    assert by_run[3]["merge"].row_count == store.read_history().count()
    assert by_run[1]["snapshot"].row_count == jobs.stored_snapshot(store, D(2024, 1, 31)).count()
    duplicates = jobs.duplicate_current_keys(store.read_history()).count()
    assert by_run[3]["check"].row_count == duplicates
    assert store.last_merged_snapshot() == D(2024, 2, 29) and store.recorded_snapshot_dates() == [D(2024, 1, 31), D(2024, 2, 29)]
    again = jobs.run_log(spark, sf0001, [D(2024, 3, 31)], root)
    assert again.where("run_number < 4").count() == len(rows) and again.where("run_number = 4").count() == 4


def test_a_failing_step_is_logged(spark, sf0001, tmp_path):
    store = jobs.seeded_store(spark, tables_at(spark, sf0001), "x", str(tmp_path / "store"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.run_daily(store, tables_at(spark, str(tmp_path / "nowhere")), D(2024, 1, 31), run_timestamp(D(2024, 1, 31)))
    logged = {r.step: r.succeeded for r in jobs.read_run_log(store).collect()}
    assert logged == {"check_date": True, "snapshot": False}
    assert store.last_merged_snapshot() is None


def test_a_clean_check_replaces_an_earlier_faulty_one(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    faulty = spark.createDataFrame([("a", 2)], "key string, n int")
    assert store.write_check("keys", faulty, D(2024, 1, 1)) == 1
    assert store.write_check("keys", faulty, D(2024, 1, 2)) == 1
    assert store.write_check("keys", faulty.limit(0), D(2024, 1, 1)) == 0
    assert [r.snapshot_date for r in spark.read.parquet(f"{tmp_path}/checks/keys").collect()] == [D(2024, 1, 2)]


def test_expired_copies(spark, sf001):
    assert assert_same(maintenance.storage_expiry(spark, sf001), duck(sf001), maintenance.EXPIRED_COPIES_SQL) == 12


def test_expiry_keeps_the_newest_and_what_others_wrote(spark, sf0001, tmp_path):
    history = tables_at(spark, sf0001).history()
    store = HistoryStore(spark, str(tmp_path / "store"))
    history.write.parquet(str(tmp_path / "given"))
    store.copies.publish(Copy(0, str(tmp_path / "given"), published_on=D(2020, 1, 1)))
    for month in (1, 2, 3):
        store.replace_history(history, published_on=D(2023, month, 1))
    assert [c.number for c in store.copies.expired(D(2024, 1, 1), 30)] == [0, 1, 2]
    assert [c.number for c in store.copies.expire(D(2024, 1, 1), 30)] == [1, 2]
    assert store.copies.expire(D(2024, 1, 1), 30) == []
    assert [store.copies.is_deleted(c) for c in store.copies.all()] == [False, True, True, False]
    assert same(store.read_history(), history)
    # Another run of the job did not write these copies.
    assert Copies(spark, store.copies.markers).expire(D(2030, 1, 1), 1) == []


def test_superseded_latest_states_expire_alike(spark, sf0001, tmp_path):
    states, tables = incremental.LatestStates(HistoryStore(spark, str(tmp_path))), tables_at(spark, sf0001)
    for day in (D(2023, 1, 31), D(2023, 2, 28)):
        states.advance(tables, day)
    assert [c.up_to for c in states.copies.expire(D.today() + dt.timedelta(days=100), 90)] == [D(2023, 1, 31)]
    assert states.read("purchase").count() > 0


def test_a_failed_load_leaves_no_table(spark, sf0001, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.history_table_ddl(spark, str(tmp_path / "nowhere"), "late_history", str(tmp_path / "store"))
    loaded = jobs.history_table_ddl(spark, sf0001, "late_history", str(tmp_path / "store"))
    assert same(loaded, tables_at(spark, sf0001).history())
