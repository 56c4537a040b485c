"""Edge cases of the GMV rules on small made-up logs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from tidemark.functions.columns import run_timestamp
from tidemark.operators.consolidate import latest_states
from tidemark.operators.gmv import build_snapshot, daily_gmv, gmv_series, strict_daily_gmv
from tidemark.operators.scd2 import merge_snapshot
from tidemark.plans.quality import duplicate_current_keys
from tidemark.schemas import EXTRA_INFO_SCHEMA, HISTORY_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA

D, T = dt.date, dt.datetime


def _purchase(pid, item, order, release, ts=T(2023, 1, 5, 10)):
    return (ts, ts.date(), pid, 1, item, order, release, 7, None, "approved")


def _item(item, value, qty=1, ts=T(2023, 1, 5, 9)):
    return (ts, ts.date(), item, None, 100 + item, qty, None if value is None else Decimal(value))


def _extra(pid, sub, ts=T(2023, 1, 5, 11)):
    return (ts, ts.date(), pid, None, sub)


def _logs(spark, purchases, items, extras):
    return (
        spark.createDataFrame(purchases, PURCHASE_SCHEMA),
        spark.createDataFrame(items, PRODUCT_ITEM_SCHEMA),
        spark.createDataFrame(extras, EXTRA_INFO_SCHEMA),
    )


def test_released_purchase_without_item_counts_with_null_gmv(spark):
    p, i, e = _logs(spark, [_purchase(1, 99, D(2023, 1, 5), D(2023, 1, 6))], [], [_extra(1, "nacional")])
    rows = daily_gmv(*latest_states(p, i, e)).collect()
    assert [(r.gmv_daily, r.transaction_count) for r in rows] == [(None, 1)]


def test_quantity_never_multiplies_and_large_values_stay_exact(spark):
    p, i, e = _logs(
        spark,
        [_purchase(1, 10, D(2023, 1, 5), D(2023, 1, 6)), _purchase(2, 11, D(2023, 1, 5), D(2023, 1, 6))],
        [_item(10, "1234567.89", qty=3), _item(11, "0.01", qty=10)],
        [_extra(1, "nacional"), _extra(2, "nacional")],
    )
    (row,) = daily_gmv(*latest_states(p, i, e)).collect()
    assert row.gmv_daily == Decimal("1234567.90") and row.transaction_count == 2


def test_null_order_date_is_its_own_group_and_stable_on_rerun(spark):
    p, i, e = _logs(
        spark,
        [_purchase(1, 10, None, D(2023, 1, 6)), _purchase(2, 11, D(2023, 1, 5), D(2023, 1, 6))],
        [_item(10, "5.00"), _item(11, "7.00")],
        [_extra(1, "nacional"), _extra(2, "nacional")],
    )
    series = {r.reference_date: (r.gmv_daily, r.gmv_accumulated) for r in gmv_series(p, i, e).collect()}
    assert series == {None: (Decimal("5.00"), Decimal("5.00")), D(2023, 1, 5): (Decimal("7.00"), Decimal("12.00"))}
    d = D(2023, 1, 10)
    snap = build_snapshot(p, i, e, d, run_timestamp(d))
    assert {r.sk_gmv for r in snap.collect()} == {"nacional_2023-01-10", "2023-01-05_nacional_2023-01-10"}
    once = spark.createDataFrame(merge_snapshot(spark.createDataFrame([], HISTORY_SCHEMA), snap, d, run_timestamp(d)).collect(), HISTORY_SCHEMA)
    later = D(2023, 1, 11)
    again = merge_snapshot(once, build_snapshot(p, i, e, later, run_timestamp(later)), later, run_timestamp(later))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_missing_and_null_subsidiaries(spark):
    p, i, e = _logs(
        spark,
        [_purchase(1, 10, D(2023, 1, 5), D(2023, 1, 6)), _purchase(2, 11, D(2023, 1, 5), D(2023, 1, 6)),
         _purchase(3, 12, D(2023, 1, 5), D(2023, 1, 6))],
        [_item(10, "1.00"), _item(11, "2.00"), _item(12, "4.00")],
        [_extra(2, None), _extra(3, "nacional", ts=T(2023, 1, 5, 11)), _extra(3, None, ts=T(2023, 1, 6, 11))],
    )
    lenient = {(r.subsidiary, r.gmv_daily) for r in daily_gmv(*latest_states(p, i, e)).collect()}
    assert lenient == {("nao_informado", Decimal("7.00"))}
    strict = {(r.subsidiary, r.gmv_daily) for r in strict_daily_gmv(p, i, e).collect()}
    assert strict == {(None, Decimal("6.00"))}


def test_events_after_the_snapshot_are_ignored(spark):
    p, i, e = _logs(
        spark,
        [_purchase(1, 10, D(2023, 1, 5), D(2023, 1, 6)),
         _purchase(1, 10, D(2023, 1, 5), None, ts=T(2023, 2, 1, 8))],
        [_item(10, "3.00"), _item(10, "9.00", ts=T(2023, 2, 2, 8))],
        [_extra(1, "nacional")],
    )
    early = build_snapshot(p, i, e, D(2023, 1, 31), run_timestamp(D(2023, 1, 31))).collect()
    assert [(r.gmv_daily, r.transaction_count) for r in early] == [(Decimal("3.00"), 1)]
    assert build_snapshot(p, i, e, D(2023, 2, 28), run_timestamp(D(2023, 2, 28))).count() == 0


def test_two_stamped_snapshots_stacked_without_merge_are_reported(spark):
    p, i, e = _logs(
        spark,
        [_purchase(1, 10, D(2023, 1, 5), D(2023, 1, 6)), _purchase(2, 11, D(2023, 1, 7), D(2023, 1, 8))],
        [_item(10, "1.00"), _item(11, "2.00")],
        [_extra(1, "nacional"), _extra(2, "internacional")],
    )
    a = build_snapshot(p, i, e, D(2023, 1, 10), run_timestamp(D(2023, 1, 10)))
    b = build_snapshot(p, i, e, D(2023, 1, 11), run_timestamp(D(2023, 1, 11)))
    got = {(r.reference_date, r.subsidiary, r.qtd_registros_correntes) for r in duplicate_current_keys(a.unionByName(b)).collect()}
    assert got == {(D(2023, 1, 5), "nacional", 2), (D(2023, 1, 7), "internacional", 2)}
    assert duplicate_current_keys(a).count() == 0
