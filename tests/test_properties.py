"""Properties checked on generated inputs against brute-force Python: the latest-state reduction
ignores input order and repeats, a batch fold equals repeated merges, and the overlap count equals
counting pairs. Generated rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tidemark.operators.cdc import latest_items
from tidemark.operators.scd2 import fold_snapshots, merge_snapshot
from tidemark.plans.quality import overlapping_versions
from tidemark.functions.columns import run_timestamp
from tidemark.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, PRODUCT_ITEM_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2023, 1, 1)

item_row = st.tuples(
    st.integers(1, 3),                                     # prod_item_id
    st.integers(0, 3),                                     # minutes after BASE: ties are common
    st.one_of(st.none(), st.integers(1, 3)),               # product_id
    st.one_of(st.none(), st.integers(0, 2)),               # item_quantity
    st.one_of(st.none(), st.sampled_from(["0.00", "1.50", "-2.00", "1234567.89"])),  # value
)


def _desc_nulls_last(v):
    return (v is not None, v if v is not None else 0)


def _brute_latest(rows):
    best = {}
    for r in rows:
        k = r[2]
        rank = (r[0], _desc_nulls_last(r[6]), _desc_nulls_last(r[4]), _desc_nulls_last(r[5]))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return sorted(v[1] for v in best.values())


@SETTINGS
@given(st.lists(item_row, min_size=1, max_size=25), st.randoms())
def test_latest_ignores_order_and_repeats(spark, rows, rnd):
    full = [
        (BASE + dt.timedelta(minutes=m), (BASE + dt.timedelta(minutes=m)).date(), k, None, p, q,
         None if v is None else Decimal(v))
        for k, m, p, q, v in rows
    ]
    shuffled = full + full[: len(full) // 2]
    rnd.shuffle(shuffled)
    got = sorted(tuple(r) for r in latest_items(spark.createDataFrame(shuffled, PRODUCT_ITEM_SCHEMA)).collect())
    assert got == _brute_latest(full)


measure = st.sampled_from([None, (Decimal("10.00"), Decimal("10.00"), 1), (Decimal("10.00"), Decimal("20.00"), 2), (None, Decimal("5.00"), 1)])


@SETTINGS
@given(st.lists(st.lists(measure, min_size=4, max_size=4), min_size=1, max_size=3))
def test_fold_equals_repeated_merges(spark, keys):
    dates = [dt.date(2023, 1, 10) + dt.timedelta(days=i) for i in range(4)]
    rows = []
    for k, per_date in enumerate(keys):
        ref = None if k == 0 else dt.date(2022, 12, k)
        for d, m in zip(dates, per_date):
            if m is not None:
                ts = run_timestamp(d)
                sk = "_".join(x for x in (ref and ref.isoformat(), "nacional", d.isoformat()) if x)
                rows.append((sk, ref, "nacional", *m, d, d, None, True, ts, ts))
    snaps = spark.createDataFrame(rows, HISTORY_SCHEMA)
    folded = sorted(tuple(r) for r in fold_snapshots(snaps, dates).collect())
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for d in dates:
        snap = snaps.where(snaps.snapshot_date == d)
        history = spark.createDataFrame(merge_snapshot(history, snap, d, run_timestamp(d)).collect(), HISTORY_SCHEMA)
    merged = sorted(tuple(r) for r in history.select(*HISTORY_COLUMNS).collect())
    assert folded == merged


def _day(i):
    return dt.date(2023, 1, 1) + dt.timedelta(days=i)


interval = st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 8)), st.integers(0, 1))


@SETTINGS
@given(st.lists(interval, min_size=1, max_size=8))
def test_overlap_count_equals_pairs(spark, spans):
    rows = [(_day(1) if g else None, "nacional", _day(a), None if b is None else _day(b)) for a, b, g in spans]
    h = spark.createDataFrame(rows, "reference_date date, subsidiary string, valid_from date, valid_to date")
    got = {(r.reference_date, r.versions, r.overlapping_pairs) for r in overlapping_versions(h).collect()}

    def covers(r):
        a, b = r[2], r[3]
        return b is None or b > a

    want = set()
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        pairs = sum(
            1
            for x, y in combinations(group, 2)
            if covers(x) and covers(y) and x[2] < (y[3] or dt.date.max) and y[2] < (x[3] or dt.date.max)
        )
        if pairs:
            want.add((key, len(group), pairs))
    assert got == want


purchase_image = st.tuples(
    st.integers(1, 4),                                     # purchase_id
    st.integers(0, 9),                                     # half-days after BASE
    st.one_of(st.none(), st.integers(1, 3)),               # prod_item_id
    st.sampled_from([None, dt.date(2023, 1, 1), dt.date(2023, 1, 2)]),  # order_date
    st.booleans(),                                         # released
)
item_image = st.tuples(
    st.integers(1, 3), st.integers(0, 9), st.one_of(st.none(), st.sampled_from(["1.00", "2.50", "0.00"]))
)
extra_image = st.tuples(st.integers(1, 5), st.integers(0, 9), st.sampled_from([None, "nacional", "internacional"]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(purchase_image, min_size=1, max_size=10), st.lists(item_image, max_size=6), st.lists(extra_image, max_size=6))
def test_backfill_equals_one_snapshot_per_date(spark, purchases, items, extras):
    from tidemark.operators.gmv import build_snapshot
    from tidemark.operators.scd2 import backfill_snapshots
    from tidemark.schemas import EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA

    def at(h):
        ts = BASE + dt.timedelta(hours=12 * h)
        return ts, ts.date()

    p = spark.createDataFrame(
        [(*at(h), k, 1, item, order, order if rel else None, 9, None, None) for k, h, item, order, rel in purchases],
        PURCHASE_SCHEMA,
    )
    i = spark.createDataFrame(
        [(*at(h), k, None, 10 + k, 1, None if v is None else Decimal(v)) for k, h, v in items], PRODUCT_ITEM_SCHEMA
    )
    e = spark.createDataFrame([(*at(h), k, None, sub) for k, h, sub in extras], EXTRA_INFO_SCHEMA)
    dates = [dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 4), dt.date(2023, 1, 5)]
    each = [build_snapshot(p, i, e, d, run_timestamp(d)) for d in dates]
    expected = each[0]
    for snap in each[1:]:
        expected = expected.unionByName(snap)
    got = backfill_snapshots(p, i, e, dates)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(purchase_image, min_size=1, max_size=10),
    st.lists(item_image, max_size=6),
    st.lists(extra_image, max_size=6),
    st.integers(1, 3),
)
def test_streamed_series_equals_batch_series(spark, purchases, items, extras, pieces):
    import os
    import tempfile

    from tidemark.operators.gmv import gmv_series
    from tidemark.schemas import EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA
    from tidemark.streaming import gmv_stream

    def at(h):
        ts = BASE + dt.timedelta(hours=12 * h)
        return ts, ts.date()

    logs = {
        "purchase": spark.createDataFrame(
            [(*at(h), k, 1, item, order, order if rel else None, 9, None, None) for k, h, item, order, rel in purchases],
            PURCHASE_SCHEMA,
        ),
        "product_item": spark.createDataFrame(
            [(*at(h), k, None, 10 + k, 1, None if v is None else Decimal(v)) for k, h, v in items], PRODUCT_ITEM_SCHEMA
        ),
        "purchase_extra_info": spark.createDataFrame([(*at(h), k, None, sub) for k, h, sub in extras], EXTRA_INFO_SCHEMA),
    }
    root = tempfile.mkdtemp(prefix="run-")
    for name, df in logs.items():
        # Deliveries in an order unrelated to time: rows spread over pieces by a hash.
        split = df.withColumn("_piece", (F.abs(F.xxhash64(*df.columns)) % pieces).cast("int"))
        for piece in range(pieces):
            split.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(os.path.join(root, "in", name, f"d{piece}"))
    store = os.path.join(root, "store")
    gmv_stream.start_gmv_stream(spark, os.path.join(root, "in"), store, max_files_per_trigger=1, compact_every=2).awaitTermination()
    got = sorted(map(tuple, gmv_stream.current_series(spark, store).collect()))
    want = sorted(map(tuple, gmv_series(logs["purchase"], logs["product_item"], logs["purchase_extra_info"]).collect()))
    assert got == want
