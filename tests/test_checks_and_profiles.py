"""Rankings, quality checks and log profiles against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from tidemark.plans import profiling, quality, rankings

CASES = [
    (rankings.top_producers, rankings.TOP_PRODUCERS_SQL, False),
    (rankings.top_producers_as_of, rankings.TOP_PRODUCERS_AS_OF_SQL, False),
    (rankings.top_products_per_producer, rankings.TOP_PRODUCTS_PER_PRODUCER_SQL, False),
    (quality.check_duplicate_current, quality.DUPLICATE_CURRENT_SQL, False),
    (quality.check_unique_key, quality.REPEATED_SK_SQL, False),
    (quality.check_rules, quality.RULE_VIOLATIONS_SQL, True),
    (quality.check_history_intervals, quality.OVERLAPPING_VERSIONS_SQL, False),
    (quality.check_orphan_references, quality.ORPHAN_REFERENCES_SQL, False),
    (quality.run_metrics, quality.DELIVERY_METRICS_SQL, False),
    (quality.volume_anomaly, quality.VOLUME_ANOMALY_SQL, False),
    (profiling.cdc_hot_keys, profiling.HOT_KEYS_SQL, False),
    (profiling.late_arrival_profile, profiling.LAG_PROFILE_SQL, False),
    (profiling.release_withdrawals, profiling.WITHDRAWN_RELEASES_SQL, False),
    (profiling.subsidiary_reassignments, profiling.REASSIGNMENTS_SQL, False),
    (profiling.purchase_trace, profiling.TRACE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, query, sql, ordered):
    tables_dir = request.getfixturevalue(where)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)


def test_top_k_is_exact_with_ties(spark):
    # Made-up purchases: three producers with equal revenue compete for two places.
    rows = [(1, 10, 100, dt.date(2021, 5, 1), 7, 5.0), (2, 11, 101, dt.date(2021, 5, 1), 8, 5.0), (3, 12, 102, dt.date(2021, 5, 1), 9, 5.0)]
    df = spark.createDataFrame(rows, "purchase_id long, producer_id long, prod_item_id long, release_date date, product_id long, v double")
    df = df.withColumn("purchase_value", df.v.cast("decimal(18,2)"))
    got = rankings.producers_by_released_revenue(df, 2021, 2).collect()
    assert [r.producer_id for r in got] == [10, 11]


def test_overlap_count_on_planted_faults(spark):
    # Made-up history intervals: one key with three mutually overlapping versions and an empty one.
    d = dt.date
    rows = [
        (d(2023, 1, 1), "nacional", d(2023, 1, 1), None),
        (d(2023, 1, 1), "nacional", d(2023, 1, 5), d(2023, 2, 1)),
        (d(2023, 1, 1), "nacional", d(2023, 1, 5), d(2023, 1, 6)),
        (d(2023, 1, 1), "nacional", d(2023, 3, 1), d(2023, 3, 1)),
        (None, "nacional", d(2023, 1, 1), d(2023, 1, 2)),
        (None, "nacional", d(2023, 1, 2), None),
    ]
    h = spark.createDataFrame(rows, "reference_date date, subsidiary string, valid_from date, valid_to date")
    got = {(r.reference_date, r.versions, r.overlapping_pairs) for r in quality.overlapping_versions(h).collect()}
    assert got == {(d(2023, 1, 1), 4, 3)}


def test_reassignments_across_days_and_ties(spark):
    from tidemark.plans.profiling import reassignments
    from tidemark.schemas import EXTRA_INFO_SCHEMA

    T = dt.datetime
    # Made-up images of one purchase: a tie at one instant, a null, repeats and a move across days.
    rows = [
        (T(2023, 1, 1, 9), dt.date(2023, 1, 1), 1, None, "nacional"),
        (T(2023, 1, 1, 9), dt.date(2023, 1, 1), 1, None, None),
        (T(2023, 1, 1, 10), dt.date(2023, 1, 1), 1, None, "nacional"),
        (T(2023, 1, 1, 10), dt.date(2023, 1, 1), 1, None, "nacional"),
        (T(2023, 1, 2, 8), dt.date(2023, 1, 2), 1, None, "internacional"),
        (T(2023, 1, 3, 8), dt.date(2023, 1, 3), 1, None, "internacional"),
        (T(2023, 1, 4, 8), dt.date(2023, 1, 4), 2, None, "nacional"),
    ]
    got = [tuple(r) for r in reassignments(spark.createDataFrame(rows, EXTRA_INFO_SCHEMA)).collect()]
    # Order: null, nacional (09:00), nacional, nacional (10:00), internacional, internacional.
    assert got == [(1, 6, 2, None, T(2023, 1, 1, 9), "internacional", T(2023, 1, 3, 8))]
