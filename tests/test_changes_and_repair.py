"""GMV changes by cause and the repair of a stored history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidemark.operators.gmv import build_snapshot
from tidemark.plans import logs, maintenance, quality
from tidemark.sources.tables import tables_at

CASES = [(logs.gmv_change_causes, logs.CHANGE_CAUSES_SQL), (maintenance.history_repair, maintenance.REPAIRED_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, query, sql):
    tables_dir = request.getfixturevalue(where)
    assert assert_same(query(spark, tables_dir), duck(tables_dir), sql) > 0


def test_changes_add_up_to_the_difference_of_two_snapshots(spark, sf0001):
    t = tables_at(spark, sf0001)
    before, after = logs.DEFAULT_CHANGE_DATES
    parts = [
        build_snapshot(t.purchase(), t.product_item(), t.extra_info(), day, dt.datetime(2024, 1, 1)).select(
            "reference_date", "subsidiary", (F.col("gmv_daily") * sign).alias("gmv")
        )
        for day, sign in ((before, -1), (after, 1))
    ]
    changes = logs.gmv_change_causes(spark, sf0001).select("reference_date", "subsidiary", (-F.col("gmv_change")).alias("gmv"))
    left = parts[0].union(parts[1]).union(changes).groupBy("reference_date", "subsidiary").agg(F.sum("gmv").alias("gmv"))
    assert left.where("gmv <> 0").count() == 0


def test_repaired_history_is_healthy_and_stays_as_it_is(spark, odd):
    once = maintenance.history_repair(spark, odd)
    assert quality.duplicate_current_keys(once).count() == 0
    assert quality.overlapping_versions(once).count() == 0
    again = maintenance.repaired(once, dt.datetime(2030, 1, 1))
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0
