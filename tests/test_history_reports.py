"""History reports against reference SQL, on clean and on dirty history."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tidemark.plans import history

CASES = [
    (history.filter_current, history.CURRENT_ROWS_SQL, False),
    (history.filter_as_of, history.VISIBLE_AS_OF_SQL, False),
    (history.snapshot_read, history.STORED_UP_TO_SQL, False),
    (history.snapshot_version_read, history.VERSION_ROWS_SQL, False),
    (history.snapshot_inventory, history.INVENTORY_SQL, False),
    (history.gmv_current, history.CURRENT_DAILY_SQL, False),
    (history.gmv_monthly, history.MONTHLY_SQL, True),
    (history.gmv_monthly_as_of, history.MONTHLY_AS_OF_SQL, True),
    (history.gmv_total, history.LIFETIME_TOTALS_SQL, False),
    (history.gmv_as_of, history.AS_OF_VIEW_SQL, False),
    (history.gmv_view_diff, history.VIEW_DIFF_SQL, False),
    (history.gmv_as_of_compare, history.AS_OF_COMPARE_SQL, False),
    (history.version_history, history.VERSION_HISTORY_SQL, False),
    (history.gmv_monthly_accumulated, history.MONTHLY_RUNNING_SQL, True),
    (history.top_gmv_days, history.BEST_DAYS_SQL, True),
    (history.gmv_summary, history.SUMMARY_SQL, True),
    (history.restatement_impact, history.RESTATEMENTS_SQL, False),
    (history.gmv_restatement_lag, history.RESTATEMENT_LAG_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, query, sql, ordered):
    tables_dir = request.getfixturevalue(where)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)


def test_summary_total_row_on_empty_history(spark, sf001):
    rows = history.summary(history.current_versions(spark.read.parquet(f"{sf001}/gmv_history.parquet")).where("false")).collect()
    assert len(rows) == 1
    assert rows[0]["categoria"] == "TOTAL GERAL"
    assert rows[0]["gmv_total"] is None and rows[0]["dias_com_transacao"] == 0


def test_version_beyond_last_is_empty(spark, sf001):
    assert history.snapshot_version_read(spark, sf001, n=10_000).count() == 0


def test_as_of_prunes_later_snapshots(spark, sf001):
    plan = history.filter_as_of(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "snapshot_date" in plan and "PushedFilters" in plan
