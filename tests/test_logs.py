"""Latest-state reduction, joins and the daily GMV series against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tidemark.plans import logs

CASES = [
    (logs.cdc_scan, logs.SCAN_PURCHASE_SQL),
    (logs.cdc_latest, logs.LATEST_PURCHASE_SQL),
    (logs.cdc_latest_item, logs.LATEST_ITEM_SQL),
    (logs.cdc_latest_extra_info, logs.LATEST_EXTRA_INFO_SQL),
    (logs.purchase_as_of, logs.PURCHASE_AS_OF_SQL),
    (logs.filter_released, logs.RELEASED_PURCHASES_SQL),
    (logs.filter_date_range, logs.ORDER_DATE_RANGE_SQL),
    (logs.join_purchase_item, logs.JOIN_PURCHASE_ITEM_SQL),
    (logs.default_subsidiary, logs.DEFAULT_SUBSIDIARY_SQL),
    (logs.consolidate_purchases, logs.CONSOLIDATED_PURCHASES_SQL),
    (logs.gmv_daily, logs.DAILY_GMV_SQL),
    (logs.producer_gmv_daily, logs.PRODUCER_DAILY_GMV_SQL),
    (logs.gmv_accumulated, logs.RUNNING_GMV_SQL),
    (logs.scd2_stamp, logs.STAMPED_SNAPSHOT_SQL),
    (logs.gmv_inner_join, logs.STRICT_DAILY_GMV_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, query, sql):
    tables_dir = request.getfixturevalue(where)
    n = assert_same(query(spark, tables_dir), duck(tables_dir), sql)
    assert n > 0


def test_producers_add_up_to_subsidiaries(spark, sf001):
    def per_day(df):
        return {r[0]: (r[1], r[2]) for r in df.groupBy("reference_date").agg({"gmv_daily": "sum", "transaction_count": "sum"}).collect()}

    assert per_day(logs.producer_gmv_daily(spark, sf001)) == per_day(logs.gmv_daily(spark, sf001))


def test_logs_read_by_table_name_match_reads_by_path(spark, sf001):
    from tidemark.sources.tables import Tables, tables_at

    by_path = tables_at(spark, sf001)
    # Untyped columns and an extra column, as a catalog table might carry them.
    raw = spark.read.parquet(f"{sf001}/purchase_extra_info.parquet")
    raw.selectExpr("*", "CAST(purchase_id AS STRING) AS note").createOrReplaceTempView("purchase_extra_info")
    by_name = Tables(spark).extra_info()
    assert by_name.schema == by_path.extra_info().schema
    assert by_name.exceptAll(by_path.extra_info()).count() == 0
    spark.catalog.dropTempView("purchase_extra_info")
