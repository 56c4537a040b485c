"""Joins of purchases with an item that most of them share. The logs are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators.consolidate import consolidate_purchases, join_purchase_item
from tidemark.plans.quality import orphan_references
from tidemark.schemas import EXTRA_INFO_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA

PURCHASES = 20_000
DAY = dt.date(2023, 1, 1)
AT = dt.datetime(2023, 1, 1, 12)


@pytest.fixture
def shuffled_joins(spark):
    """Joins shuffle both sides, and nothing rebalances them at run time."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def item_of(purchase_id: int) -> int | None:
    """Of ten purchases eight share item 7, one has no item and one has an item of its own."""
    return {0: None, 1: purchase_id}.get(purchase_id % 10, 7)


@pytest.fixture
def shared_logs(spark):
    ids = spark.range(PURCHASES).withColumnRenamed("id", "purchase_id")
    item = F.when(F.col("purchase_id") % 10 == 1, F.col("purchase_id")).when(F.col("purchase_id") % 10 > 1, F.lit(7))
    given = {"transaction_datetime": F.lit(AT), "transaction_date": F.lit(DAY), "purchase_id": F.col("purchase_id"), "prod_item_id": item}
    purchases = ids.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PURCHASE_SCHEMA])
    items = [(AT, DAY, i, None, 100 + i, 1, Decimal(i)) for i in (7, 11, 21)]
    return purchases, spark.createDataFrame(items, PRODUCT_ITEM_SCHEMA), spark.createDataFrame([], EXTRA_INFO_SCHEMA)


def test_no_task_holds_all_purchases_of_an_item(shared_logs, shuffled_joins):
    joined = join_purchase_item(*shared_logs[:2])
    tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == PURCHASES and max(tasks) < PURCHASES / 4


def test_every_purchase_keeps_one_row_with_its_item(shared_logs, shuffled_joins):
    known = {7, 11, 21}
    expected = {(p, item_of(p), Decimal(item_of(p)) if item_of(p) in known else None) for p in range(PURCHASES)}
    rows = [(r.purchase_id, r.prod_item_id, r.purchase_value) for r in join_purchase_item(*shared_logs[:2]).collect()]
    assert len(rows) == PURCHASES and set(rows) == expected
    values = {(r.purchase_id, r.purchase_value) for r in consolidate_purchases(*shared_logs).collect()}
    assert values == {(p, value) for p, _, value in expected}


def test_purchases_of_a_shared_item_that_never_arrived(shared_logs, shuffled_joins):
    purchases, items, extra = shared_logs
    found = {r.purchase_id for r in orphan_references(purchases, items.where("prod_item_id != 7"), extra).collect()}
    assert found == {p for p in range(PURCHASES) if item_of(p) not in (None, 11, 21)}
