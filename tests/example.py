"""A small worked example of the three change logs: three purchases, their items and subsidiaries.

Purchase 55 is released, later restated; 56 is never released; 69 changes order date, item and
subsidiary. The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.schemas import EXTRA_INFO_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA

D = dt.date
T = dt.datetime


def purchase_rows():
    return [
        (T(2023, 1, 20, 22), D(2023, 1, 20), 55, 15947, 5, D(2023, 1, 20), D(2023, 1, 20), 852852, None, None),
        (T(2023, 1, 26, 0, 1), D(2023, 1, 26), 56, 369798, 746520, D(2023, 1, 25), None, 963963, None, None),
        (T(2023, 2, 5, 10), D(2023, 2, 5), 69, 160001, 5, D(2023, 1, 20), D(2023, 1, 20), 852852, None, None),
        (T(2023, 2, 26, 3), D(2023, 2, 26), 69, 160001, 18, D(2023, 2, 26), D(2023, 2, 28), 96967, None, None),
        (T(2023, 7, 15, 9), D(2023, 7, 15), 55, 160001, 5, D(2023, 1, 20), D(2023, 3, 1), 852852, None, None),
    ]


def item_rows():
    return [
        (T(2023, 1, 20, 21), D(2023, 1, 20), 5, None, 101, 1, Decimal("150.00")),
        (T(2023, 1, 25, 20), D(2023, 1, 25), 746520, None, 102, 1, Decimal("200.00")),
        (T(2023, 2, 26, 2), D(2023, 2, 26), 18, None, 103, 1, Decimal("350.00")),
    ]


def extra_rows():
    return [
        (T(2023, 1, 23, 0, 5), D(2023, 1, 23), 55, None, "nacional"),
        (T(2023, 1, 25, 23, 59, 59), D(2023, 1, 25), 56, None, "internacional"),
        (T(2023, 2, 28, 1, 10), D(2023, 2, 28), 69, None, "nacional"),
        (T(2023, 3, 12, 7), D(2023, 3, 12), 69, None, "internacional"),
    ]


def logs(spark):
    return (
        spark.createDataFrame(purchase_rows(), PURCHASE_SCHEMA),
        spark.createDataFrame(item_rows(), PRODUCT_ITEM_SCHEMA),
        spark.createDataFrame(extra_rows(), EXTRA_INFO_SCHEMA),
    )


# Versions expected from replaying every day from 2023-01-20 to 2023-07-15:
# (reference_date, subsidiary, gmv_daily, gmv_accumulated, valid_from, valid_to).
EXPECTED_VERSIONS = {
    (D(2023, 1, 20), "nao_informado", Decimal("150.00"), Decimal("150.00"), D(2023, 1, 20), D(2023, 1, 23)),
    (D(2023, 1, 20), "nacional", Decimal("150.00"), Decimal("150.00"), D(2023, 1, 23), None),
    (D(2023, 1, 20), "nao_informado", Decimal("150.00"), Decimal("150.00"), D(2023, 2, 5), D(2023, 2, 26)),
    (D(2023, 2, 26), "nao_informado", Decimal("350.00"), Decimal("350.00"), D(2023, 2, 26), D(2023, 2, 28)),
    (D(2023, 2, 26), "nacional", Decimal("350.00"), Decimal("500.00"), D(2023, 2, 28), D(2023, 3, 12)),
    (D(2023, 2, 26), "internacional", Decimal("350.00"), Decimal("350.00"), D(2023, 3, 12), None),
}
