"""Declared schemas of the three change-data-capture logs and of the GMV history.

Every job reads its inputs with these schemas instead of inferring them, so that money is
exact (``DECIMAL(18,2)``), timestamps carry no zone and dates are real dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("purchase_total_value", MONEY),
        T.StructField("purchase_status", T.StringType()),
    ]
)

PRODUCT_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("prod_item_partition", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_quantity", T.IntegerType()),
        T.StructField("purchase_value", MONEY),
    ]
)

EXTRA_INFO_SCHEMA = T.StructType(
    [
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_partition", T.StringType()),
        T.StructField("subsidiary", T.StringType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("sk_gmv", T.StringType()),
        T.StructField("reference_date", T.DateType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("gmv_daily", MONEY),
        T.StructField("gmv_accumulated", MONEY),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Business key and versioned measures of the history.
HISTORY_KEY = ["reference_date", "subsidiary"]
HISTORY_MEASURES = ["gmv_daily", "gmv_accumulated", "transaction_count"]

# Log name -> (schema, natural key, tie-break columns after transaction_datetime, newest wins).
# When two images of a key share an instant, the greater tie-break values win, nulls losing.
PURCHASE = "purchase"
PRODUCT_ITEM = "product_item"
EXTRA_INFO = "purchase_extra_info"
HISTORY = "gmv_history"

LOG_SCHEMAS = {
    PURCHASE: PURCHASE_SCHEMA,
    PRODUCT_ITEM: PRODUCT_ITEM_SCHEMA,
    EXTRA_INFO: EXTRA_INFO_SCHEMA,
}

LOG_KEYS = {
    PURCHASE: "purchase_id",
    PRODUCT_ITEM: "prod_item_id",
    EXTRA_INFO: "purchase_id",
}

LOG_TIE_BREAKS = {
    PURCHASE: [
        "release_date",
        "order_date",
        "prod_item_id",
        "purchase_status",
        "buyer_id",
        "producer_id",
        "purchase_total_value",
    ],
    PRODUCT_ITEM: ["purchase_value", "product_id", "item_quantity"],
    EXTRA_INFO: ["subsidiary"],
}

TABLE_SCHEMAS = {**LOG_SCHEMAS, HISTORY: HISTORY_SCHEMA}

# Subsidiary given to a purchase whose subsidiary is unknown.
DEFAULT_SUBSIDIARY = "nao_informado"
