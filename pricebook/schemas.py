"""Fixed schemas, keys and column limits of the price catalogue tables.

Every reader passes these schemas explicitly, so nothing is ever inferred from
the data and a damaged file cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(38, 10)
TS = T.TimestampNTZType()

# A price version is identified by this key; one stored row per key.
PRICE_KEY = ["meterId", "effectiveStartDate", "currencyCode"]
# A run ledger row is identified by this key.
RUN_KEY = ["snapshotId", "currencyCode"]
# A landed feed item is identified by its position in its page chain.
ITEM_POSITION = ["snapshotId", "currencyCode", "pageIndex", "itemIndex"]
PAGE_POSITION = ["snapshotId", "currencyCode", "pageIndex"]

# The 19 attribute columns that an upsert overwrites, in stored order.
ATTRIBUTE_COLUMNS = [
    "retailPrice", "unitPrice", "unitOfMeasure", "armRegionName", "location",
    "productId", "productName", "skuId", "skuName", "serviceId", "serviceName",
    "serviceFamily", "meterName", "armSkuName", "reservationTerm", "type",
    "isPrimaryMeterRegion", "tierMinimumUnits", "availabilityId",
]

# The 21 named fields of a feed item (the item's own currency field is ignored).
ITEM_FIELDS = ["meterId", "effectiveStartDate"] + ATTRIBUTE_COLUMNS

PRICE_COLUMNS = PRICE_KEY + ATTRIBUTE_COLUMNS + ["lastSeenUtc"]

# Columns shown by the current-price view: ids, reservation, region flag,
# tier and availability are left out.
CURRENT_PRICE_COLUMNS = [
    "meterId", "currencyCode", "effectiveStartDate", "retailPrice", "unitPrice",
    "unitOfMeasure", "armRegionName", "location", "productName", "skuName",
    "serviceName", "serviceFamily", "meterName", "armSkuName", "type", "lastSeenUtc",
]

_DECIMAL_ATTRS = {"retailPrice", "unitPrice", "tierMinimumUnits"}


def _attr_type(name: str) -> T.DataType:
    if name in _DECIMAL_ATTRS:
        return PRICE
    if name == "isPrimaryMeterRegion":
        return T.BooleanType()
    return T.StringType()


def _fields(names, types):
    return [T.StructField(n, types(n), True) for n in names]


PRICES_SCHEMA = T.StructType(
    [
        T.StructField("meterId", T.StringType(), True),
        T.StructField("effectiveStartDate", TS, True),
        T.StructField("currencyCode", T.StringType(), True),
    ]
    + _fields(ATTRIBUTE_COLUMNS, _attr_type)
    + [T.StructField("lastSeenUtc", TS, True)]
)

ITEM_STRUCT = T.StructType(
    [T.StructField("meterId", T.StringType(), True),
     T.StructField("effectiveStartDate", T.StringType(), True)]
    + _fields(ATTRIBUTE_COLUMNS, _attr_type)
)

FEED_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("snapshotId", T.StringType(), True),
        T.StructField("currencyCode", T.StringType(), True),
        T.StructField("pageIndex", T.LongType(), True),
        T.StructField("itemIndex", T.LongType(), True),
        T.StructField("landedUtc", TS, True),
    ]
    + list(ITEM_STRUCT.fields)
)

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("snapshotId", T.StringType(), True),
        T.StructField("currencyCode", T.StringType(), True),
        T.StructField("pageIndex", T.LongType(), True),
        T.StructField("fetchedUtc", TS, True),
        T.StructField("body", T.StringType(), True),
    ]
)

SNAPSHOT_MAP_SCHEMA = T.StructType(
    [
        T.StructField("meterId", T.StringType(), True),
        T.StructField("effectiveStartDate", TS, True),
        T.StructField("currencyCode", T.StringType(), True),
        T.StructField("snapshotId", T.StringType(), True),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("snapshotId", T.StringType(), True),
        T.StructField("currencyCode", T.StringType(), True),
        T.StructField("startedUtc", TS, True),
        T.StructField("finishedUtc", TS, True),
        T.StructField("status", T.StringType(), True),
        T.StructField("itemCount", T.LongType(), True),
    ]
)

TABLE_SCHEMAS = {
    "prices": PRICES_SCHEMA,
    "feed_items": FEED_ITEMS_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "snapshot_map": SNAPSHOT_MAP_SCHEMA,
    "runs": RUNS_SCHEMA,
}

# Declared string length limits, in characters.
LENGTH_LIMITS = {
    "currencyCode": 10,
    "snapshotId": 8,
    "status": 20,
    "reservationTerm": 50,
    "type": 50,
    "meterId": 100,
    "productId": 100,
    "serviceId": 100,
    "unitOfMeasure": 100,
    "availabilityId": 100,
    "meterName": 300,
    "productName": 500,
}
DEFAULT_LENGTH_LIMIT = 200

# Allowed run statuses.
RUN_STATUSES = ["RUNNING", "SUCCEEDED", "FAILED"]

# Items per write batch of the upsert; a later batch overwrites an earlier one.
DEFAULT_BATCH_SIZE = 90

# A RUNNING run is hung once more than this many hour boundaries have passed.
HUNG_HOUR_BOUNDARIES = 2
