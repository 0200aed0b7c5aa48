"""Small tables built by the tests. All names, ids and prices are made up."""

from datetime import datetime
from decimal import Decimal

from pricebook.schemas import FEED_ITEMS_SCHEMA, FEED_PAGES_SCHEMA, PRICES_SCHEMA, RUNS_SCHEMA, SNAPSHOT_MAP_SCHEMA


def _rows(schema, records):
    names = [f.name for f in schema.fields]
    out = []
    for rec in records:
        row = []
        for f in schema.fields:
            v = rec.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal" and not isinstance(v, Decimal):
                v = Decimal(str(v))
            row.append(v)
        out.append(tuple(row))
    return names, out


def frame(spark, schema, records):
    _, rows = _rows(schema, records)
    return spark.createDataFrame(rows, schema)


def prices(spark, records):
    base = {"currencyCode": "USD", "lastSeenUtc": datetime(2026, 1, 1), "isPrimaryMeterRegion": True}
    return frame(spark, PRICES_SCHEMA, [{**base, **r} for r in records])


def runs(spark, records):
    return frame(spark, RUNS_SCHEMA, records)


def items(spark, records):
    base = {"snapshotId": "202601", "currencyCode": "USD", "pageIndex": 1, "landedUtc": datetime(2026, 1, 2)}
    return frame(spark, FEED_ITEMS_SCHEMA, [{**base, **r} for r in records])


def pages(spark, records):
    base = {"snapshotId": "202612", "currencyCode": "USD", "fetchedUtc": datetime(2026, 12, 1, 3)}
    return frame(spark, FEED_PAGES_SCHEMA, [{**base, **r} for r in records])


def snapshot_map(spark, records):
    return frame(spark, SNAPSHOT_MAP_SCHEMA, records)


def empty_prices(spark):
    return spark.createDataFrame([], PRICES_SCHEMA)


def empty_runs(spark):
    return spark.createDataFrame([], RUNS_SCHEMA)


def page_body(items_list, next_link=None):
    import json

    return json.dumps({"Items": items_list, "NextPageLink": next_link, "Count": len(items_list)})
