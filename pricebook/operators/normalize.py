"""Typing landed feed items into the stored price schema, and item validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions import currency_code, parse_feed_date
from pricebook.schemas import ATTRIBUTE_COLUMNS, DEFAULT_BATCH_SIZE


def invalid_reason(meter_id="meterId", date_text="effectiveStartDate") -> Column:
    """Why an item cannot be stored, or NULL when it can: the first rule that applies."""
    meter = F.col(meter_id) if isinstance(meter_id, str) else meter_id
    text = F.col(date_text) if isinstance(date_text, str) else date_text
    return (
        F.when(meter.isNull(), F.lit("null_meter"))
        .when(text.isNull(), F.lit("null_date"))
        .when(parse_feed_date(text).isNull(), F.lit("bad_date"))
    )


def normalize_items(items: DataFrame) -> DataFrame:
    """One typed row per landed item: request currency, parsed date, defaulted flag.

    Names and other fields pass through unchanged; the currency is trimmed and
    upper-cased; a missing primary-region flag becomes false.
    """
    return items.select(
        "snapshotId",
        "pageIndex",
        "itemIndex",
        "meterId",
        parse_feed_date("effectiveStartDate").alias("effectiveStartDate"),
        currency_code("currencyCode").alias("currencyCode"),
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c) if c == "isPrimaryMeterRegion" else F.col(c)
            for c in ATTRIBUTE_COLUMNS
        ],
    )


def typed_items(items: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Items typed for ingest, keeping their raw currency, write batch and validity.

    Adds ``rawCurrency`` (the code as landed), ``batchIndex`` and ``reason``
    (NULL for valid items) to the normalised columns.
    """
    return items.select(
        "snapshotId",
        F.col("currencyCode").alias("rawCurrency"),
        currency_code("currencyCode").alias("currencyCode"),
        "pageIndex",
        "itemIndex",
        F.floor(F.col("itemIndex") / F.lit(batch_size)).cast("bigint").alias("batchIndex"),
        "meterId",
        parse_feed_date("effectiveStartDate").alias("effectiveStartDate"),
        invalid_reason().alias("reason"),
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c) if c == "isPrimaryMeterRegion" else F.col(c)
            for c in ATTRIBUTE_COLUMNS
        ],
    )


__all__ = ["invalid_reason", "normalize_items", "typed_items"]
