"""JSON export of current prices with presentation field names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.functions import to_double
from pricebook.plans.views import current_in

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("meterId", T.StringType()),
        T.StructField("productName", T.StringType()),
        T.StructField("skuName", T.StringType()),
        T.StructField("serviceName", T.StringType()),
        T.StructField("meterName", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("effectiveDate", T.StringType()),
    ]
)


def export_records(prices: DataFrame, currency: str = "USD") -> DataFrame:
    """Current prices of one currency as export records: float prices, ISO dates."""
    return current_in(prices, currency).select(
        "meterId", "productName", "skuName", "serviceName", "meterName",
        F.col("armRegionName").alias("region"),
        F.coalesce(to_double("retailPrice"), F.lit(0.0)).alias("price"),
        F.col("unitOfMeasure").alias("unit"),
        F.date_format("effectiveStartDate", "yyyy-MM-dd'T'HH:mm:ss").alias("effectiveDate"),
    )


def export_current_prices_json(prices: DataFrame, currency: str, out_dir: str) -> DataFrame:
    """Write one JSON object per line to ``out_dir`` and return the records read back.

    NULL fields are written as explicit nulls so that every record carries all
    fields; non-ASCII text is written as UTF-8, not escaped.
    """
    export_records(prices, currency).write.option("ignoreNullFields", "false").json(out_dir)
    return prices.sparkSession.read.schema(EXPORT_SCHEMA).json(out_dir)
