"""pricebook: a Spark-native history of a multi-currency price catalogue.

Landed feed pages and items are decoded, validated, deduplicated and upserted
into a versioned price table with a run ledger and snapshot membership; views
and analytic queries read those tables as lazy DataFrames.
"""

__version__ = "0.1.0"
