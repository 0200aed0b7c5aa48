"""Column expressions shared by the operators: names, dates, codes and prices."""

from pricebook.functions.dates import (
    feed_date_is_wellformed,
    hour_boundaries,
    parse_feed_date,
    second_boundaries,
    snapshot_month_end,
)
from pricebook.functions.names import display_name, name_equals, name_key
from pricebook.functions.codes import currency_code, status_is
from pricebook.functions.money import mean_as_double, to_double

__all__ = [
    "feed_date_is_wellformed",
    "hour_boundaries",
    "parse_feed_date",
    "second_boundaries",
    "snapshot_month_end",
    "display_name",
    "name_equals",
    "name_key",
    "currency_code",
    "status_is",
    "mean_as_double",
    "to_double",
]
