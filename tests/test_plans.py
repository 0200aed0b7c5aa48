"""Physical plan checks: pruning, pushdown, partial top-1, no Python in the hot path."""

import os

from pricebook.plans import analytics, views
from pricebook.sources.tables import Catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_currency_filter_reaches_the_scan(spark, data_dir):
    prices = Catalog(spark, os.path.join(data_dir, "sf0.01")).prices
    plan = _plan(analytics.top_services(prices, "USD"))
    assert "PushedFilters: [IsNotNull(currencyCode), EqualTo(currencyCode,USD)]" in plan
    # only the columns the query needs are read
    assert "unitOfMeasure" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_current_prices_use_a_partial_top1_before_the_shuffle(spark, data_dir):
    prices = Catalog(spark, os.path.join(data_dir, "sf0.01")).prices
    df = views.current_prices(prices)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
    assert plan.count("FileScan") == 1


def test_no_python_evaluation_in_query_plans(spark, data_dir):
    prices = Catalog(spark, os.path.join(data_dir, "sf0.01")).prices
    for df in [analytics.search_prices(prices, "k4 v3"), analytics.hierarchical_pricing(prices),
               views.price_history(prices)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
