"""Walking page chains: clean ends, breaks, cycles and unreadable pages."""

import builders as b
from pricebook.operators.chains import page_chain_check


def link(skip):
    return f"https://feed.example.invalid/prices?currencyCode='X'&$skip={skip}"


def test_chain_walk_outcomes(spark):
    body = lambda nxt: b.page_body([{"meterId": "m"}], nxt)
    pages = b.pages(spark, [
        # A: 1 -> 2 -> 3, ends cleanly; page 3 landed twice
        {"currencyCode": "A", "pageIndex": 1, "body": body(link(100))},
        {"currencyCode": "A", "pageIndex": 2, "body": body(link(200))},
        {"currencyCode": "A", "pageIndex": 3, "body": body(None)},
        {"currencyCode": "A", "pageIndex": 3, "body": body(None)},
        # B: 1 -> 2, but page 3 was never landed; page 5 is unreachable
        {"currencyCode": "B", "pageIndex": 1, "body": body(link(100))},
        {"currencyCode": "B", "pageIndex": 2, "body": body(link(200))},
        {"currencyCode": "B", "pageIndex": 5, "body": body(None)},
        # C: 2 -> 3 -> 2 loops back
        {"currencyCode": "C", "pageIndex": 2, "body": body(link(200))},
        {"currencyCode": "C", "pageIndex": 3, "body": body(link(100))},
        # D: page 2 is unreadable (made up for the test: a truncated body)
        {"currencyCode": "D", "pageIndex": 1, "body": body(link(100))},
        {"currencyCode": "D", "pageIndex": 2, "body": '{"Items": [{"meterId"'},
        # E: a link without a number
        {"currencyCode": "E", "pageIndex": 1, "body": body("https://feed.example.invalid/next")},
    ])
    got = {r.currencyCode: (r.pages, r.firstPage, r.reached, r.ended, r.brokenAt)
           for r in page_chain_check(pages).collect()}
    assert got == {
        "A": (3, 1, 3, True, None),
        "B": (3, 1, 2, False, 2),
        "C": (2, 2, 2, False, 3),
        "D": (2, 1, 2, False, 2),
        "E": (1, 1, 1, False, 1),
    }


def test_long_chain_needs_several_doubling_rounds(spark):
    n = 37
    pages = b.pages(spark, [
        {"currencyCode": "L", "pageIndex": i,
         "body": b.page_body([], link(i * 100) if i < n else None)}
        for i in range(1, n + 1)
    ])
    row = page_chain_check(pages).first()
    assert (row.pages, row.reached, row.ended, row.brokenAt) == (n, n, True, None)
