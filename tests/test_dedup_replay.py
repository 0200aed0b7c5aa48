"""The survivor plan equals a literal replay of the batched upsert loop."""

from decimal import Decimal

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

import builders as b
from pricebook.operators import dedup


def replay(items, batch_size):
    """Walk pages in order, slice them into batches, first item per key wins
    inside a batch, and each batch overwrites what earlier batches stored."""
    stored = {}
    pages = sorted({i["pageIndex"] for i in items})
    for page in pages:
        rows = sorted((i for i in items if i["pageIndex"] == page), key=lambda i: i["itemIndex"])
        batches = sorted({r["itemIndex"] // batch_size for r in rows})
        for batch in batches:
            seen = {}
            for r in rows:
                if r["itemIndex"] // batch_size == batch and r["meterId"] not in seen:
                    seen[r["meterId"]] = r
            stored.update(seen)
    return {k: (v["pageIndex"], v["itemIndex"], v["retailPrice"]) for k, v in stored.items()}


positions = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 11), st.sampled_from(["m1", "m2", "m3"])),
    min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(positions=positions, batch_size=st.integers(1, 5))
def test_survivors_match_replay(spark, positions, batch_size):
    items = [
        {"pageIndex": p, "itemIndex": i, "meterId": m, "effectiveStartDate": "2026-01-01",
         "retailPrice": Decimal(p * 100 + i)}
        for p, i, m in positions
    ]
    got = {
        r.meterId: (r.pageIndex, r.itemIndex, r.retailPrice)
        for r in dedup.dedup_across_batches(b.items(spark, items), batch_size).collect()
    }
    assert got == replay(items, batch_size)
