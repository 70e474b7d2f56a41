import datetime as dt

import pytest

from repsheet.operators import profitability as ops
from repsheet.operators import statements
from repsheet.plans import profitability
from repsheet.sources import tables
from repsheet.sources.tables import load_tables, tables_from_rows
from tests.oracle import assert_same

CASES = [
    ("direct_revenue", profitability.DIRECT_REVENUE_SQL),
    ("pack_discount_ratio", profitability.PACK_DISCOUNT_RATIO_SQL),
    ("allocated_revenue", profitability.ALLOCATED_REVENUE_SQL),
    ("purchase_cost", profitability.PURCHASE_COST_SQL),
    ("units_sold", profitability.UNITS_SOLD_SQL),
    ("product_profitability", profitability.PRODUCT_PROFITABILITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profitability_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(profitability, name)(spark, sf001), sql, sf001)


def test_long_histories_give_the_same_prices(spark, sf0001, monkeypatch):
    """With histories too large to broadcast, sales meet them by code and week."""
    t, as_of = load_tables(spark, sf0001), dt.datetime(2025, 7, 15, 12)

    def results():
        fresh = t.with_tables()
        return [sorted(map(tuple, df.collect()), key=str) for df in (
            ops.direct_revenue(fresh, as_of), ops.pack_discount_ratio(fresh, as_of),
            statements.product_lines_of_month(fresh, as_of), statements.pack_lines_of_month(fresh, as_of))]

    want = results()
    monkeypatch.setattr(tables, "BROADCAST_MAX_ROWS", 0)
    assert all(want) and results() == want


def test_bundle_allocation_example(spark):
    # A bundle priced 80 holding 1 x A at 60 and 2 x B at 20, sold once, earns A 48 and B 32.
    t = tables_from_rows(spark, {
        "products": [dict(product_code="A", price=60), dict(product_code="B", price=20)],
        "product_versions": [
            dict(product_code="A", price=60, valid_from="2024/01/01 00:00:00"),
            dict(product_code="B", price=20, valid_from="2024/01/01 00:00:00")],
        "packs": [dict(pack_code="K", name="Kit", price=80)],
        "pack_items": [dict(pack_code="K", product_code="A", qty=1), dict(pack_code="K", product_code="B", qty=2)],
        "charges": [dict(charge_id=1, member_id="m", sold_at="2024-05-01 10:00:00", products=[], packs=[("K", 1)])],
    })
    got = {r.product_code: r.allocated for r in ops.allocated_revenue(t, dt.datetime(2025, 7, 15, 12)).collect()}
    assert got == pytest.approx({"A": 48.0, "B": 32.0})


def test_price_change_instant_matches_both_versions(spark):
    t = tables_from_rows(spark, {
        "products": [dict(product_code="A", price=12)],
        "product_versions": [
            dict(product_code="A", price=10, valid_from="2024/01/01 00:00:00", valid_to="2024/03/01 10:00:00"),
            dict(product_code="A", price=12, valid_from="2024/03/01 10:00:00")],
        "charges": [dict(charge_id=1, member_id="m", sold_at="2024-03-01 10:00:00", products=[("A", 1)])],
    })
    rows = ops.direct_revenue(t, dt.datetime(2025, 7, 15, 12)).collect()
    assert [(r.product_code, int(r.direct)) for r in rows] == [("A", 22)]
