import pytest
from pyspark.sql import functions as F

from repsheet.operators.listings import charge_contents
from repsheet.plans import listings
from repsheet.sources.tables import tables_from_rows
from tests.oracle import assert_same

CASES = [
    ("member_directory", listings.MEMBER_DIRECTORY_SQL),
    ("product_catalog", listings.PRODUCT_CATALOG_SQL),
    ("coach_catalog", listings.COACH_CATALOG_SQL),
    ("staff_catalog", listings.STAFF_CATALOG_SQL),
    ("pack_catalog", listings.PACK_CATALOG_SQL),
    ("charge_journal", listings.CHARGE_JOURNAL_SQL),
    ("payment_journal", listings.PAYMENT_JOURNAL_SQL),
    ("month_to_date_charges", listings.MONTH_TO_DATE_CHARGES_SQL),
    ("month_to_date_payments", listings.MONTH_TO_DATE_PAYMENTS_SQL),
    ("training_calendar", listings.TRAINING_CALENDAR_SQL),
    ("pack_contents", listings.PACK_CONTENTS_SQL),
    ("charge_contents", listings.CHARGE_CONTENTS_SQL),
    ("weekly_cashier_activity", listings.WEEKLY_CASHIER_ACTIVITY_SQL),
    ("flatten_charge_lines", listings.FLATTEN_CHARGE_LINES_SQL),
    ("parse_text_dates", listings.PARSE_TEXT_DATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_listing_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(listings, name)(spark, sf001), sql, sf001)


def test_journal_is_newest_first_with_undated_last(spark, sf001):
    rows = listings.charge_journal(spark, sf001).collect()
    dated = [r.sold_at for r in rows if r.sold_at is not None]
    assert dated == sorted(dated, reverse=True)
    assert all(r.sold_at is None for r in rows[len(dated):])


def test_contents_of_a_busy_member_are_dealt_out(spark):
    """Made-up charges that nearly all belong to one member."""
    t = tables_from_rows(spark, {
        "members": [dict(member_id="counter"), dict(member_id="m")],
        "products": [dict(product_code="a", name="Towel")], "packs": [dict(pack_code="a", name="Towel"), dict(pack_code="b", name="Plan")],
        "charges": [dict(charge_id=i, member_id="m" if i == 7 else "counter", products=[("a", 1), ("a", 1), ("x", 1), ("a", None)],
                         packs=[("a", 1), ("b", 2)] if i % 2 else None) for i in range(400)] + [dict(charge_id=900, member_id="gone", products=[("a", 1)])]})
    found = charge_contents(t, charges_per_task=20)
    assert sorted(map(tuple, found.collect())) == sorted(
        [(i, "a", "Towel", 1) for i in range(400)] + [(i, "b", "Plan", 2) for i in range(1, 400, 2)])
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 100
