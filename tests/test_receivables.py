import datetime as dt
import json
from decimal import Decimal as D

import pytest

from repsheet.operators import receivables as ops
from repsheet.plans import receivables
from repsheet.sources.requests import read_sale_requests
from repsheet.sources.tables import tables_from_rows
from tests.oracle import assert_same

CASES = [
    (receivables.receivables_aging, receivables.RECEIVABLES_AGING_SQL),
    (receivables.duplicate_payments, receivables.DUPLICATE_PAYMENTS_SQL),
    (receivables.period_accounts, receivables.PERIOD_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_credits_settle_the_oldest_debts(spark):
    # made-up account: debts of 10, 20 and 5 (undated), paid 15
    t = tables_from_rows(spark, {
        "members": [dict(member_id="m", name="Ana")],
        "charges": [dict(charge_id=1, member_id="m", amount=20, sold_at="2025-12-20"),
                    dict(charge_id=2, member_id="m", amount=10, sold_at="2025-01-01"),
                    dict(charge_id=3, member_id="m", amount=5, sold_at="undefined")],
        "payments": [dict(payment_id=1, member_id="m", amount=15, paid_at=None)],
    })
    row = ops.receivables_aging(t, dt.date(2025, 12, 31)).first()
    assert (row.balance, row.days_0_30, row.over_90, row.undated) == (D(20), D(15), D(0), D(5))
    assert row.oldest_unpaid == dt.date(2025, 12, 20)


def test_sale_requests_keep_line_order_and_default_dates(spark, tmp_path):
    # made-up requests of the desk's form
    requests = [
        {"id": 1, "cliente": "m", "fecha": "", "valor": 10.5, "productos": [{"codigo": "B", "cantidad": 2}, None],
         "paquetes": [{"codigo": "PAQSES", "cantidad": 1}]},
        {"id": 2, "fecha": "undefined", "productos": [{"codigo": "CLASES", "cantidad": 1}]}]
    (tmp_path / "requests.json").write_text("\n".join(json.dumps(r) for r in requests))
    a, b = read_sale_requests(spark, str(tmp_path), dt.datetime(2025, 7, 15, 12)).orderBy("charge_id").collect()
    assert [tuple(l) for l in a.lines] == [("product", "B", 2), ("product", None, None), ("pack", "PAQSES", 1)]
    assert (a.sold_at_text, a.defaulted, a.has_sessions, a.amount) == ("2025-07-15 12:00:00", True, True, D("10.50"))
    assert (b.sold_at_text, b.defaulted, b.has_sessions) == ("undefined", False, False)
