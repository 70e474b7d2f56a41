import datetime as dt
from decimal import Decimal

import pytest

from repsheet.operators import mailing
from repsheet.operators import statements as ops
from repsheet.plans import statements
from repsheet.sources.tables import load_tables, tables_from_rows
from tests.oracle import assert_same

AS_OF = dt.datetime(2025, 7, 15, 12)

CASES = [
    ("statement_recipients", statements.STATEMENT_RECIPIENTS_SQL),
    ("money_rollforward", statements.MONEY_ROLLFORWARD_SQL),
    ("session_rollforward", statements.SESSION_ROLLFORWARD_SQL),
    ("session_charge_split", statements.SESSION_CHARGE_SPLIT_SQL),
    ("statement_sessions", statements.STATEMENT_SESSIONS_SQL),
    ("session_purchase_lines", statements.SESSION_PURCHASE_LINES_SQL),
    ("product_lines", statements.PRODUCT_LINES_SQL),
    ("pack_lines", statements.PACK_LINES_SQL),
    ("non_session_charges", statements.NON_SESSION_CHARGES_SQL),
    ("payment_lines", statements.PAYMENT_LINES_SQL),
    ("account_detail", statements.ACCOUNT_DETAIL_SQL),
    ("monthly_ledger", statements.MONTHLY_LEDGER_SQL),
    ("sent_flag_update", statements.SENT_FLAG_UPDATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_statement_part_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(statements, name)(spark, sf001), sql, sf001)


def test_rounding_precedes_subtraction(spark):
    t = tables_from_rows(spark, {
        "members": [dict(member_id="a", prepaid=False, enabled=True)],
        "charges": [dict(charge_id=1, member_id="a", sold_at="2025-06-10 10:00:00", amount="10.50")],
        "payments": [dict(payment_id=1, member_id="a", paid_at="2025-06-11 10:00", amount="0.40")],
    })
    row = ops.money_rollforward(t, AS_OF).collect()[0]
    assert row.closing == Decimal("11.00") and row.purchases == Decimal("11.00") and row.paid == Decimal("0.00")


def test_session_at_month_start_counts_but_is_not_listed(spark):
    t = tables_from_rows(spark, {
        "members": [dict(member_id="a", prepaid=True, enabled=True)],
        "trainings": [dict(training_id=1, member_id="a", coach_id="c", starts_at=dt.datetime(2025, 6, 1),
                           virtual=False)],
    })
    rf = ops.session_rollforward(t, AS_OF).collect()[0]
    assert rf.in_person == 1
    assert ops.statement_sessions(t, AS_OF).count() == 0


def test_monthly_statements_agree_with_their_parts(spark, sf001):
    t = load_tables(spark, sf001)
    st = {r.member_id: r for r in ops.monthly_statements(t, AS_OF).collect()}
    enabled = {r.member_id for r in t.members.filter("enabled").collect()}
    assert set(st) == enabled
    money = {r.member_id: r for r in ops.money_rollforward(t, AS_OF).collect()}
    status = {r.member_id: r for r in ops.balance_status(t, AS_OF).collect()}
    for mid, row in st.items():
        assert row.closing == money[mid].closing and row.opening == money[mid].opening
        assert row.status == status[mid].status and row.pending == status[mid].pending
        assert row.product_lines is not None and row.payment_lines is not None and row.session_lines is not None
        total = sum((p.total for p in row.product_lines), Decimal(0)) + sum(
            (s.total for s in row.session_lines), Decimal(0))
        assert row.purchases_total == total
        paid = [p.paid_at for p in row.payment_lines]
        assert paid == sorted(paid)


def test_statements_read_charges_at_most_three_times(spark, sf0001):
    t = load_tables(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    charges = t.charges.mapInArrow(counted, t.charges.schema)
    ops.monthly_statements(t.with_tables(charges=charges), AS_OF).write.format("noop").mode("overwrite").save()
    assert 0 < read.value <= 3 * t.charges.count()


def test_mailing_writes_one_text_per_recipient(spark):
    # made-up members: one is due a statement, one had it this month, one is disabled
    member = lambda i, **more: dict(member_id=i, name=f"ana {i}", email=f"{i}@x", prepaid=False, enabled=True, statement_sent=False) | more
    t = tables_from_rows(spark, {
        "members": [member("a"), member("b", statement_sent=True, statement_sent_at=dt.datetime(2025, 7, 1)), member("c", enabled=False)],
        "products": [dict(product_code="BAR", name="Bar", price=5)],
        "product_versions": [dict(product_code="BAR", price=5, valid_from="2024/01/01 00:00:00")],
        "charges": [dict(charge_id=1, member_id="a", sold_at="2025-06-10 10:00:00", amount=10, products=[("BAR", 2)])],
        "payments": [dict(payment_id=1, member_id="a", paid_at="2025-06-11 10:00", amount=4, method="EFECTIVO")],
    })
    rows = mailing.render_statements(t, AS_OF).collect()
    assert [(r.member_id, r.recipient, r.subject) for r in rows] == [("a", "a@x", "Estado de cuenta junio de 2025")]
    body = rows[0].body.split("\n")
    assert body[0] == "Hola Ana," and any(line.startswith("  Bar  2 x") for line in body)
    assert any(line.startswith("  11/06/2025  EFECTIVO") for line in body) and body[-1].startswith("Saldo pendiente: ")
    sent = {r.member_id: (r.statement_sent, r.statement_sent_at) for r in mailing.members_with_sent_flags(t, AS_OF).collect()}
    assert sent == {"a": (True, AS_OF), "b": (True, dt.datetime(2025, 7, 1)), "c": (False, None)}
