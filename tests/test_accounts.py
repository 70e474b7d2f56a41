from repsheet.plans import accounts
from tests.oracle import assert_same


def test_member_balances(spark, sf001):
    assert_same(accounts.member_balances(spark, sf001), accounts.MEMBER_BALANCES_SQL, sf001)


def test_member_balances_ranged(spark, sf001):
    assert_same(accounts.member_balances_ranged(spark, sf001), accounts.MEMBER_BALANCES_RANGED_SQL, sf001)


def test_debtors(spark, sf001):
    df = accounts.debtors(spark, sf001)
    assert_same(df, accounts.DEBTORS_SQL, sf001)
    balances = [r.balance for r in df.collect()]
    assert balances == sorted(balances, reverse=True)


def test_sessions_purchased(spark, sf001):
    assert_same(accounts.sessions_purchased(spark, sf001), accounts.SESSIONS_PURCHASED_SQL, sf001)


def test_session_credit(spark, sf001):
    assert_same(accounts.session_credit(spark, sf001), accounts.SESSION_CREDIT_SQL, sf001)


def test_debtor_report(spark, sf001):
    assert_same(accounts.debtor_report(spark, sf001), accounts.DEBTOR_REPORT_SQL, sf001)


def test_attendance_summary(spark, sf001):
    assert_same(accounts.attendance_summary(spark, sf001), accounts.ATTENDANCE_SUMMARY_SQL, sf001)


def test_coach_attendance(spark, sf001):
    assert_same(accounts.coach_attendance(spark, sf001), accounts.COACH_ATTENDANCE_SQL, sf001)
