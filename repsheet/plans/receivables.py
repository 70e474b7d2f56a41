"""Receivables jobs: ageing of debts, payments posted twice, and the accounts of a period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repsheet.config import REPORT_RANGE_END, REPORT_RANGE_START
from repsheet.operators import receivables as ops
from repsheet.plans.sqltext import text_ts
from repsheet.sources.tables import load_tables

AGING_DATE = dt.date(2025, 12, 31)


def receivables_aging(spark: SparkSession, location: str, as_of: dt.date = AGING_DATE) -> DataFrame:
    """What each member owes, by age of the debt."""
    return ops.receivables_aging(load_tables(spark, location), as_of)


def duplicate_payments(spark: SparkSession, location: str) -> DataFrame:
    """Payments posted again within two minutes."""
    return ops.duplicate_payments(load_tables(spark, location))


def period_accounts(spark: SparkSession, location: str, start: dt.date = REPORT_RANGE_START,
                    end: dt.date = REPORT_RANGE_END) -> DataFrame:
    """Attendance, charges and payments by method over a date range."""
    return ops.period_accounts(load_tables(spark, location), start, end)


# Reference SQL (DuckDB) of the receivables jobs, used by the tests.

RECEIVABLES_AGING_SQL = f"""
WITH e AS (SELECT member_id, CAST({text_ts('sold_at')} AS DATE) AS d, amount AS a FROM charges
           UNION ALL SELECT member_id, CAST({text_ts('paid_at')} AS DATE), -amount FROM payments),
     c AS (SELECT member_id, coalesce(-sum(a) FILTER (WHERE a < 0), 0) AS credit FROM e GROUP BY 1),
     r AS (SELECT e.*, credit, sum(a) OVER (PARTITION BY member_id ORDER BY d NULLS LAST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
           FROM e JOIN c USING (member_id) WHERE a > 0),
     u AS (SELECT member_id, d, least(a, upto - credit) AS open, DATE '2025-12-31' - d AS age FROM r WHERE upto > credit)
SELECT m.member_id, m.name, sum(open), coalesce(sum(open) FILTER (WHERE age <= 30), 0),
       coalesce(sum(open) FILTER (WHERE age BETWEEN 31 AND 60), 0),
       coalesce(sum(open) FILTER (WHERE age BETWEEN 61 AND 90), 0), coalesce(sum(open) FILTER (WHERE age > 90), 0),
       coalesce(sum(open) FILTER (WHERE d IS NULL), 0), min(d)
FROM u JOIN members m USING (member_id) GROUP BY 1, 2
"""

DUPLICATE_PAYMENTS_SQL = f"""
WITH p AS (SELECT member_id, amount, payment_id, {text_ts('paid_at')} AS t FROM payments
           WHERE member_id IS NOT NULL AND amount <> 0 AND contains(paid_at, ':')),
     g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 120 SECOND, true) AS fresh FROM p WHERE t IS NOT NULL
           WINDOW w AS (PARTITION BY member_id, amount ORDER BY t, payment_id)),
     r AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY member_id, amount ORDER BY t, payment_id) AS run FROM g)
SELECT member_id, amount, min(t), count(*), list_sort(list(payment_id)), amount * (count(*) - 1)
FROM r GROUP BY member_id, amount, run HAVING count(*) > 1
"""

_IN_PERIOD = "BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30'"
PERIOD_ACCOUNTS_SQL = f"""
WITH s AS (SELECT * FROM trainings WHERE starts_at {_IN_PERIOD})
SELECT 'sessions', 'attended', count(*), NULL FROM s WHERE attended
UNION ALL SELECT 'sessions', 'missed', count(*), NULL FROM s WHERE NOT attended
UNION ALL SELECT 'sessions', 'virtual', count(*), NULL FROM s WHERE virtual
UNION ALL SELECT 'sessions', 'in_person', count(*), NULL FROM s WHERE NOT virtual
UNION ALL SELECT 'sessions', 'total', count(*), NULL FROM s
UNION ALL SELECT 'charges', 'total', count(*), coalesce(sum(amount), 0) FROM charges WHERE {text_ts('sold_at')} {_IN_PERIOD}
UNION ALL SELECT 'payments', coalesce(upper(trim(method)), ''), count(*), coalesce(sum(amount), 0) FROM payments
          WHERE {text_ts('paid_at')} {_IN_PERIOD} GROUP BY 2
"""
