"""Account jobs: balances, debtors, session credit and attendance over the tables at ``location``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repsheet.config import REPORT_RANGE_END, REPORT_RANGE_START
from repsheet.operators import accounts as ops
from repsheet.operators.ranges import checkpointed
from repsheet.plans.sqltext import text_ts
from repsheet.sources.sinks import export_report, run_folder
from repsheet.sources.tables import load_tables


def member_balances(spark: SparkSession, location: str) -> DataFrame:
    """Debit, payments and balance of every member over all time, by name."""
    return ops.member_balances(load_tables(spark, location))


def member_balances_ranged(spark: SparkSession, location: str, start: dt.date = REPORT_RANGE_START,
                           end: dt.date = REPORT_RANGE_END) -> DataFrame:
    """Balances over a date range for members with a charge in it."""
    return ops.member_balances_ranged(load_tables(spark, location), start, end)


def debtors(spark: SparkSession, location: str) -> DataFrame:
    """Who owes money, and how much: members with a positive all-time balance, largest first."""
    return ops.debtors(load_tables(spark, location))


def sessions_purchased(spark: SparkSession, location: str) -> DataFrame:
    """Sessions each member bought, directly and inside plans."""
    return ops.sessions_purchased(load_tables(spark, location))


def session_credit(spark: SparkSession, location: str) -> DataFrame:
    """Sessions bought minus sessions booked per member."""
    return ops.session_credit(load_tables(spark, location))


def debtor_report(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """All-time debtors with the prepaid members' session status; exported as JSON lines to the run's folder."""
    report = checkpointed(ops.debtor_report(load_tables(spark, location)))
    export_report(report, f"{run_folder(spark, 'debtor-report', output)}/debtors")
    return report


def debtor_report_ranged(spark: SparkSession, location: str, start: dt.date = REPORT_RANGE_START,
                         end: dt.date = REPORT_RANGE_END) -> DataFrame:
    """The debtor report over a date range."""
    return ops.debtor_report_ranged(load_tables(spark, location), start, end)


def attendance_summary(spark: SparkSession, location: str) -> DataFrame:
    """Attended, missed, virtual, in-person and total sessions."""
    return ops.attendance_summary(load_tables(spark, location))


def coach_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Attendance counts per coach and month."""
    return ops.coach_attendance(load_tables(spark, location))


# Reference SQL (DuckDB) of the account jobs, used by the tests.

_SESSION_UNITS = """
  SELECT c.member_id, 'direct' AS source, coalesce(l.line.qty, 0) AS units
  FROM charges c, unnest(c.products) AS l(line)
  WHERE strpos(l.line.code, 'SES') > 0
  UNION ALL
  SELECT c.member_id, 'pack', coalesce(l.line.qty, 0) * s.sessions
  FROM charges c, unnest(c.packs) AS l(line)
  JOIN (SELECT pack_code, sum(coalesce(qty, 0)) AS sessions FROM pack_items
        WHERE strpos(product_code, 'SES') > 0 GROUP BY pack_code) s ON s.pack_code = l.line.code
"""

MEMBER_BALANCES_SQL = """
SELECT m.member_id, m.name,
       CAST(coalesce(d.s, 0) AS DECIMAL(18,2)) AS debit, CAST(coalesce(p.s, 0) AS DECIMAL(18,2)) AS payments,
       CAST(coalesce(d.s, 0) - coalesce(p.s, 0) AS DECIMAL(18,2)) AS balance, m.statement_sent, m.enabled
FROM members m
LEFT JOIN (SELECT member_id, sum(amount) s FROM charges GROUP BY 1) d USING (member_id)
LEFT JOIN (SELECT member_id, sum(amount) s FROM payments GROUP BY 1) p USING (member_id)
ORDER BY m.name
"""

MEMBER_BALANCES_RANGED_SQL = f"""
WITH c AS (SELECT * FROM charges WHERE {text_ts('sold_at')} BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30'),
     p AS (SELECT * FROM payments WHERE {text_ts('paid_at')} BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30')
SELECT m.member_id, m.name, CAST(coalesce(d.s, 0) AS DECIMAL(18,2)) AS debit,
       CAST(coalesce(q.s, 0) AS DECIMAL(18,2)) AS payments,
       CAST(coalesce(d.s, 0) - coalesce(q.s, 0) AS DECIMAL(18,2)) AS balance, m.statement_sent, m.enabled
FROM members m
JOIN (SELECT member_id, sum(amount) s FROM c GROUP BY 1) d USING (member_id)
LEFT JOIN (SELECT member_id, sum(amount) s FROM p GROUP BY 1) q USING (member_id)
"""

DEBTORS_SQL = """
SELECT member_id, name, balance FROM (
  SELECT m.member_id, m.name, CAST(coalesce(d.s, 0) - coalesce(p.s, 0) AS DECIMAL(18,2)) AS balance
  FROM members m
  LEFT JOIN (SELECT member_id, sum(amount) s FROM charges GROUP BY 1) d USING (member_id)
  LEFT JOIN (SELECT member_id, sum(amount) s FROM payments GROUP BY 1) p USING (member_id))
WHERE balance > 0 ORDER BY balance DESC
"""

SESSIONS_PURCHASED_SQL = f"""
WITH u AS ({_SESSION_UNITS})
SELECT m.member_id,
       CAST(coalesce(sum(CASE WHEN source = 'direct' THEN units END), 0) AS BIGINT) AS direct,
       CAST(coalesce(sum(CASE WHEN source = 'pack' THEN units END), 0) AS BIGINT) AS in_packs,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS bought
FROM members m LEFT JOIN u USING (member_id) GROUP BY m.member_id
"""

SESSION_CREDIT_SQL = f"""
WITH u AS ({_SESSION_UNITS}),
     b AS (SELECT member_id, sum(units) AS bought FROM u GROUP BY 1),
     k AS (SELECT member_id, count(*) AS booked FROM trainings GROUP BY 1)
SELECT m.member_id, CAST(coalesce(bought, 0) AS BIGINT), CAST(coalesce(booked, 0) AS BIGINT),
       CAST(coalesce(bought, 0) - coalesce(booked, 0) AS BIGINT)
FROM members m LEFT JOIN b USING (member_id) LEFT JOIN k USING (member_id)
"""

DEBTOR_REPORT_SQL = f"""
WITH u AS ({_SESSION_UNITS}),
     b AS (SELECT member_id, sum(units) AS bought FROM u GROUP BY 1),
     k AS (SELECT member_id, count(*) AS booked FROM trainings GROUP BY 1),
     bal AS (
       SELECT m.member_id, m.name, m.prepaid, CAST(coalesce(d.s, 0) AS DECIMAL(18,2)) AS debit,
              CAST(coalesce(p.s, 0) AS DECIMAL(18,2)) AS payments,
              CAST(coalesce(d.s, 0) - coalesce(p.s, 0) AS DECIMAL(18,2)) AS balance
       FROM members m
       LEFT JOIN (SELECT member_id, sum(amount) s FROM charges GROUP BY 1) d USING (member_id)
       LEFT JOIN (SELECT member_id, sum(amount) s FROM payments GROUP BY 1) p USING (member_id)),
     x AS (SELECT bal.*, CASE WHEN prepaid THEN coalesce(bought, 0) - coalesce(booked, 0) END AS credit
           FROM bal LEFT JOIN b USING (member_id) LEFT JOIN k USING (member_id) WHERE balance > 0)
SELECT member_id, name, debit, payments, balance, CAST(credit AS BIGINT),
       CASE WHEN prepaid IS NOT TRUE THEN 'overdue' WHEN credit < 0 THEN 'owes_sessions' ELSE 'sessions_in_favour' END,
       CAST(CASE WHEN prepaid THEN abs(credit) END AS BIGINT)
FROM x ORDER BY balance DESC
"""

ATTENDANCE_SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE attended), count(*) FILTER (WHERE NOT attended),
       count(*) FILTER (WHERE virtual), count(*) FILTER (WHERE NOT virtual), count(*)
FROM trainings
"""

COACH_ATTENDANCE_SQL = """
SELECT coach_id, CAST(date_trunc('month', starts_at) AS DATE) AS month,
       count(*) FILTER (WHERE attended), count(*) FILTER (WHERE NOT attended),
       count(*) FILTER (WHERE virtual), count(*) FILTER (WHERE NOT virtual), count(*)
FROM trainings GROUP BY 1, 2
"""

DEBTOR_REPORT_RANGED_SQL = f"""
WITH c AS (SELECT * FROM charges WHERE {text_ts('sold_at')} BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30'),
     p AS (SELECT * FROM payments WHERE {text_ts('paid_at')} BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30'),
     u AS ({_SESSION_UNITS.replace('FROM charges c', 'FROM c')}),
     b AS (SELECT member_id, sum(units) AS bought FROM u GROUP BY 1),
     k AS (SELECT member_id, count(*) AS booked FROM trainings
           WHERE starts_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30' GROUP BY 1),
     bal AS (
       SELECT m.member_id, m.name, m.prepaid, CAST(d.s AS DECIMAL(18,2)) AS debit,
              CAST(coalesce(q.s, 0) AS DECIMAL(18,2)) AS payments,
              CAST(coalesce(d.s, 0) - coalesce(q.s, 0) AS DECIMAL(18,2)) AS balance
       FROM members m
       JOIN (SELECT member_id, coalesce(sum(amount), 0) s FROM c GROUP BY 1) d USING (member_id)
       LEFT JOIN (SELECT member_id, sum(amount) s FROM p GROUP BY 1) q USING (member_id)),
     x AS (SELECT bal.*, CASE WHEN prepaid THEN coalesce(bought, 0) - coalesce(booked, 0) END AS credit
           FROM bal LEFT JOIN b USING (member_id) LEFT JOIN k USING (member_id) WHERE balance > 0)
SELECT member_id, name, debit, payments, balance, CAST(credit AS BIGINT),
       CASE WHEN prepaid IS NOT TRUE THEN 'overdue' WHEN credit < 0 THEN 'owes_sessions' ELSE 'sessions_in_favour' END,
       CAST(CASE WHEN prepaid THEN abs(credit) END AS BIGINT)
FROM x
"""
