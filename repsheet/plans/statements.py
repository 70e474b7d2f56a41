"""Statement jobs: recipients, roll-forwards, statement lines, verdicts, nested statements and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repsheet.config import REPORT_AS_OF
from repsheet.operators import statements as ops
from repsheet.operators.mailing import members_with_sent_flags, render_statements
from repsheet.plans.sqltext import r0, text_ts
from repsheet.sources.sinks import write_run
from repsheet.sources.tables import load_tables


def statement_recipients(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Members due a monthly statement."""
    return ops.statement_recipients(load_tables(spark, location), as_of)


def money_rollforward(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Opening, purchases, payments and closing of last month per member."""
    return ops.money_rollforward(load_tables(spark, location), as_of)


def session_rollforward(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Session credit roll-forward of last month per member."""
    return ops.session_rollforward(load_tables(spark, location), as_of)


def session_charge_split(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Last month's charges split into the session part and the rest."""
    return ops.session_charge_split(load_tables(spark, location), as_of)


def statement_sessions(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Session start times of the statement period per member."""
    return ops.statement_sessions(load_tables(spark, location), as_of)


def session_purchase_lines(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Prepaid members' session purchases of last month by name."""
    return ops.session_purchase_lines(load_tables(spark, location), as_of)


def product_lines(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Last month's shop product purchases per member at historical prices."""
    return ops.product_lines_of_month(load_tables(spark, location), as_of)


def pack_lines(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Last month's non-session bundle purchases per member at historical prices."""
    return ops.pack_lines_of_month(load_tables(spark, location), as_of)


def non_session_charges(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Last month's charges without postpaid session bills."""
    return ops.non_session_charges(load_tables(spark, location), as_of)


def payment_lines(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Last month's payments per member."""
    return ops.payment_lines(load_tables(spark, location), as_of)


def balance_status(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Statement verdict per member."""
    return ops.balance_status(load_tables(spark, location), as_of)


def monthly_statements(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """One nested statement per enabled member."""
    return ops.monthly_statements(load_tables(spark, location), as_of)


def sent_flag_update(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF,
                     output: str | None = None) -> DataFrame:
    """Sent flags and times after a statement run; writes the members."""
    t = load_tables(spark, location)
    write_run(spark, "sent-flags", output, members=members_with_sent_flags(t, as_of))
    return ops.sent_flag_update(t, as_of)


def account_detail(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Per-member account view with last month's sessions."""
    return ops.account_detail(load_tables(spark, location), as_of)


def monthly_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Charges, payments and running balance per member and month."""
    return ops.monthly_ledger(load_tables(spark, location))


# Reference SQL (DuckDB) of the statement jobs, used by the tests. Run time 2025-07-15 12:00, P = June, M = July.

_P, _M = "TIMESTAMP '2025-06-01'", "TIMESTAMP '2025-07-01'"
_C = f"(SELECT *, {text_ts('sold_at')} AS ts FROM charges)"
_PAY = f"(SELECT *, {text_ts('paid_at')} AS ts FROM payments)"
_SES_PACKS = """(SELECT pack_code, sum(coalesce(qty, 0)) AS sessions FROM pack_items
                 WHERE strpos(product_code, 'SES') > 0 GROUP BY 1)"""
_UNITS = f"""
  SELECT c.member_id, c.ts, coalesce(l.line.qty, 0) AS units
  FROM {_C} c, unnest(c.products) AS l(line) WHERE strpos(l.line.code, 'SES') > 0
  UNION ALL
  SELECT c.member_id, c.ts, coalesce(l.line.qty, 0) * s.sessions
  FROM {_C} c, unnest(c.packs) AS l(line) JOIN {_SES_PACKS} s ON s.pack_code = l.line.code
"""

STATEMENT_RECIPIENTS_SQL = """
SELECT member_id, name, email FROM members
WHERE (statement_sent = false AND enabled = true AND statement_sent_at IS NULL)
   OR (statement_sent_at IS NOT NULL AND NOT (year(statement_sent_at) = 2025 AND month(statement_sent_at) = 7))
"""

MONEY_ROLLFORWARD_SQL = f"""
WITH c AS (SELECT member_id, sum(amount) FILTER (WHERE ts < {_P}) a, sum(amount) FILTER (WHERE ts >= {_P} AND ts < {_M}) b,
                  sum(amount) FILTER (WHERE ts < {_M}) m FROM {_C} GROUP BY 1),
     p AS (SELECT member_id, sum(amount) FILTER (WHERE ts < {_P}) a, sum(amount) FILTER (WHERE ts >= {_P} AND ts < {_M}) b,
                  sum(amount) FILTER (WHERE ts < {_M}) m FROM {_PAY} GROUP BY 1)
SELECT x.member_id,
       CAST({r0('coalesce(c.a, 0)')} - {r0('coalesce(p.a, 0)')} AS DECIMAL(18,2)),
       {r0('coalesce(c.b, 0)')}, {r0('coalesce(p.b, 0)')},
       CAST({r0('coalesce(c.m, 0)')} - {r0('coalesce(p.m, 0)')} AS DECIMAL(18,2))
FROM members x LEFT JOIN c USING (member_id) LEFT JOIN p USING (member_id)
"""

SESSION_ROLLFORWARD_SQL = f"""
WITH b AS (SELECT member_id, sum(units) FILTER (WHERE ts < {_P}) bp, sum(units) FILTER (WHERE ts >= {_P} AND ts < {_M}) bm,
                  sum(units) FILTER (WHERE ts < {_M}) bt FROM ({_UNITS}) GROUP BY 1),
     k AS (SELECT member_id, count(*) FILTER (WHERE starts_at < {_P}) tp,
                  count(*) FILTER (WHERE starts_at >= {_P} AND starts_at < {_M} AND NOT virtual) ip,
                  count(*) FILTER (WHERE starts_at >= {_P} AND starts_at < {_M} AND virtual) vi,
                  count(*) FILTER (WHERE starts_at < {_M}) tt
           FROM trainings WHERE virtual IS NOT NULL GROUP BY 1),
     x AS (SELECT m.member_id, coalesce(bp, 0) - coalesce(tp, 0) AS opening, coalesce(bm, 0) AS bought_month,
                  coalesce(ip, 0) AS in_person, coalesce(vi, 0) AS virtual,
                  coalesce(bt, 0) - coalesce(tt, 0) AS closing
           FROM members m LEFT JOIN b USING (member_id) LEFT JOIN k USING (member_id))
SELECT member_id, CAST(opening AS BIGINT), CAST(bought_month AS BIGINT), CAST(in_person AS BIGINT),
       CAST(virtual AS BIGINT), CAST(closing AS BIGINT), CAST(greatest(0, closing) AS BIGINT),
       CAST(greatest(0, -closing) AS BIGINT)
FROM x
"""

_MONTH = f"(SELECT * FROM {_C} WHERE ts >= {_P} AND ts < {_M})"
_SESSION_CHARGES = f"""
  (SELECT c.charge_id FROM {_MONTH} c, unnest(c.products) AS l(line) WHERE strpos(l.line.code, 'SES') > 0
   UNION
   SELECT c.charge_id FROM {_MONTH} c, unnest(c.packs) AS l(line) WHERE l.line.code IN (SELECT pack_code FROM {_SES_PACKS}))
"""

SESSION_CHARGE_SPLIT_SQL = f"""
WITH s AS (SELECT member_id, sum(amount) AS total,
                  sum(amount) FILTER (WHERE charge_id IN {_SESSION_CHARGES}) AS sp,
                  sum(amount) FILTER (WHERE training_id IS NOT NULL) AS sb
           FROM {_MONTH} GROUP BY 1),
     x AS (SELECT m.member_id, coalesce(m.prepaid, false) AS pre, {r0('coalesce(total, 0)')} AS month_total,
                  CASE WHEN coalesce(m.prepaid, false) THEN {r0('coalesce(sp, 0)')} ELSE {r0('coalesce(sb, 0)')} END
                    AS session_amount
           FROM members m LEFT JOIN s USING (member_id))
SELECT member_id, month_total, session_amount,
       CAST(CASE WHEN pre THEN abs(month_total - session_amount) ELSE month_total END AS DECIMAL(18,2))
FROM x
"""

STATEMENT_SESSIONS_SQL = f"""
SELECT member_id, list_sort(list(starts_at)) FROM trainings
WHERE starts_at > {_P} AND starts_at <= {_M} GROUP BY 1
"""

SESSION_PURCHASE_LINES_SQL = f"""
WITH mc AS (SELECT c.*, {r0('c.amount')} AS ra FROM {_MONTH} c
            WHERE c.member_id IN (SELECT member_id FROM members WHERE prepaid)),
     t AS (SELECT DISTINCT member_id, charge_id, ra, name FROM (
             SELECT c.member_id, c.charge_id, c.ra, p.name FROM mc c, unnest(c.products) AS l(line)
             JOIN products p ON p.product_code = l.line.code WHERE strpos(l.line.code, 'SES') > 0
             UNION ALL
             SELECT c.member_id, c.charge_id, c.ra, k.name FROM mc c, unnest(c.packs) AS l(line)
             JOIN packs k ON k.pack_code = l.line.code
             WHERE l.line.code IN (SELECT pack_code FROM {_SES_PACKS})))
SELECT member_id, name, count(*), {r0('coalesce(sum(ra), 0)')} FROM t GROUP BY 1, 2
"""

_PV = f"""(SELECT product_code AS v_code, price AS v_price, date_trunc('minute', {text_ts('valid_from')}) AS v_from,
                 date_trunc('minute', CASE WHEN valid_to IS NULL THEN TIMESTAMP '2025-07-15 12:00:00'
                                           ELSE {text_ts('valid_to')} END) AS v_to FROM product_versions)"""
_KV = f"""(SELECT pack_code AS v_code, price AS v_price, date_trunc('minute', {text_ts('valid_from')}) AS v_from,
                 date_trunc('minute', CASE WHEN valid_to IS NULL THEN TIMESTAMP '2025-07-15 12:00:00'
                                           ELSE {text_ts('valid_to')} END) AS v_to FROM pack_versions)"""

PRODUCT_LINES_SQL = f"""
SELECT c.member_id, l.line.code, p.name, v.v_price, l.line.qty,
       CAST(count(DISTINCT c.charge_id) * l.line.qty AS BIGINT),
       CAST(count(DISTINCT c.charge_id) * l.line.qty * v.v_price AS DECIMAL(18,2))
FROM {_MONTH} c, unnest(c.products) AS l(line)
JOIN products p ON p.product_code = l.line.code
JOIN {_PV} v ON v.v_code = l.line.code AND v.v_from < date_trunc('minute', c.ts) AND date_trunc('minute', c.ts) < v.v_to
WHERE strpos(l.line.code, 'SES') = 0
GROUP BY c.member_id, l.line.code, p.name, v.v_price, l.line.qty
"""

PACK_LINES_SQL = f"""
SELECT c.member_id, l.line.code, v.v_price, l.line.qty,
       CAST(count(DISTINCT c.charge_id) * l.line.qty AS BIGINT),
       CAST(count(DISTINCT c.charge_id) * l.line.qty * v.v_price AS DECIMAL(18,2))
FROM {_MONTH} c, unnest(c.packs) AS l(line)
JOIN {_KV} v ON v.v_code = l.line.code AND v.v_from < date_trunc('minute', c.ts) AND date_trunc('minute', c.ts) < v.v_to
WHERE strpos(l.line.code, 'SES') = 0
GROUP BY c.member_id, l.line.code, v.v_price, l.line.qty
"""

NON_SESSION_CHARGES_SQL = f"""
WITH pr AS (SELECT (SELECT {r0('price')} FROM products WHERE product_code = 'SES') AS ses,
                   (SELECT {r0('price')} FROM products WHERE product_code = 'SESV') AS sesv)
SELECT c.charge_id, c.member_id, c.ts, {r0('c.amount')}
FROM {_MONTH} c JOIN members m USING (member_id), pr
WHERE coalesce(m.prepaid, false)
   OR NOT (c.amount IS NULL
           OR coalesce(c.amount = CASE WHEN m.session_price IS NOT NULL AND m.session_price <> 0
                                       THEN m.session_price ELSE pr.ses END, false)
           OR coalesce(c.amount = pr.sesv, false))
"""

PAYMENT_LINES_SQL = f"""
SELECT payment_id, member_id, ts, method, {r0('amount')} FROM {_PAY} WHERE ts >= {_P} AND ts < {_M}
"""

ACCOUNT_DETAIL_SQL = f"""
WITH c AS (SELECT member_id, sum(amount) s FROM charges GROUP BY 1),
     p AS (SELECT member_id, sum(amount) s FROM payments GROUP BY 1),
     k AS (SELECT member_id, count(*) booked,
                  count(*) FILTER (WHERE starts_at > {_P} AND starts_at <= {_M}) ms,
                  count(*) FILTER (WHERE starts_at > {_P} AND starts_at <= {_M} AND NOT virtual) ip,
                  count(*) FILTER (WHERE starts_at > {_P} AND starts_at <= {_M} AND virtual) vi FROM trainings GROUP BY 1),
     b AS (SELECT member_id, sum(units) bought FROM ({_UNITS}) GROUP BY 1),
     pr AS (SELECT (SELECT {r0('price')} FROM products WHERE product_code = 'SES') AS ses,
                   (SELECT {r0('price')} FROM products WHERE product_code = 'SESV') AS sesv)
SELECT m.member_id, {r0('coalesce(p.s, 0)')}, CAST({r0('coalesce(c.s, 0)')} - {r0('coalesce(p.s, 0)')} AS DECIMAL(18,2)),
       CAST(coalesce(booked, 0) AS BIGINT),
       CAST(CASE WHEN m.prepaid THEN coalesce(bought, 0) END AS BIGINT),
       CAST(CASE WHEN m.prepaid THEN coalesce(bought, 0) - coalesce(booked, 0) END AS BIGINT),
       CAST(CASE WHEN m.prepaid THEN coalesce(ms, 0) END AS BIGINT),
       CAST(CASE WHEN m.prepaid IS NOT TRUE THEN coalesce(ip, 0) END AS BIGINT),
       CAST(CASE WHEN m.prepaid IS NOT TRUE THEN coalesce(vi, 0) END AS BIGINT),
       CAST(CASE WHEN m.prepaid IS NOT TRUE THEN coalesce(ip, 0) * coalesce(m.session_price, pr.ses) END AS DECIMAL(18,2)),
       CAST(CASE WHEN m.prepaid IS NOT TRUE THEN coalesce(vi, 0) * pr.sesv END AS DECIMAL(18,2))
FROM members m LEFT JOIN c USING (member_id) LEFT JOIN p USING (member_id) LEFT JOIN k USING (member_id)
LEFT JOIN b USING (member_id), pr
"""

MONTHLY_LEDGER_SQL = f"""
WITH e AS (SELECT member_id, CAST(date_trunc('month', ts) AS DATE) AS month, amount AS charged, NULL AS paid
           FROM {_C} WHERE ts IS NOT NULL
           UNION ALL
           SELECT member_id, CAST(date_trunc('month', ts) AS DATE), NULL, amount FROM {_PAY} WHERE ts IS NOT NULL),
     g AS (SELECT member_id, month, CAST(coalesce(sum(charged), 0) AS DECIMAL(18,2)) AS charged,
                  CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS paid
           FROM e WHERE member_id IN (SELECT member_id FROM members) GROUP BY 1, 2)
SELECT member_id, month, charged, paid,
       CAST(sum(charged - paid) OVER (PARTITION BY member_id ORDER BY month) AS DECIMAL(18,2)) FROM g
"""

SENT_FLAG_UPDATE_SQL = f"""
WITH sent AS (SELECT member_id FROM ({STATEMENT_RECIPIENTS_SQL}) WHERE member_id IN (SELECT member_id FROM members WHERE enabled)),
     x AS (SELECT m.member_id, m.statement_sent AS old_flag, m.statement_sent_at AS old_at,
                  CASE WHEN s.member_id IS NOT NULL THEN true
                       WHEN m.statement_sent_at < {_M} THEN false ELSE m.statement_sent END AS flag,
                  CASE WHEN s.member_id IS NOT NULL THEN TIMESTAMP '2025-07-15 12:00:00' ELSE m.statement_sent_at END AS new_at
           FROM members m LEFT JOIN sent s USING (member_id))
SELECT member_id, flag, new_at, (flag IS DISTINCT FROM old_flag) OR (new_at IS DISTINCT FROM old_at) FROM x
"""


def statement_mailing(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF,
                      output: str | None = None) -> DataFrame:
    """Render the month's statements into an outbox, written with the updated members to the run's folder."""
    t = load_tables(spark, location)
    folder = write_run(spark, "statements", output, outbox=render_statements(t, as_of),
                       members=members_with_sent_flags(t, as_of))
    return spark.read.parquet(f"{folder}/outbox")


BALANCE_STATUS_SQL = f"""
SELECT m.member_id, mr.closing,
       CASE WHEN mr.closing > 0 THEN 'due' WHEN mr.closing < 0 THEN 'in_favour'
            WHEN coalesce(m.prepaid, false) AND sr.closing < 0 THEN 'buy_package'
            WHEN NOT coalesce(m.prepaid, false) AND sp.session_amount < 0 THEN 'owes_sessions'
            ELSE 'settled' END,
       coalesce(m.prepaid, false) AND sr.closing < 0,
       CAST(CASE WHEN coalesce(m.prepaid, false) AND sr.closing < 0 THEN -sr.closing ELSE 0 END AS BIGINT)
FROM members m
JOIN ({MONEY_ROLLFORWARD_SQL}) AS mr(member_id, opening, purchases, paid, closing) USING (member_id)
JOIN ({SESSION_ROLLFORWARD_SQL}) AS sr(member_id, opening, bought_month, in_person, virtual, closing, available, pending)
  USING (member_id)
JOIN ({SESSION_CHARGE_SPLIT_SQL}) AS sp(member_id, month_total, session_amount, other) USING (member_id)
"""
