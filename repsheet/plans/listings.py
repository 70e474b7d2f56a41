"""Listing jobs: directories, catalogs, journals, calendars and line views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repsheet.config import REPORT_AS_OF
from repsheet.operators import listings as ops
from repsheet.plans.sqltext import r0, text_ts
from repsheet.sources.tables import load_tables


def member_directory(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """All members with birth date and age in whole years, by name."""
    return ops.member_directory(load_tables(spark, location), as_of.date())


def product_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Enabled products with stock, sale price and purchase cost."""
    return ops.product_catalog(load_tables(spark, location), enabled_only=True)


def coach_catalog(spark: SparkSession, location: str) -> DataFrame:
    """All coaches with contact data and calendar colour."""
    return ops.coach_catalog(load_tables(spark, location))


def staff_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Desk users with email and role."""
    return ops.staff_catalog(load_tables(spark, location))


def pack_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Bundles with price, number of components and units."""
    return ops.pack_catalog(load_tables(spark, location))


def charge_journal(spark: SparkSession, location: str) -> DataFrame:
    """All charges of registered members, newest first, in whole pesos."""
    return ops.charge_journal(load_tables(spark, location))


def payment_journal(spark: SparkSession, location: str) -> DataFrame:
    """All payments of registered members, newest first, unrounded."""
    return ops.payment_journal(load_tables(spark, location))


def month_to_date_charges(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Charges since the first day of the current month."""
    return ops.month_to_date_charges(load_tables(spark, location), as_of)


def month_to_date_payments(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Payments since the first day of the current month."""
    return ops.month_to_date_payments(load_tables(spark, location), as_of)


def training_calendar(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Sessions from two months ago onward with names, colour and end time."""
    return ops.training_calendar(load_tables(spark, location), as_of)


def pack_contents(spark: SparkSession, location: str) -> DataFrame:
    """Bundle components at current prices with the bundle's list price."""
    return ops.pack_contents(load_tables(spark, location))


def charge_contents(spark: SparkSession, location: str) -> DataFrame:
    """Distinct product and bundle lines of each charge."""
    return ops.charge_contents(load_tables(spark, location))


def weekly_cashier_activity(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Each desk user's charges and payments this week."""
    return ops.weekly_cashier_activity(load_tables(spark, location), as_of)


def flatten_charge_lines(spark: SparkSession, location: str) -> DataFrame:
    """One row per nested charge line, in entry order."""
    return ops.flatten_charge_lines(load_tables(spark, location))


def parse_text_dates(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct text date with its parsed value and an ok flag."""
    return ops.parse_text_dates(load_tables(spark, location))


# Reference SQL (DuckDB) of the listing jobs, used by the tests.

_BIRTH = "regexp_replace(birth_date, '^\\s+|\\s+$', '', 'g')"

MEMBER_DIRECTORY_SQL = f"""
WITH b AS (SELECT *, CASE WHEN {text_ts('birth_date')} IS NOT NULL
                          THEN CAST(replace(substr({_BIRTH}, 1, 10), '/', '-') AS DATE) END AS bd FROM members)
SELECT member_id, name, email, phone, address, bd,
       CAST(CASE WHEN bd <= DATE '2025-07-15'
                 THEN 2025 - year(bd) - CASE WHEN 715 < month(bd) * 100 + day(bd) THEN 1 ELSE 0 END END AS INTEGER),
       prepaid, session_price, enabled
FROM b
"""

PRODUCT_CATALOG_SQL = "SELECT * FROM products WHERE enabled"
COACH_CATALOG_SQL = "SELECT * FROM coaches"
STAFF_CATALOG_SQL = "SELECT username, email, role FROM staff"

PACK_CATALOG_SQL = """
SELECT p.pack_code, p.name, p.price, CAST(count(i.pack_code) AS BIGINT),
       CAST(coalesce(sum(coalesce(i.qty, 0)), 0) AS BIGINT)
FROM packs p LEFT JOIN pack_items i USING (pack_code) GROUP BY p.pack_code, p.name, p.price
"""

CHARGE_JOURNAL_SQL = f"""
SELECT c.charge_id, c.member_id, m.name, c.sold_at, {text_ts('c.sold_at')}, {r0('c.amount')}, c.username
FROM charges c JOIN members m USING (member_id)
"""

PAYMENT_JOURNAL_SQL = f"""
SELECT p.payment_id, p.member_id, m.name, p.paid_at, {text_ts('p.paid_at')}, p.amount, p.username, p.method
FROM payments p JOIN members m USING (member_id)
"""

MONTH_TO_DATE_CHARGES_SQL = f"""
SELECT charge_id, member_id, {text_ts('sold_at')} AS t, {r0('amount')}, username, training_id
FROM charges WHERE {text_ts('sold_at')} >= TIMESTAMP '2025-07-01'
"""

MONTH_TO_DATE_PAYMENTS_SQL = f"""
SELECT payment_id, member_id, {text_ts('paid_at')}, {r0('amount')}, method
FROM payments WHERE {text_ts('paid_at')} >= TIMESTAMP '2025-07-01'
"""

TRAINING_CALENDAR_SQL = """
SELECT t.training_id, t.coach_id, t.member_id, strftime(t.starts_at, '%Y-%m-%d %H:%M'),
       strftime(t.starts_at + INTERVAL 75 MINUTE, '%Y-%m-%d %H:%M'), c.color, c.name, m.name, t.attended, t.virtual
FROM trainings t JOIN coaches c USING (coach_id) JOIN members m USING (member_id)
WHERE t.starts_at >= TIMESTAMP '2025-05-15'
"""

PACK_CONTENTS_SQL = """
SELECT i.pack_code, i.product_code, p.name, p.price, i.qty,
       CAST(sum(i.qty * p.price) OVER (PARTITION BY i.pack_code) AS DECIMAL(18,2))
FROM pack_items i JOIN products p USING (product_code)
WHERE i.pack_code IN (SELECT pack_code FROM packs)
"""

CHARGE_CONTENTS_SQL = """
SELECT DISTINCT charge_id, code, name, qty FROM (
  SELECT c.charge_id, l.line.code AS code, p.name, l.line.qty AS qty
  FROM charges c, unnest(c.products) AS l(line) JOIN products p ON p.product_code = l.line.code
  WHERE c.member_id IN (SELECT member_id FROM members) AND l.line.qty IS NOT NULL
  UNION ALL
  SELECT c.charge_id, l.line.code, k.name, l.line.qty
  FROM charges c, unnest(c.packs) AS l(line) JOIN packs k ON k.pack_code = l.line.code
  WHERE c.member_id IN (SELECT member_id FROM members) AND l.line.qty IS NOT NULL)
"""

WEEKLY_CASHIER_ACTIVITY_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT c.username, 'VENTA', m.name, {text_ts('c.sold_at')} AS at, {r0('c.amount')}
  FROM charges c JOIN members m USING (member_id)
  WHERE weekofyear({text_ts('c.sold_at')}) = 29 AND year({text_ts('c.sold_at')}) = 2025 AND c.username IS NOT NULL
  UNION ALL
  SELECT p.username, 'ABONO', m.name, {text_ts('p.paid_at')}, {r0('p.amount')}
  FROM payments p JOIN members m USING (member_id)
  WHERE weekofyear({text_ts('p.paid_at')}) = 29 AND year({text_ts('p.paid_at')}) = 2025 AND p.username IS NOT NULL)
"""

FLATTEN_CHARGE_LINES_SQL = """
SELECT charge_id, 'product', CAST(generate_subscripts(products, 1) AS INTEGER), unnest(products).code,
       unnest(products).qty FROM charges
UNION ALL
SELECT charge_id, 'pack', CAST(generate_subscripts(packs, 1) AS INTEGER), unnest(packs).code,
       unnest(packs).qty FROM charges
"""

PARSE_TEXT_DATES_SQL = f"""
WITH raw AS (
  SELECT birth_date AS raw FROM members UNION SELECT sold_at FROM charges UNION SELECT paid_at FROM payments
  UNION SELECT valid_from FROM product_versions UNION SELECT valid_to FROM product_versions
  UNION SELECT valid_from FROM pack_versions UNION SELECT valid_to FROM pack_versions
  UNION SELECT starts_at FROM calendar_rows)
SELECT raw, {text_ts('raw')}, {text_ts('raw')} IS NOT NULL FROM raw WHERE raw IS NOT NULL
"""
