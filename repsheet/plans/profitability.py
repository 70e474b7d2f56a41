"""Profitability jobs: revenue at historical prices, bundle allocation, purchase spend and units sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repsheet.config import REPORT_AS_OF
from repsheet.operators import profitability as ops
from repsheet.plans.sqltext import text_ts
from repsheet.sources.tables import load_tables


def direct_revenue(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Revenue per product from direct sales at historical prices."""
    return ops.direct_revenue(load_tables(spark, location), as_of)


def pack_discount_ratio(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Current bundle price over its components' historical value, per charge and bundle."""
    return ops.pack_discount_ratio(load_tables(spark, location), as_of)


def allocated_revenue(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Bundle revenue spread over components in proportion to historical prices."""
    return ops.allocated_revenue(load_tables(spark, location), as_of)


def purchase_cost(spark: SparkSession, location: str) -> DataFrame:
    """Purchase spend per product over its price history."""
    return ops.purchase_cost(load_tables(spark, location))


def units_sold(spark: SparkSession, location: str) -> DataFrame:
    """Units sold per product, directly and inside bundles."""
    return ops.units_sold(load_tables(spark, location))


def product_profitability(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Stock, prices, units, revenue, spend and profit per product with history."""
    return ops.product_profitability(load_tables(spark, location), as_of)


# Reference SQL (DuckDB) of the profitability jobs, used by the tests.

_VERSIONS = f"""
  SELECT product_code AS v_code, price AS v_price, {text_ts('valid_from')} AS v_from,
         CASE WHEN valid_to IS NULL THEN TIMESTAMP '2025-07-15 12:00:00' ELSE {text_ts('valid_to')} END AS v_to
  FROM product_versions
"""

_DATED = f"SELECT *, {text_ts('sold_at')} AS ts FROM charges WHERE {text_ts('sold_at')} IS NOT NULL"

_DIRECT = f"""
  SELECT product_code, CAST(sum(qty * v_price) AS DECIMAL(18,2)) AS direct FROM (
    SELECT DISTINCT c.charge_id, l.line.code AS product_code, l.line.qty AS qty, v.v_price
    FROM ({_DATED}) c, unnest(c.products) AS l(line)
    JOIN ({_VERSIONS}) v ON v.v_code = l.line.code AND v.v_from <= c.ts AND c.ts <= v.v_to
    WHERE l.line.code IN (SELECT product_code FROM products) AND l.line.qty IS NOT NULL AND v.v_price IS NOT NULL)
  GROUP BY 1
"""

_TERMS = f"""
  SELECT c.charge_id, l.line.code AS pack_code, l.line.qty AS line_qty, k.price AS pack_price,
         i.product_code AS component_code, i.qty AS component_qty, v.v_price
  FROM ({_DATED}) c, unnest(c.packs) AS l(line)
  JOIN packs k ON k.pack_code = l.line.code
  JOIN pack_items i ON i.pack_code = l.line.code
  JOIN ({_VERSIONS}) v ON v.v_code = i.product_code AND v.v_from <= c.ts AND c.ts <= v.v_to
  WHERE i.qty IS NOT NULL AND v.v_price IS NOT NULL
"""

_RATIO = f"""
  SELECT charge_id, pack_code, CAST(sum(component_qty * v_price) AS DECIMAL(18,2)) AS divisor,
         CASE WHEN sum(component_qty * v_price) <> 0
              THEN CAST(any_value(pack_price) AS DOUBLE) / CAST(sum(component_qty * v_price) AS DOUBLE) END AS ratio
  FROM ({_TERMS}) GROUP BY 1, 2
"""

_ALLOCATED = f"""
  SELECT t.component_code AS product_code,
         sum(r.ratio * t.line_qty * t.component_qty * CAST(t.v_price AS DOUBLE)) AS allocated
  FROM ({_TERMS}) t JOIN ({_RATIO}) r USING (charge_id, pack_code)
  WHERE t.component_code IN (SELECT product_code FROM products)
    AND r.ratio * t.line_qty * t.component_qty * CAST(t.v_price AS DOUBLE) IS NOT NULL
  GROUP BY 1
"""

DIRECT_REVENUE_SQL = _DIRECT
PACK_DISCOUNT_RATIO_SQL = _RATIO
ALLOCATED_REVENUE_SQL = _ALLOCATED

PURCHASE_COST_SQL = """
SELECT product_code, CAST(coalesce(sum(cost * stock_in), 0) AS DECIMAL(18,2))
FROM product_versions WHERE product_code IN (SELECT product_code FROM products) GROUP BY 1
"""

_UNITS = """
  WITH d AS (SELECT l.line.code AS product_code, CAST(sum(l.line.qty) AS BIGINT) AS direct
             FROM charges c, unnest(c.products) AS l(line)
             WHERE l.line.qty IS NOT NULL AND l.line.code IS NOT NULL GROUP BY 1),
       p AS (SELECT i.product_code, CAST(sum(l.line.qty * i.qty) AS BIGINT) AS in_packs
             FROM charges c, unnest(c.packs) AS l(line) JOIN pack_items i ON i.pack_code = l.line.code
             WHERE l.line.qty IS NOT NULL AND i.qty IS NOT NULL AND i.product_code IS NOT NULL GROUP BY 1)
  SELECT coalesce(d.product_code, p.product_code) AS product_code, direct, in_packs,
         CAST(CASE WHEN direct = in_packs THEN direct ELSE coalesce(direct, 0) + coalesce(in_packs, 0) END AS BIGINT)
           AS units
  FROM d FULL JOIN p ON d.product_code = p.product_code
"""

UNITS_SOLD_SQL = _UNITS

PRODUCT_PROFITABILITY_SQL = f"""
WITH s AS (SELECT product_code, coalesce(sum(cost * stock_in), 0) AS spend FROM product_versions GROUP BY 1),
     d AS ({_DIRECT}), a AS ({_ALLOCATED}), u AS ({_UNITS}),
     x AS (SELECT p.*, s.spend, d.direct, a.allocated, u.units,
                  CASE WHEN d.direct IS NOT NULL AND (a.allocated IS NULL OR CAST(d.direct AS DOUBLE) = a.allocated)
                       THEN 1 ELSE 0 END AS exact
           FROM products p JOIN s USING (product_code) LEFT JOIN d USING (product_code)
           LEFT JOIN a USING (product_code) LEFT JOIN u USING (product_code))
SELECT product_code, name, stock, price, cost, CAST(coalesce(units, 0) AS BIGINT),
       CAST(CASE WHEN direct IS NULL AND allocated IS NULL THEN 0
                 WHEN exact = 1 THEN round(direct, 2)
                 ELSE round(coalesce(CAST(direct AS DOUBLE), 0) + coalesce(allocated, 0), 2) END AS DECIMAL(18,2)),
       CAST(round(spend, 2) AS DECIMAL(18,2)),
       CAST(CASE WHEN direct IS NULL AND allocated IS NULL THEN 2
                 WHEN exact = 1 THEN round(direct - spend, 0)
                 ELSE round(coalesce(CAST(direct AS DOUBLE), 0) + coalesce(allocated, 0) - CAST(spend AS DOUBLE), 0)
            END AS DECIMAL(18,2))
FROM x
"""
