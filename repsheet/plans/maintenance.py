"""Maintenance jobs: validation, typed ingest, and the statement run's sent flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repsheet.operators import maintenance as ops
from repsheet.sources.sinks import write_run
from repsheet.sources.tables import load_tables


def validate_records(spark: SparkSession, location: str) -> DataFrame:
    """Coach and product records missing required fields."""
    return ops.validate_records(load_tables(spark, location))


def typed_ingest(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Read the twelve raw tables with fixed schemas, parse every text date and count the results per column.

    The typed tables (``typed/<table>``), the quarantine of rows with unusable dates and the counts are written to the
    run's folder.
    """
    t = load_tables(spark, location)
    typed = {f"typed/{name}": df for name, df in ops.typed_tables(t).items()}
    folder = write_run(spark, "ingest", output, quarantine=ops.quarantine(t), parse_counts=ops.parse_counts(t), **typed)
    return spark.read.parquet(f"{folder}/parse_counts")


# Reference SQL (DuckDB) of the maintenance jobs, used by the tests.

VALIDATE_RECORDS_SQL = """
SELECT * FROM (
  SELECT 'coach' AS entity, coach_id AS record_key,
         list_filter([CASE WHEN name IS NULL OR name = '' THEN 'name' END,
                      CASE WHEN email IS NULL OR email = '' THEN 'email' END,
                      CASE WHEN address IS NULL OR address = '' THEN 'address' END,
                      CASE WHEN phone IS NULL OR phone = '' THEN 'phone' END,
                      CASE WHEN coach_id IS NULL OR coach_id = '' THEN 'coach_id' END], lambda x: x IS NOT NULL) AS missing
  FROM coaches
  UNION ALL
  SELECT 'product', product_code,
         list_filter([CASE WHEN name IS NULL OR name = '' THEN 'name' END,
                      CASE WHEN product_code IS NULL OR product_code = '' THEN 'product_code' END,
                      CASE WHEN description IS NULL OR description = '' THEN 'description' END,
                      CASE WHEN stock IS NULL OR stock = 0 THEN 'stock' END,
                      CASE WHEN price IS NULL OR price = 0 THEN 'price' END,
                      CASE WHEN cost IS NULL OR cost = 0 THEN 'cost' END], lambda x: x IS NOT NULL)
  FROM products)
WHERE len(missing) > 0
"""
