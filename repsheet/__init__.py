"""repsheet: set-based analytics for a studio that sells sessions, session plans and shop products on account.

The library turns the studio's raw tables (members, coaches, charges, payments, trainings, catalogs and their
price histories, calendar import rows) into ledgers, reports and updated tables with Spark DataFrames. Every
operator works on whole tables at once, so the same code serves one member or millions.

Layout:

* ``repsheet.sources``   explicit schemas, table loading, request reading and writing of result tables
* ``repsheet.functions`` column expressions: text dates, money rounding, session codes, text cleaning
* ``repsheet.operators`` DataFrame operators: ledgers, interval joins, range look-ahead, ordered admission
* ``repsheet.plans``     runnable jobs, one function per report or table change, taking ``(spark, location)``
* ``repsheet.streaming`` Structured Streaming versions of the calendar import and plan renewals
"""

from repsheet.config import StudioConfig

__all__ = ["StudioConfig"]
