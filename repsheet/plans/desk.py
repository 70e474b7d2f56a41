"""Desk jobs: apply a batch of requests to the studio's tables.

Each job takes the tables, a DataFrame of requests and ``output`` (the run's folder, see ``repsheet.sources.sinks``),
writes the tables that it changes there, and returns one row per outcome. Inputs are never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repsheet.config import REPORT_AS_OF
from repsheet.operators import bookings, maintenance, stock
from repsheet.operators.ranges import checkpointed
from repsheet.sources.sinks import write_run
from repsheet.sources.tables import Tables, load_tables

PURGE_START, PURGE_END = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
PURGED_COACH = "Camilo Arena"


def sell_renewals(t: Tables, imported: DataFrame, as_of: dt.datetime, output: str | None = None) -> DataFrame:
    """Renew the plans of prepaid members whose credit the ``imported`` sessions use up; adds one charge each."""
    renewals = checkpointed(bookings.auto_renewals(t, imported))
    charges = bookings.renewal_charges(t, renewals, as_of, bookings.last_id(t.charges, "charge_id"))
    write_run(t.spark, "renewals", output, charges_added=charges)
    return renewals.drop("pack_price")


def notify_renewals(t: Tables, imported: DataFrame, as_of: dt.datetime, output: str | None = None) -> DataFrame:
    """Notices of renewed plans, one per member and day; writes an outbox and the members' last notice times."""
    notices = checkpointed(bookings.renewal_notices(t, bookings.auto_renewals(t, imported), as_of))
    write_run(t.spark, "renewal-notices", output, outbox=notices.filter("notice"),
              members=bookings.members_with_notices(t, notices))
    return notices


def book_sessions(t: Tables, requests: DataFrame, output: str | None = None) -> DataFrame:
    """Book sessions by coach and member id; adds the accepted sessions and the bills of postpaid members."""
    result = bookings.book_sessions(t, requests)
    write_run(t.spark, "booking", output, trainings_added=result.sessions, charges_added=result.charges)
    return result.outcomes


def mark_attendance(t: Tables, marks: DataFrame, output: str | None = None) -> DataFrame:
    """Record attendance marks; writes the sessions with their new marks."""
    marked = checkpointed(bookings.record_attendance(t, marks))
    write_run(t.spark, "attendance", output, trainings=bookings.trainings_with_attendance(t, marked))
    return marked


def coach_purge(spark: SparkSession, location: str, name_text: str = PURGED_COACH,
                start: dt.datetime | dt.date = PURGE_START, end: dt.datetime | dt.date = PURGE_END,
                output: str | None = None) -> DataFrame:
    """Delete a coach's sessions in a period and the charges that billed them; writes what is left of both."""
    result = bookings.purge_coach_sessions(load_tables(spark, location), name_text, start, end)
    write_run(spark, "coach-purge", output, trainings=result.tables.trainings, charges=result.tables.charges)
    return result.outcomes


def coach_purge_week(spark: SparkSession, location: str, name_text: str = PURGED_COACH,
                     as_of: dt.datetime = REPORT_AS_OF, output: str | None = None) -> DataFrame:
    """``coach_purge`` for the week of ``as_of``, Monday to Sunday."""
    return coach_purge(spark, location, name_text, *bookings.week_of(as_of), output)


def coach_charge_purge(spark: SparkSession, location: str, name_text: str = PURGED_COACH,
                       start: dt.date = PURGE_START, end: dt.date = PURGE_END, output: str | None = None) -> DataFrame:
    """Delete only the charges that billed a coach's sessions in a period; writes the remaining charges."""
    removed, charges = bookings.purge_coach_charges(load_tables(spark, location), name_text, start, end)
    write_run(spark, "coach-charge-purge", output, charges=charges)
    return removed


def upsert_members(t: Tables, batch: DataFrame, output: str | None = None) -> DataFrame:
    """Insert or overwrite member records; writes the merged members."""
    outcomes, members = maintenance.upsert_members(t.members, batch)
    write_run(t.spark, "member-upsert", output, members=members)
    return outcomes


def upsert_team(t: Tables, coaches: DataFrame, staff: DataFrame, output: str | None = None) -> DataFrame:
    """Create and edit coaches and desk users; writes both merged tables."""
    outcomes, merged_coaches, merged_staff = maintenance.upsert_team(t, coaches, staff)
    write_run(t.spark, "team-upsert", output, coaches=merged_coaches, staff=merged_staff)
    return outcomes


def delete_members(t: Tables, keys: DataFrame, output: str | None = None) -> DataFrame:
    """Delete members by key; writes the remaining members."""
    outcomes, members = maintenance.delete_members(t, keys)
    write_run(t.spark, "member-deletion", output, members=members)
    return outcomes


def delete_records(t: Tables, keys: DataFrame, output: str | None = None) -> DataFrame:
    """Delete coaches, products, bundles, payments and sessions by key; writes what is left of the five tables."""
    outcomes, remaining = maintenance.delete_records(t, keys)
    write_run(t.spark, "batch-deletion", output, **remaining)
    return outcomes


def post_payments(t: Tables, batch: DataFrame, as_of: dt.datetime, output: str | None = None) -> DataFrame:
    """Post payments to the ledger, undated ones at ``as_of``; adds the batch."""
    outcomes, posted = maintenance.post_payments(t, batch, as_of)
    write_run(t.spark, "payments", output, payments_added=posted)
    return outcomes


def move_stock(t: Tables, sales: DataFrame, output: str | None = None) -> DataFrame:
    """Subtract sold units from stock; writes the products."""
    moved = checkpointed(stock.stock_movements(t, sales))
    write_run(t.spark, "stock-movements", output, products=stock.products_with_stock(t, moved))
    return moved


def void_charges(t: Tables, void_ids: DataFrame, output: str | None = None) -> DataFrame:
    """Void charges and return their units to stock; writes the remaining charges and the products."""
    report, charges, products = stock.void_charges(t, void_ids)
    write_run(t.spark, "voids", output, charges=charges, products=products)
    return report


def change_products(t: Tables, changes: DataFrame, output: str | None = None) -> DataFrame:
    """Apply product creations, edits and restocks; writes products and their history, and returns the history.

    Changes without a code, date or name aren't applied; they are written to ``quarantine`` with the reason.
    """
    usable, rest = maintenance.split_changes(changes, "product_code")
    products, versions = maintenance.apply_product_changes(t, usable)
    folder = write_run(t.spark, "product-changes", output, products=products, product_versions=versions, quarantine=rest)
    return t.spark.read.parquet(f"{folder}/product_versions")


def change_packs(t: Tables, changes: DataFrame, output: str | None = None) -> DataFrame:
    """Apply bundle creations and edits; writes bundles, components and price history, and returns the history.

    Changes without a code, date or name aren't applied; they are written to ``quarantine`` with the reason.
    """
    usable, rest = maintenance.split_changes(changes, "pack_code")
    packs, items, versions = maintenance.apply_pack_changes(t, usable)
    folder = write_run(t.spark, "pack-changes", output, packs=packs, pack_items=items, pack_versions=versions, quarantine=rest)
    return t.spark.read.parquet(f"{folder}/pack_versions")
