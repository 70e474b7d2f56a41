"""Booking jobs: calendar cleaning, name matching, conflicts, admission, billing, renewals and imports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsheet.config import REPORT_AS_OF
from repsheet.operators import bookings as ops
from repsheet.operators.ranges import checkpointed
from repsheet.plans.sqltext import text_ts
from repsheet.sources.sinks import write_run
from repsheet.sources.tables import load_tables

CLEAN_COLUMNS = ["batch_id", "seq", "trainer_text", "client_name", "starts_at", "attended", "virtual"]


def clean_calendar_rows(spark: SparkSession, location: str) -> DataFrame:
    """Calendar rows with markers read and removed and start times cut to the minute."""
    return ops.clean_calendar_rows(load_tables(spark, location).calendar_rows).select(*CLEAN_COLUMNS)


def resolve_names(spark: SparkSession, location: str) -> DataFrame:
    """Coach and member ids matched from the calendar rows' free text."""
    t = load_tables(spark, location)
    return ops.resolve_names(t, ops.clean_calendar_rows(t.calendar_rows)).select(
        "batch_id", "seq", "coach_id", "member_id", "coach_matches", "member_matches", "outcome")


def booking_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """First booking rule each resolved calendar row breaks against stored sessions."""
    t = load_tables(spark, location)
    return ops.booking_conflicts(t, ops.resolve_names(t, ops.clean_calendar_rows(t.calendar_rows)))


def booking_admission(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Outcome of every calendar row when admitted in arrival order.

    Adds the accepted sessions and writes how many rows succeeded and failed (``counts``) to the run's folder.
    """
    t = load_tables(spark, location)
    admission = ops.booking_admission(t)
    accepted = F.count_if(F.col("outcome") == "accepted")
    counts = admission.agg(accepted.alias("success_count"), (F.count("*") - accepted).alias("error_count"))
    write_run(spark, "admission", output, counts=counts,
              trainings_added=ops.new_sessions(t, admission).select(t.trainings.columns))
    return admission.select("batch_id", "seq", "coach_id", "member_id", "starts_at", "outcome")


def session_billing(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Bills of accepted imported sessions of postpaid members; adds them to the charges."""
    t = load_tables(spark, location)
    admission = ops.booking_admission(t)
    bills = checkpointed(ops.session_billing(t, admission))
    charges = ops.bill_charges(t, ops.new_sessions(t, admission), bills)
    write_run(spark, "billing", output, charges_added=charges.select(t.charges.columns))
    return bills


def last_session_pack(spark: SparkSession, location: str) -> DataFrame:
    """Each member's latest session plan purchase."""
    return ops.last_session_pack(load_tables(spark, location))


def calendar_import(spark: SparkSession, location: str, as_of: dt.datetime = REPORT_AS_OF,
                    output: str | None = None) -> DataFrame:
    """Import calendar rows as sessions, bill postpaid members and renew prepaid plans.

    Adds the sessions and charges and writes the members' notice times and the notice outbox to the run's folder.
    """
    result = ops.import_calendar(load_tables(spark, location), as_of)
    write_run(spark, "calendar-import", output, trainings_added=result.sessions, charges_added=result.charges,
              members=result.tables.members, outbox=result.notices.filter("notice"))
    return result.outcomes


# Reference SQL (DuckDB) of the booking jobs, used by the tests.

_CLEAN = f"""
  SELECT batch_id, seq, trainer_text,
         CASE WHEN strpos(c1, '+++') > 0 THEN substr(c1, 1, strpos(c1, '+++') - 1) || substr(c1, strpos(c1, '+++') + 3)
              ELSE c1 END AS client_name,
         date_trunc('minute', {text_ts('starts_at')}) AS starts_at,
         CASE WHEN star THEN false ELSE attended END AS attended, coalesce(strpos(c1, '+++') > 0, false) AS virtual
  FROM (SELECT *, CASE WHEN strpos(c0, '*') > 0 THEN substr(c0, 1, strpos(c0, '*') - 1) || substr(c0, strpos(c0, '*') + 1)
                       ELSE c0 END AS c1, strpos(c0, '*') > 0 AS star
        FROM (SELECT DISTINCT ON (batch_id, seq) *, replace(client_text, chr(10), '') AS c0 FROM calendar_rows))
"""

CLEAN_CALENDAR_ROWS_SQL = _CLEAN

RESOLVE_NAMES_SQL = f"""
WITH c AS ({_CLEAN}),
     ch AS (SELECT c.batch_id, c.seq, count(k.coach_id) AS n, min(k.coach_id) AS id FROM c
            LEFT JOIN coaches k ON strpos(k.name, c.trainer_text) > 0 GROUP BY 1, 2),
     mh AS (SELECT c.batch_id, c.seq, count(m.member_id) AS n, min(m.member_id) AS id FROM c
            LEFT JOIN members m ON strpos(m.name, c.client_name) > 0 GROUP BY 1, 2)
SELECT batch_id, seq, ch.id, mh.id, ch.n, mh.n,
       CASE WHEN ch.n = 0 THEN 'no_coach' WHEN mh.n = 0 THEN 'no_member' ELSE 'ok' END
FROM ch JOIN mh USING (batch_id, seq)
"""

BOOKING_CONFLICTS_SQL = f"""
WITH r AS ({RESOLVE_NAMES_SQL}),
     ok AS (SELECT c.batch_id, c.seq, rr.coach_id, rr.member_id, c.starts_at
            FROM ({_CLEAN}) c JOIN (SELECT * FROM r) AS rr(batch_id, seq, coach_id, member_id, cn, mn, outcome)
              USING (batch_id, seq)
            WHERE outcome = 'ok' AND c.starts_at IS NOT NULL)
SELECT batch_id, seq, coach_id, member_id, starts_at,
  CASE WHEN EXISTS (SELECT 1 FROM trainings t WHERE t.coach_id = ok.coach_id AND t.member_id = ok.member_id
                    AND t.starts_at BETWEEN ok.starts_at AND ok.starts_at + INTERVAL 74 MINUTE) THEN 'duplicate'
       WHEN EXISTS (SELECT 1 FROM trainings t WHERE t.coach_id = ok.coach_id
                    AND t.starts_at BETWEEN ok.starts_at AND ok.starts_at + INTERVAL 59 MINUTE) THEN 'coach_busy'
       WHEN EXISTS (SELECT 1 FROM trainings t WHERE t.member_id = ok.member_id
                    AND t.starts_at BETWEEN ok.starts_at AND ok.starts_at + INTERVAL 74 MINUTE) THEN 'member_busy'
       ELSE 'free' END
FROM ok
"""

LAST_SESSION_PACK_SQL = f"""
WITH l AS (SELECT c.member_id, c.charge_id, {text_ts('c.sold_at')} AS ts, u.line.code AS pack_code, u.line.qty AS q,
                  k.price
           FROM charges c, unnest(c.packs) AS u(line) JOIN packs k ON k.pack_code = u.line.code
           WHERE u.line.code IN (SELECT pack_code FROM pack_items WHERE strpos(product_code, 'SES') > 0)
             AND {text_ts('c.sold_at')} IS NOT NULL)
SELECT member_id, charge_id, ts, pack_code, q, price FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY ts DESC, charge_id DESC, pack_code DESC, q DESC) rn
  FROM l) WHERE rn = 1
"""
