"""Account ledgers: money balances, session credit and attendance.

Sales on account (charges) are debits, payments are credits, and a balance is always derived, never stored. The
session ledger works the same way: sessions bought (directly or inside plans) minus sessions booked. Both fact
tables are aggregated per member before they meet the member table, so each join sees one row per member and a
member with a huge share of the rows (the walk-in counter account) is folded by the map-side partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.dates import parse_text_timestamp, ts_literal
from repsheet.functions.money import sum_money
from repsheet.operators.lines import session_units
from repsheet.sources.tables import Tables


def dated(df: DataFrame, text_col: str, out: str, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Add ``out``, the parsed local timestamp of the text date column ``text_col`` (NULL when rejected)."""
    return df.withColumn(out, parse_text_timestamp(text_col, cfg.time_zone))


def in_day_range(c: str, start: dt.date, end: dt.date) -> F.Column:
    """start 00:00 <= c <= end 00:00: the end day counts only at midnight."""
    return F.col(c).between(ts_literal(start), ts_literal(end))


def charge_totals(charges: DataFrame, out: str = "debit") -> DataFrame:
    return charges.groupBy("member_id").agg(sum_money("amount").alias(out))


def payment_totals(payments: DataFrame, out: str = "payments") -> DataFrame:
    return payments.groupBy("member_id").agg(sum_money("amount").alias(out))


def balances(members: DataFrame, charges: DataFrame, payments: DataFrame, charged_only: bool = False) -> DataFrame:
    """member columns + debit, payments, balance (unrounded). ``charged_only`` keeps members with a charge."""
    debit = charges.groupBy("member_id").agg(sum_money("amount").alias("debit"), F.count("*").alias("_n"))
    paid = payment_totals(payments)
    how = "inner" if charged_only else "left"
    out = members.join(debit, "member_id", how).join(paid, "member_id", "left")
    return (
        out.withColumn("debit", F.coalesce("debit", F.lit(0)).cast("decimal(18,2)"))
        .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("decimal(18,2)"))
        .withColumn("balance", (F.col("debit") - F.col("payments")).cast("decimal(18,2)"))
        .drop("_n")
    )


def member_balances(t: Tables) -> DataFrame:
    """Debit, payments and balance of every member over all time, with sent and enabled flags, by name."""
    members = t.members.select("member_id", "name", "statement_sent", "enabled")
    return balances(members, t.charges, t.payments).select(
        "member_id", "name", "debit", "payments", "balance", "statement_sent", "enabled"
    ).orderBy("name")


def member_balances_ranged(t: Tables, start: dt.date, end: dt.date, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Balances over ``[start 00:00, end 00:00]`` for members with at least one charge dated in the range."""
    charges = dated(t.charges, "sold_at", "t", cfg).filter(in_day_range("t", start, end))
    payments = dated(t.payments, "paid_at", "t", cfg).filter(in_day_range("t", start, end))
    members = t.members.select("member_id", "name", "statement_sent", "enabled")
    return balances(members, charges, payments, charged_only=True).select(
        "member_id", "name", "debit", "payments", "balance", "statement_sent", "enabled"
    ).orderBy("name")


def debtors(t: Tables) -> DataFrame:
    """Members whose all-time balance is positive, largest balance first."""
    members = t.members.select("member_id", "name")
    return (
        balances(members, t.charges, t.payments)
        .filter(F.col("balance") > 0)
        .select("member_id", "name", "balance")
        .orderBy(F.col("balance").desc())
    )


def sessions_bought(t: Tables, charges: DataFrame | None = None, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per member with session purchases: direct, in_packs, bought."""
    units = session_units(t, charges, cfg=cfg)
    return units.groupBy("member_id").agg(
        F.sum(F.when(F.col("source") == "direct", F.col("units")).otherwise(0)).cast("long").alias("direct"),
        F.sum(F.when(F.col("source") == "pack", F.col("units")).otherwise(0)).cast("long").alias("in_packs"),
    ).withColumn("bought", F.col("direct") + F.col("in_packs"))


def sessions_purchased(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Sessions each member has bought, directly as session products or inside plans, whatever the date."""
    bought = sessions_bought(t, cfg=cfg)
    return (
        t.members.select("member_id")
        .join(bought, "member_id", "left")
        .select("member_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("direct", "in_packs", "bought")])
    )


def bookings(trainings: DataFrame) -> DataFrame:
    return trainings.groupBy("member_id").agg(F.count("*").alias("booked"))


def session_credit(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per member: bought, booked (every training row, future ones included) and credit = bought - booked."""
    bought = sessions_bought(t, cfg=cfg).select("member_id", "bought")
    return (
        t.members.select("member_id")
        .join(bought, "member_id", "left")
        .join(bookings(t.trainings), "member_id", "left")
        .select(
            "member_id",
            F.coalesce("bought", F.lit(0)).cast("long").alias("bought"),
            F.coalesce("booked", F.lit(0)).cast("long").alias("booked"),
        )
        .withColumn("credit", F.col("bought") - F.col("booked"))
    )


def _debtor_labels(df: DataFrame) -> DataFrame:
    prepaid = F.coalesce(F.col("prepaid"), F.lit(False))
    credit = F.when(prepaid, F.col("bought") - F.col("booked"))
    return (
        df.withColumn("session_credit", credit.cast("long"))
        .withColumn(
            "status",
            F.when(~prepaid, "overdue").when(F.col("session_credit") < 0, "owes_sessions").otherwise("sessions_in_favour"),
        )
        .withColumn("sessions", F.when(prepaid, F.abs("session_credit")).cast("long"))
        .select("member_id", "name", "debit", "payments", "balance", "session_credit", "status", "sessions")
        .orderBy(F.col("balance").desc())
    )


def debtor_report(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """All-time debtors with debit, payments, balance and, for prepaid members, sessions owed or in favour."""
    members = t.members.select("member_id", "name", "prepaid")
    owing = balances(members, t.charges, t.payments).filter(F.col("balance") > 0)
    bought = sessions_bought(t, cfg=cfg).select("member_id", "bought")
    joined = (
        owing.join(bought, "member_id", "left")
        .join(bookings(t.trainings), "member_id", "left")
        .withColumn("bought", F.coalesce("bought", F.lit(0)))
        .withColumn("booked", F.coalesce("booked", F.lit(0)))
    )
    return _debtor_labels(joined)


def debtor_report_ranged(t: Tables, start: dt.date, end: dt.date, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """The debtor report over ``[start 00:00, end 00:00]``; only members with a charge in range qualify."""
    charges = dated(t.charges, "sold_at", "t", cfg).filter(in_day_range("t", start, end))
    payments = dated(t.payments, "paid_at", "t", cfg).filter(in_day_range("t", start, end))
    trainings = t.trainings.filter(in_day_range("starts_at", start, end))
    members = t.members.select("member_id", "name", "prepaid")
    owing = balances(members, charges, payments, charged_only=True).filter(F.col("balance") > 0)
    bought = sessions_bought(t, charges, cfg=cfg).select("member_id", "bought")
    joined = (
        owing.join(bought, "member_id", "left")
        .join(bookings(trainings), "member_id", "left")
        .withColumn("bought", F.coalesce("bought", F.lit(0)))
        .withColumn("booked", F.coalesce("booked", F.lit(0)))
    )
    return _debtor_labels(joined)


def flag_counts(df: DataFrame) -> list[F.Column]:
    """attended, missed, virtual, in_person, total; NULL flags count only in total."""
    return [
        F.count_if(F.col("attended")).alias("attended"),
        F.count_if(~F.col("attended")).alias("missed"),
        F.count_if(F.col("virtual")).alias("virtual"),
        F.count_if(~F.col("virtual")).alias("in_person"),
        F.count("*").alias("total"),
    ]


def attendance_summary(t: Tables) -> DataFrame:
    """One row over all booked sessions: attended, missed, virtual, in person and total."""
    return t.trainings.agg(*flag_counts(t.trainings))


def coach_attendance(t: Tables) -> DataFrame:
    """Per coach and calendar month: attended, missed, virtual, in person and total sessions."""
    month = F.make_date(F.year("starts_at"), F.month("starts_at"), F.lit(1))
    return t.trainings.groupBy("coach_id", month.alias("month")).agg(*flag_counts(t.trainings))
