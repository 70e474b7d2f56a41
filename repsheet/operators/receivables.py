"""Money owed and received: ageing of unpaid debts, payments posted twice, and the accounts of a period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repsheet.functions.dates import parse_text_timestamp, trimmed_text
from repsheet.operators.accounts import flag_counts, in_day_range
from repsheet.sources.schemas import MONEY
from repsheet.sources.tables import Tables


def receivables_aging(t: Tables, as_of: dt.date) -> DataFrame:
    """What each member still owes, by age in days at ``as_of``.

    Charges and reversed payments (negative amounts) are debts; payments and negative charges are credits. A member's
    credits settle the oldest debts first, undated ones last. Both are summed per member and day before any window, so
    the walk-in account is as long as its history has days.
    """
    def entries(df: DataFrame, text: str, debt_sign: int) -> DataFrame:
        signed = F.col("amount") * debt_sign
        return df.select("member_id", parse_text_timestamp(text).cast("date").alias("day"),
                         F.greatest(signed, F.lit(0)).alias("debt"), F.greatest(-signed, F.lit(0)).alias("credit"))

    days = entries(t.charges, "sold_at", 1).unionByName(entries(t.payments, "paid_at", -1)).groupBy(
        "member_id", "day").agg(F.sum("debt").alias("debt"), F.sum("credit").alias("credit"))
    member = Window.partitionBy("member_id")
    upto = member.orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    unpaid = F.least(F.col("debt"), F.greatest(F.lit(0), F.sum("debt").over(upto) - F.sum("credit").over(member)))
    open_days = days.withColumn("unpaid", unpaid).filter("unpaid > 0").withColumn(
        "age", F.datediff(F.lit(as_of), "day"))

    def part(condition: str, name: str):
        return F.sum(F.when(F.expr(condition), F.col("unpaid")).otherwise(0)).cast(MONEY).alias(name)

    aged = open_days.groupBy("member_id").agg(
        F.sum("unpaid").cast(MONEY).alias("balance"), part("age <= 30", "days_0_30"),
        part("age BETWEEN 31 AND 60", "days_31_60"), part("age BETWEEN 61 AND 90", "days_61_90"),
        part("age > 90", "over_90"), part("age IS NULL", "undated"), F.min("day").alias("oldest_unpaid"))
    return t.members.select("member_id", "name").join(aged, "member_id")


def duplicate_payments(t: Tables, within_seconds: int = 120) -> DataFrame:
    """Runs of payments of one member and amount, each at most ``within_seconds`` after the one before.

    Returns per run: member_id, amount, first_at, n, payment_ids (ascending) and excess, the money counted too often.
    Payments without a time of day can't be compared and are left out.
    """
    dated = t.payments.select("member_id", "amount", "payment_id", parse_text_timestamp("paid_at").alias("at")).filter(
        F.col("at").isNotNull() & (F.length(trimmed_text("paid_at")) > 10) & F.col("member_id").isNotNull()
        & (F.col("amount") != 0))
    order = Window.partitionBy("member_id", "amount").orderBy("at", "payment_id")
    at = F.unix_micros(F.col("at").cast("timestamp"))
    gap = at - F.lag(at).over(order)
    starts = dated.withColumn("starts", F.coalesce(gap > within_seconds * 1_000_000, F.lit(True)))
    runs = starts.withColumn("run", F.count_if("starts").over(order))
    return runs.groupBy("member_id", "amount", "run").agg(
        F.min("at").alias("first_at"), F.count("*").alias("n"),
        F.array_sort(F.collect_list("payment_id")).alias("payment_ids")).filter("n > 1").select(
        "member_id", "amount", "first_at", "n", "payment_ids", (F.col("amount") * (F.col("n") - 1)).cast(MONEY).alias("excess"))


def period_accounts(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Sessions by attendance and channel, charges, and payments by method, from ``start`` to ``end`` at midnight.

    Returns section ('sessions', 'charges', 'payments'), item, n and amount (NULL for sessions).
    """
    items = ["attended", "missed", "virtual", "in_person", "total"]
    held = t.trainings.filter(in_day_range("starts_at", start, end))
    sessions = held.agg(*flag_counts(held)).select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("item"), F.col(i).alias("n")) for i in items])).alias("s")).select(
        F.lit("sessions").alias("section"), "s.item", "s.n", F.lit(None).cast(MONEY).alias("amount"))
    total = [F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount")]
    charges = t.charges.withColumn("at", parse_text_timestamp("sold_at")).filter(in_day_range("at", start, end)).agg(
        *total).select(F.lit("charges").alias("section"), F.lit("total").alias("item"), "n", "amount")
    method = F.coalesce(F.upper(F.trim("method")), F.lit("")).alias("item")
    payments = t.payments.withColumn("at", parse_text_timestamp("paid_at")).filter(
        in_day_range("at", start, end)).groupBy(method).agg(*total).select(
        F.lit("payments").alias("section"), "item", "n", "amount")
    return sessions.unionByName(charges).unionByName(payments)
