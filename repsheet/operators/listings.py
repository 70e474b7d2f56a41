"""Projections, filters, sorts and lookups: catalogs, directories, journals and calendars.

These are narrow scans with at most one join to a dimension. Catalog dimensions (coaches, products, packs) are
broadcast after their size check; the member dimension grows with the business and is left to the planner, which
broadcasts it only when adaptive execution measures it small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.dates import (
    add_months,
    month_start,
    parse_text_timestamp,
    plus_minutes,
    ts_literal,
    written_date,
)
from repsheet.functions.money import round_pesos
from repsheet.operators.lines import flatten_lines
from repsheet.sources.schemas import TEXT_DATE_COLUMNS
from repsheet.sources.tables import Tables


def member_directory(t: Tables, as_of: dt.date) -> DataFrame:
    """All members with their birth date and age in whole years on ``as_of``, ordered by name (binary order)."""
    birth = written_date("birth_date")
    today = F.lit(as_of.isoformat()).cast("date")
    before_birthday = (F.month(today) < F.month("birth_date")) | (
        (F.month(today) == F.month("birth_date")) & (F.dayofmonth(today) < F.dayofmonth("birth_date"))
    )
    age = F.year(today) - F.year("birth_date") - F.when(before_birthday, 1).otherwise(0)
    return (
        t.members.withColumn("birth_date", birth)
        .withColumn("age", F.when(F.col("birth_date") <= today, age).cast("int"))
        .select("member_id", "name", "email", "phone", "address", "birth_date", "age", "prepaid", "session_price",
                "enabled")
        .orderBy("name")
    )


def product_catalog(t: Tables, enabled_only: bool = True) -> DataFrame:
    """Products for the desk; with ``enabled_only`` rows whose enabled flag is false or NULL are left out."""
    df = t.products
    return df.filter(F.col("enabled")) if enabled_only else df


def coach_catalog(t: Tables) -> DataFrame:
    return t.coaches


def staff_catalog(t: Tables) -> DataFrame:
    """Desk users with email and role; no secret is ever part of the table."""
    return t.staff.select("username", "email", "role")


def pack_catalog(t: Tables) -> DataFrame:
    """Bundles with current price, number of component rows and units (NULL qty counts 0)."""
    comps = t.pack_items.groupBy("pack_code").agg(
        F.count("*").alias("components"), F.sum(F.coalesce("qty", F.lit(0))).alias("units"))
    return t.packs.join(comps, "pack_code", "left").select(
        "pack_code", "name", "price",
        F.coalesce("components", F.lit(0)).cast("long").alias("components"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
    )


def charge_journal(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Charges of registered members with name and amount in whole pesos, newest first (undated last)."""
    return (
        t.charges.join(t.members.select("member_id", "name"), "member_id")
        .select(
            "charge_id", "member_id", "name", F.col("sold_at").alias("sold_at_text"),
            parse_text_timestamp("sold_at", cfg.time_zone).alias("sold_at"),
            round_pesos("amount").alias("amount"), "username",
        )
        .orderBy(F.col("sold_at").desc_nulls_last())
    )


def payment_journal(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Payments of registered members with name, desk user and method, newest first, amounts as posted."""
    return (
        t.payments.join(t.members.select("member_id", "name"), "member_id")
        .select(
            "payment_id", "member_id", "name", F.col("paid_at").alias("paid_at_text"),
            parse_text_timestamp("paid_at", cfg.time_zone).alias("paid_at"), "amount", "username", "method",
        )
        .orderBy(F.col("paid_at").desc_nulls_last())
    )


def month_to_date_charges(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Charges dated on or after the first day of ``as_of``'s month (no upper bound), newest first."""
    sold = parse_text_timestamp("sold_at", cfg.time_zone)
    return (
        t.charges.withColumn("sold_at", sold)
        .filter(F.col("sold_at") >= ts_literal(month_start(as_of)))
        .select("charge_id", "member_id", "sold_at", round_pesos("amount").alias("amount"), "username",
                "training_id")
        .orderBy(F.col("sold_at").desc())
    )


def month_to_date_payments(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Payments dated on or after the first day of ``as_of``'s month, in whole pesos."""
    paid = parse_text_timestamp("paid_at", cfg.time_zone)
    return (
        t.payments.withColumn("paid_at", paid)
        .filter(F.col("paid_at") >= ts_literal(month_start(as_of)))
        .select("payment_id", "member_id", "paid_at", round_pesos("amount").alias("amount"), "method")
    )


def training_calendar(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Sessions from ``as_of``'s date minus two months onward with names, coach colour and end time."""
    first_day = add_months(as_of.date() if isinstance(as_of, dt.datetime) else as_of, -cfg.calendar_lookback_months)
    coaches = t.small("coaches", t.coaches.select("coach_id", "color", F.col("name").alias("coach_name")))
    members = t.members.select("member_id", F.col("name").alias("member_name"))
    fmt = "yyyy-MM-dd HH:mm"
    return (
        t.trainings.filter(F.col("starts_at") >= ts_literal(first_day))
        .join(coaches, "coach_id")
        .join(members, "member_id")
        .select(
            "training_id", "coach_id", "member_id",
            F.date_format("starts_at", fmt).alias("start_text"),
            F.date_format(plus_minutes("starts_at", cfg.session_minutes), fmt).alias("end_text"),
            "color", "coach_name", "member_name", "attended", "virtual",
        )
    )


def pack_contents(t: Tables) -> DataFrame:
    """Components of each bundle at current product prices; list_price sums qty x price over the bundle."""
    products = t.products.select("product_code", F.col("name").alias("product_name"), F.col("price").alias("unit_price"))
    rows = (
        t.pack_items.join(t.packs.select("pack_code"), "pack_code", "left_semi")
        .join(products, "product_code")
        .select("pack_code", "product_code", "product_name", "unit_price", "qty")
    )
    per_pack = Window.partitionBy("pack_code")
    return rows.withColumn("list_price", F.sum(F.col("qty") * F.col("unit_price")).over(per_pack).cast("decimal(18,2)"))


def charge_contents(t: Tables, charges_per_task: int = 500_000) -> DataFrame:
    """Distinct (charge, code, name, qty) lines of each charge of a registered member; bundles not expanded.

    One member, the counter's walk-in account, has a large share of all charges. The join therefore holds only the members
    in memory, and the charges are then dealt out by their id, about ``charges_per_task`` to each task.
    """
    members = t.members.select("member_id").hint("shuffle_hash")
    charges = t.charges.select("charge_id", "member_id", "products", "packs").join(members, "member_id", "left_semi")
    tasks = t.charges.count() // charges_per_task + 1

    def tagged(column: str) -> Column:
        return F.transform(F.coalesce(column, F.array()), lambda line: F.struct(
            F.lit(column).alias("kind"), line["code"].alias("code"), line["qty"].alias("qty")))

    lines = charges.repartition(tasks, "charge_id").select(
        "charge_id", F.explode(F.array_distinct(F.concat(tagged("products"), tagged("packs")))).alias("line"))
    names = t.products.select(F.lit("products").alias("kind"), F.col("product_code").alias("code"), "name").unionByName(
        t.packs.select(F.lit("packs").alias("kind"), F.col("pack_code").alias("code"), "name"))
    if t.is_small("products") and t.is_small("packs"):
        names = F.broadcast(names)
    return lines.select("charge_id", "line.*").filter("qty IS NOT NULL").join(names, ["kind", "code"]).select(
        "charge_id", "code", "name", "qty").distinct()


def weekly_cashier_activity(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Each desk user's charges ('VENTA') and payments ('ABONO') in ``as_of``'s ISO week and calendar year."""
    week, year = as_of.isocalendar()[1], as_of.year
    members = t.members.select("member_id", "name")

    def part(df: DataFrame, text_col: str, kind: str) -> DataFrame:
        at = parse_text_timestamp(text_col, cfg.time_zone)
        return (
            df.withColumn("occurred_at", at)
            .filter((F.weekofyear("occurred_at") == week) & (F.year("occurred_at") == year)
                    & F.col("username").isNotNull())
            .join(members, "member_id")
            .select("username", F.lit(kind).alias("kind"), "name", "occurred_at",
                    round_pesos("amount").alias("amount"))
        )

    return part(t.charges, "sold_at", "VENTA").unionByName(part(t.payments, "paid_at", "ABONO")).distinct()


def flatten_charge_lines(t: Tables) -> DataFrame:
    """One row per product or bundle line of every charge, with its 1-based position."""
    return flatten_lines(t.charges).select("charge_id", "kind", "pos", "code", "qty")


def text_date_values(t: Tables) -> DataFrame:
    """(table_name, column_name, raw) for every text date value of the raw tables, NULLs included."""
    parts = [
        getattr(t, table).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 F.col(col).alias("raw"))
        for table, cols in TEXT_DATE_COLUMNS.items() for col in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_text_dates(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Every distinct non-NULL text date of the raw tables with its parsed local timestamp and an ok flag."""
    raw = text_date_values(t).filter(F.col("raw").isNotNull()).select("raw").distinct()
    parsed = parse_text_timestamp("raw", cfg.time_zone)
    return raw.select("raw", parsed.alias("parsed")).withColumn("ok", F.col("parsed").isNotNull())
