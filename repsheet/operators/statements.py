"""Monthly statements and the figures behind them.

The statement month is ``[P, M)``: ``M`` is the first day of the run month and ``P`` the first day of the month
before. Sessions listed on a statement use ``(P, M]`` instead, as the desk always has. Every figure is computed for
all members at once by one conditional aggregate per fact table and per member, then joined on the member key;
no member is processed on its own.

Rounding follows the statement rules: each sum is rounded to whole pesos before figures are subtracted, so the
closing balance need not equal opening + purchases - paid to the peso.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.codes import is_session_code
from repsheet.functions.dates import month_start, parse_text_timestamp, previous_month_start, ts_literal
from repsheet.functions.money import round_pesos
from repsheet.operators.intervals import at_versions, pack_versions, product_versions
from repsheet.operators.lines import pack_lines, pack_session_sizes, product_lines, session_units
from repsheet.operators.ranges import checkpointed
from repsheet.sources.schemas import MONEY
from repsheet.sources.tables import Tables


def bounds(as_of: dt.datetime) -> tuple[Column, Column]:
    """(P, M) as timestamp literals."""
    return ts_literal(previous_month_start(as_of)), ts_literal(month_start(as_of))


def price_of(t: Tables, code: str) -> Decimal | None:
    """Current catalog price of one product code, looked up once and used as a literal."""
    rows = t.products.filter(F.col("product_code") == code).select("price").limit(1).collect()
    return rows[0].price if rows else None


def _money_lit(v: Decimal | None) -> Column:
    return F.lit(v).cast(MONEY) if v is not None else F.lit(None).cast(MONEY)


def _dated_charges(t: Tables, cfg: StudioConfig) -> DataFrame:
    return t.charges.withColumn("ts", parse_text_timestamp("sold_at", cfg.time_zone))


def _dated_payments(t: Tables, cfg: StudioConfig) -> DataFrame:
    return t.payments.withColumn("ts", parse_text_timestamp("paid_at", cfg.time_zone))


def _in_month(c: str, p: Column, m: Column) -> Column:
    return (F.col(c) >= p) & (F.col(c) < m)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def statement_recipients(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Members due a statement: never sent and enabled, or last sent in another month (disabled ones too)."""
    never = (F.coalesce(~F.col("statement_sent"), F.lit(False)) & F.coalesce(F.col("enabled"), F.lit(False))
             & F.col("statement_sent_at").isNull())
    other_month = F.col("statement_sent_at").isNotNull() & ~(
        (F.year("statement_sent_at") == as_of.year) & (F.month("statement_sent_at") == as_of.month))
    return t.members.filter(never | other_month).select("member_id", "name", "email").orderBy("name")


def charge_figures(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per member, money charged (``c_``) and sessions bought (``b_``) before P, in [P, M) and before M.

    One pass over charges: the lines of a charge are laid out with it, and its first row carries the amount.
    """
    p, m = bounds(as_of)

    def lines(column: str, pack: bool) -> Column:
        return F.coalesce(F.transform(column, lambda x: F.struct(
            F.lit(pack).alias("pack"), x["code"].alias("code"), x["qty"].alias("qty"))), F.array())

    dated = _dated_charges(t, cfg).filter(F.col("ts").isNotNull() & (F.col("ts") < m))
    rows = dated.select("member_id", "ts", "amount", F.posexplode_outer(F.concat(lines("products", False), lines("packs", True)))
                        .alias("pos", "line")).select("*", "line.*")
    sizes = pack_session_sizes(t, cfg)
    rows = rows.join(sizes, F.col("pack") & (F.col("code") == sizes.pack_code), "left")
    qty = F.coalesce("qty", F.lit(0))
    units = F.when(F.col("pack"), qty * _zero("sessions")).when(is_session_code("code", cfg), qty).otherwise(0)
    amount = F.when(_zero("pos") == 0, F.col("amount"))
    before = F.col("ts") < p
    return rows.groupBy("member_id").agg(*[agg for prefix, value in (("c", amount), ("b", units)) for agg in (
        F.sum(F.when(before, value)).alias(f"{prefix}_before_p"), F.sum(F.when(~before, value)).alias(f"{prefix}_month"),
        F.sum(value).alias(f"{prefix}_before_m"))])


def money_rollforward(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT, figures: DataFrame | None = None) -> DataFrame:
    """Per member: opening (before P), purchases and paid (in [P, M)), closing (before M), from rounded sums."""
    p, m = bounds(as_of)
    figures = charge_figures(t, as_of, cfg) if figures is None else figures
    amount = F.col("amount")
    paid = _dated_payments(t, cfg).filter(F.col("ts").isNotNull() & (F.col("ts") < m)).groupBy("member_id").agg(
        F.sum(F.when(F.col("ts") < p, amount)).alias("p_before_p"), F.sum(F.when(F.col("ts") >= p, amount)).alias("p_month"),
        F.sum(amount).alias("p_before_m"))
    df = t.members.select("member_id").join(figures, "member_id", "left").join(paid, "member_id", "left")

    def r(c: str) -> Column:
        return round_pesos(_zero(c))

    return df.select(
        "member_id",
        (r("c_before_p") - r("p_before_p")).cast(MONEY).alias("opening"),
        r("c_month").alias("purchases"),
        r("p_month").alias("paid"),
        (r("c_before_m") - r("p_before_m")).cast(MONEY).alias("closing"),
    )


def session_rollforward(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT, figures: DataFrame | None = None) -> DataFrame:
    """Per member: opening credit, bought and taken in the month, closing credit, available and pending."""
    p, m = bounds(as_of)
    bought = charge_figures(t, as_of, cfg) if figures is None else figures
    taken = t.trainings.filter(F.col("virtual").isNotNull() & (F.col("starts_at") < m)).groupBy("member_id").agg(
        F.count_if(F.col("starts_at") < p).alias("t_before_p"),
        F.count_if((F.col("starts_at") >= p) & ~F.col("virtual")).alias("in_person"),
        F.count_if((F.col("starts_at") >= p) & F.col("virtual")).alias("virtual"),
        F.count("*").alias("t_before_m"),
    )
    closing = _zero("b_before_m") - _zero("t_before_m")
    return (
        t.members.select("member_id").join(bought, "member_id", "left").join(taken, "member_id", "left")
        .select(
            "member_id",
            (_zero("b_before_p") - _zero("t_before_p")).cast("long").alias("opening"),
            _zero("b_month").cast("long").alias("bought_month"),
            _zero("in_person").cast("long").alias("in_person"),
            _zero("virtual").cast("long").alias("virtual"),
            closing.cast("long").alias("closing"),
        )
        .withColumn("available", F.greatest(F.lit(0), F.col("closing")).cast("long"))
        .withColumn("pending", F.greatest(F.lit(0), -F.col("closing")).cast("long"))
    )


def _month_charges(t: Tables, as_of: dt.datetime, cfg: StudioConfig) -> DataFrame:
    p, m = bounds(as_of)
    return _dated_charges(t, cfg).filter(_in_month("ts", p, m))


def session_charge_ids(t: Tables, charges: DataFrame, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """charge_id of charges holding a session product line or a plan with a session component."""
    direct = product_lines(charges).filter(is_session_code("code", cfg)).select("charge_id")
    sizes = pack_session_sizes(t, cfg)
    via_pack = pack_lines(charges).join(sizes, F.col("code") == sizes.pack_code, "left_semi").select("charge_id")
    return direct.unionByName(via_pack).distinct()


def session_charge_split(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT, month: DataFrame | None = None) -> DataFrame:
    """Per member: month total, the session part of it, and the rest, as the statement shows them."""
    month = _month_charges(t, as_of, cfg) if month is None else month
    flagged = month.join(session_charge_ids(t, month, cfg).withColumn("has_session", F.lit(True)), "charge_id", "left")
    sums = flagged.groupBy("member_id").agg(
        F.sum("amount").alias("total"),
        F.sum(F.when(F.col("has_session"), F.col("amount"))).alias("session_products"),
        F.sum(F.when(F.col("training_id").isNotNull(), F.col("amount"))).alias("session_bills"),
    )
    prepaid = F.coalesce(F.col("prepaid"), F.lit(False))
    total = round_pesos(_zero("total"))
    session = F.when(prepaid, round_pesos(_zero("session_products"))).otherwise(round_pesos(_zero("session_bills")))
    return (
        t.members.select("member_id", "prepaid").join(sums, "member_id", "left")
        .select("member_id", total.alias("month_total"), session.alias("session_amount"), prepaid.alias("_prepaid"))
        .withColumn("other", F.when(F.col("_prepaid"), F.abs(F.col("month_total") - F.col("session_amount")))
                    .otherwise(F.col("month_total")).cast(MONEY))
        .drop("_prepaid")
    )


def statement_sessions(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Per member with sessions in (P, M]: their start times ascending, repeats kept."""
    p, m = bounds(as_of)
    return (
        t.trainings.filter((F.col("starts_at") > p) & (F.col("starts_at") <= m))
        .groupBy("member_id")
        .agg(F.array_sort(F.collect_list("starts_at")).alias("starts"))
    )


def session_purchase_lines(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT, month: DataFrame | None = None) -> DataFrame:
    """Prepaid members' month session purchases by product or plan name: number of charges, rounded total."""
    prepaid = t.members.filter(F.col("prepaid")).select("member_id")
    month = _month_charges(t, as_of, cfg) if month is None else month
    month = month.join(prepaid, "member_id", "left_semi").withColumn(
        "r_amount", round_pesos("amount"))
    products = t.small("products", t.products.select(F.col("product_code").alias("code"), "name"))
    sizes = pack_session_sizes(t, cfg)
    packs = t.small("packs", t.packs.select(F.col("pack_code").alias("code"), "name"))
    by_product = (product_lines(month, "member_id", "r_amount").filter(is_session_code("code", cfg))
                  .join(products, "code"))
    by_pack = (pack_lines(month, "member_id", "r_amount").join(sizes, F.col("code") == sizes.pack_code, "left_semi")
               .join(packs, "code"))
    cols = ["member_id", "charge_id", "r_amount", "name"]
    tuples = by_product.select(cols).unionByName(by_pack.select(cols)).distinct()
    return tuples.groupBy("member_id", "name").agg(
        F.count("*").alias("charges"), round_pesos(_zero_sum("r_amount")).alias("total"))


def _zero_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def product_lines_of_month(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT, month: DataFrame | None = None) -> DataFrame:
    """Month shop product purchases per member, by product, historical price (open minute rule) and line qty."""
    month = _month_charges(t, as_of, cfg) if month is None else month
    products = t.small("products", t.products.select(F.col("product_code").alias("code"), "name"))
    lines = (product_lines(month, "member_id", "ts").filter(~is_session_code("code", cfg) & F.col("code").isNotNull())
             .join(products, "code"))
    priced = at_versions(lines, product_versions(t, as_of, cfg), "code", "ts", rule="open_minute")
    return (
        priced.groupBy("member_id", F.col("code").alias("product_code"), "name", F.col("v_price").alias("price"), "qty")
        .agg(F.countDistinct("charge_id").alias("n"))
        .withColumn("units", (F.col("n") * F.col("qty")).cast("long"))
        .withColumn("total", (F.col("units") * F.col("price")).cast(MONEY))
        .select("member_id", "product_code", "name", "price", "qty", "units", "total")
    )


def pack_lines_of_month(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Month non-session bundle purchases per member, by bundle, historical bundle price and line qty."""
    month = _month_charges(t, as_of, cfg)
    lines = pack_lines(month, "member_id", "ts").filter(~is_session_code("code", cfg) & F.col("code").isNotNull())
    priced = at_versions(lines, pack_versions(t, as_of, cfg), "code", "ts", rule="open_minute")
    return (
        priced.groupBy("member_id", F.col("code").alias("pack_code"), F.col("v_price").alias("price"), "qty")
        .agg(F.countDistinct("charge_id").alias("n"))
        .withColumn("units", (F.col("n") * F.col("qty")).cast("long"))
        .withColumn("total", (F.col("units") * F.col("price")).cast(MONEY))
        .select("member_id", "pack_code", "price", "qty", "units", "total")
    )


def non_session_charges(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Month charges; postpaid members lose those whose amount equals a session price (or is NULL)."""
    ses = price_of(t, cfg.session_code)
    sesv = price_of(t, cfg.virtual_session_code)
    ses_r = round_pesos(_money_lit(ses))
    sesv_r = round_pesos(_money_lit(sesv))
    members = t.members.select("member_id", "prepaid", "session_price")
    month = _month_charges(t, as_of, cfg).join(members, "member_id")
    own_price = F.when(F.col("session_price").isNotNull() & (F.col("session_price") != 0),
                       F.col("session_price")).otherwise(ses_r)
    drop = (F.col("amount").isNull() | F.coalesce(F.col("amount") == own_price, F.lit(False))
            | F.coalesce(F.col("amount") == sesv_r, F.lit(False)))
    keep = F.coalesce(F.col("prepaid"), F.lit(False)) | ~drop
    return month.filter(keep).select("charge_id", "member_id", F.col("ts").alias("sold_at"),
                                     round_pesos("amount").alias("amount"))


def payment_lines(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Month payments per member with date, method and rounded amount."""
    p, m = bounds(as_of)
    return _dated_payments(t, cfg).filter(_in_month("ts", p, m)).select(
        "payment_id", "member_id", F.col("ts").alias("paid_at"), "method", round_pesos("amount").alias("amount"))


def balance_status(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Statement verdict per member: due, in favour, settled, buy a package or owes sessions."""
    figures = charge_figures(t, as_of, cfg)
    money = money_rollforward(t, as_of, cfg, figures).select("member_id", "closing")
    credit = session_rollforward(t, as_of, cfg, figures).select("member_id", F.col("closing").alias("credit"))
    split = session_charge_split(t, as_of, cfg).select("member_id", "session_amount")
    df = (t.members.select("member_id", "prepaid").join(money, "member_id", "left")
          .join(credit, "member_id", "left").join(split, "member_id", "left"))
    return _status(df).select("member_id", "closing", "status", "pending_note", "pending")


def _status(df: DataFrame) -> DataFrame:
    prepaid = F.coalesce(F.col("prepaid"), F.lit(False))
    status = (
        F.when(F.col("closing") > 0, "due").when(F.col("closing") < 0, "in_favour")
        .when(prepaid & (F.col("credit") < 0), "buy_package")
        .when(~prepaid & (F.col("session_amount") < 0), "owes_sessions")
        .otherwise("settled")
    )
    note = prepaid & F.coalesce(F.col("credit") < 0, F.lit(False))
    return (df.withColumn("status", status).withColumn("pending_note", note)
            .withColumn("pending", F.when(F.col("pending_note"), -F.col("credit")).otherwise(0).cast("long")))


def monthly_statements(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """One nested statement row per enabled member for the month before ``as_of``.

    Charges are read twice: for the sums of all time, and for those of the month, which are stored and looked at from
    several sides.
    """
    members = t.members.filter(F.col("enabled")).select("member_id", "prepaid")
    figures = checkpointed(charge_figures(t, as_of, cfg))
    month = checkpointed(_month_charges(t, as_of, cfg).select("charge_id", "member_id", "ts", "amount", "training_id", "products", "packs"))
    money = money_rollforward(t, as_of, cfg, figures)
    sessions_rf = session_rollforward(t, as_of, cfg, figures).select(
        "member_id", F.col("opening").alias("credit_opening"), "bought_month", "in_person", "virtual",
        F.col("closing").alias("credit_closing"), "available")
    split = session_charge_split(t, as_of, cfg, month).select("member_id", "session_amount", "other")
    starts = statement_sessions(t, as_of)
    session_lines = session_purchase_lines(t, as_of, cfg, month).groupBy("member_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "charges", "total"))).alias("session_lines"),
        F.sum("total").alias("session_lines_total"))
    product_rows = product_lines_of_month(t, as_of, cfg, month).groupBy("member_id").agg(
        F.array_sort(F.collect_list(F.struct("product_code", "name", "price", "qty", "units", "total")))
        .alias("product_lines"),
        F.sum("total").alias("product_lines_total"))
    pay_rows = payment_lines(t, as_of, cfg).groupBy("member_id").agg(
        F.array_sort(F.collect_list(F.struct("paid_at", "amount", "method"))).alias("_pay"))
    df = (
        members.join(money, "member_id", "left")
        .join(sessions_rf.withColumnRenamed("credit_closing", "credit_closing"), "member_id", "left")
        .join(split, "member_id", "left")
        .join(starts, "member_id", "left")
        .join(session_lines, "member_id", "left")
        .join(product_rows, "member_id", "left")
        .join(pay_rows, "member_id", "left")
        .withColumn("credit", F.col("credit_closing"))
    )
    df = _status(df)
    prepaid = F.coalesce(F.col("prepaid"), F.lit(False))
    empty_sessions = F.array().cast("array<struct<name:string,charges:bigint,total:decimal(18,2)>>")
    empty_products = F.array().cast(
        "array<struct<product_code:string,name:string,price:decimal(18,2),qty:bigint,units:bigint,"
        "total:decimal(18,2)>>")
    empty_payments = F.array().cast("array<struct<paid_at:timestamp_ntz,method:string,amount:decimal(18,2)>>")
    payments = F.transform(F.coalesce("_pay", F.array()), lambda s: F.struct(
        s["paid_at"].alias("paid_at"), s["method"].alias("method"), s["amount"].alias("amount")))

    def only_prepaid(c: str) -> Column:
        return F.when(prepaid, F.col(c))

    return df.select(
        "member_id", "opening", "purchases", "paid", "closing", "session_amount", "other", "status", "pending_note",
        "pending",
        F.coalesce("starts", F.array().cast("array<timestamp_ntz>")).alias("sessions"),
        only_prepaid("credit_opening").alias("credit_opening"),
        only_prepaid("bought_month").alias("bought_month"),
        only_prepaid("in_person").alias("in_person"),
        only_prepaid("virtual").alias("virtual"),
        only_prepaid("credit_closing").alias("credit_closing"),
        only_prepaid("available").alias("available"),
        F.when(prepaid, F.coalesce("session_lines", empty_sessions)).otherwise(empty_sessions).alias("session_lines"),
        F.coalesce("product_lines", empty_products).alias("product_lines"),
        F.coalesce(payments, empty_payments).cast(
            "array<struct<paid_at:timestamp_ntz,method:string,amount:decimal(18,2)>>").alias("payment_lines"),
        (_zero("product_lines_total") + F.when(prepaid, _zero("session_lines_total")).otherwise(0))
        .cast(MONEY).alias("purchases_total"),
    )


def sent_flag_update(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Members after a statement run: enabled recipients marked sent at ``as_of``; stale flags cleared."""
    _, m = bounds(as_of)
    sent = (statement_recipients(t, as_of).select("member_id")
            .join(t.members.filter(F.col("enabled")).select("member_id"), "member_id", "left_semi")
            .withColumn("just_sent", F.lit(True)))
    df = t.members.select("member_id", "statement_sent", "statement_sent_at").join(sent, "member_id", "left")
    just = F.coalesce(F.col("just_sent"), F.lit(False))
    new_flag = F.when(just, F.lit(True)).when(F.col("statement_sent_at") < m, F.lit(False)).otherwise(
        F.col("statement_sent"))
    new_at = F.when(just, ts_literal(as_of)).otherwise(F.col("statement_sent_at"))
    return df.select(
        "member_id", new_flag.alias("new_sent"), new_at.alias("new_at"),
        (~new_flag.eqNullSafe(F.col("statement_sent")) | ~new_at.eqNullSafe(F.col("statement_sent_at")))
        .alias("changed"),
    ).select("member_id", F.col("new_sent").alias("statement_sent"), F.col("new_at").alias("statement_sent_at"),
             "changed")


def account_detail(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per member: rounded debt, sessions booked, and last month's sessions as credit use or valued charges."""
    p, m = bounds(as_of)
    ses = price_of(t, cfg.session_code)
    sesv = price_of(t, cfg.virtual_session_code)
    debit = t.charges.groupBy("member_id").agg(F.sum("amount").alias("c"))
    paid = t.payments.groupBy("member_id").agg(F.sum("amount").alias("p"))
    month = (F.col("starts_at") > p) & (F.col("starts_at") <= m)
    booked = t.trainings.groupBy("member_id").agg(
        F.count("*").alias("booked"),
        F.count_if(month).alias("month_sessions"),
        F.count_if(month & ~F.col("virtual")).alias("in_person"),
        F.count_if(month & F.col("virtual")).alias("virtual"),
    )
    bought = session_units(t, cfg=cfg).groupBy("member_id").agg(F.sum("units").alias("bought"))
    df = (t.members.select("member_id", "prepaid", "session_price")
          .join(debit, "member_id", "left").join(paid, "member_id", "left")
          .join(booked, "member_id", "left").join(bought, "member_id", "left"))
    prepaid = F.coalesce(F.col("prepaid"), F.lit(False))
    paid_r = round_pesos(_zero("p"))
    in_person_price = F.coalesce(F.col("session_price"), round_pesos(_money_lit(ses)))

    def pre(c: Column) -> Column:
        return F.when(prepaid, c)

    def post(c: Column) -> Column:
        return F.when(~prepaid, c)

    return df.select(
        "member_id",
        paid_r.alias("paid"),
        (round_pesos(_zero("c")) - paid_r).cast(MONEY).alias("debt"),
        _zero("booked").cast("long").alias("booked"),
        pre(_zero("bought")).cast("long").alias("bought"),
        pre(_zero("bought") - _zero("booked")).cast("long").alias("remaining"),
        pre(_zero("month_sessions")).cast("long").alias("month_sessions"),
        post(_zero("in_person")).cast("long").alias("in_person"),
        post(_zero("virtual")).cast("long").alias("virtual"),
        post(_zero("in_person") * in_person_price).cast(MONEY).alias("in_person_value"),
        post(_zero("virtual") * round_pesos(_money_lit(sesv))).cast(MONEY).alias("virtual_value"),
    )


def monthly_ledger(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per member and calendar month with activity: charged, paid and the running balance at month end."""
    def month(c: str) -> Column:
        return F.make_date(F.year(c), F.month(c), F.lit(1))

    charged = (_dated_charges(t, cfg).filter(F.col("ts").isNotNull())
               .select("member_id", month("ts").alias("month"), F.col("amount").alias("charged"),
                       F.lit(None).cast(MONEY).alias("paid")))
    paid = (_dated_payments(t, cfg).filter(F.col("ts").isNotNull())
            .select("member_id", month("ts").alias("month"), F.lit(None).cast(MONEY).alias("charged"),
                    F.col("amount").alias("paid")))
    # summed before the join, so that the walk-in account comes to it as one row a month
    per_month = (
        charged.unionByName(paid).groupBy("member_id", "month")
        .agg(F.coalesce(F.sum("charged"), F.lit(0)).cast(MONEY).alias("charged"),
             F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid"))
        .join(t.members.select("member_id"), "member_id", "left_semi")
    )
    running = Window.partitionBy("member_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("balance", F.sum(F.col("charged") - F.col("paid")).over(running).cast(MONEY))
