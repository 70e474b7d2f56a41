"""Batch table maintenance: record validation, member upserts and deletions, payment posting, product and bundle
changes with type-2 histories, and typed ingest of the raw tables.

Every operator returns new DataFrames (an outcome table plus the changed tables); nothing is updated in place.
Writers put the changed tables in a new folder, so an input is never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.dates import parse_text_timestamp, ts_literal
from repsheet.sources.schemas import KEYS, RAW_SCHEMAS, TEXT_DATE_COLUMNS
from repsheet.sources.tables import Tables

COACH_REQUIRED = ["name", "email", "address", "phone", "coach_id"]
PRODUCT_REQUIRED = ["name", "product_code", "description", "stock", "price", "cost"]
MEMBER_REQUIRED = ["member_id", "name", "email", "phone", "address", "birth_date"]


def _missing(df: DataFrame, fields: list[str], zero_is_missing: bool) -> Column:
    """Array of the names of ``fields`` that are NULL, empty text or (optionally) numeric 0, in order."""
    checks = []
    for f in fields:
        dtype = df.schema[f].dataType.typeName()
        if dtype == "string":
            miss = F.col(f).isNull() | (F.col(f) == "")
        elif zero_is_missing:
            miss = F.col(f).isNull() | (F.col(f) == 0)
        else:
            miss = F.col(f).isNull()
        checks.append(F.when(miss, F.lit(f)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_records(t: Tables) -> DataFrame:
    """Coach and product records missing required fields (NULL, empty text or 0; blank text is present)."""
    coaches = t.coaches.select(F.lit("coach").alias("entity"), F.col("coach_id").alias("record_key"),
                               _missing(t.coaches, COACH_REQUIRED, True).alias("missing"))
    products = t.products.select(F.lit("product").alias("entity"), F.col("product_code").alias("record_key"),
                                 _missing(t.products, PRODUCT_REQUIRED, True).alias("missing"))
    return coaches.unionByName(products).filter(F.size("missing") > 0)


def upsert_members(target: DataFrame, batch: DataFrame, order: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of member records: valid rows insert or overwrite by member_id, invalid rows change nothing.

    Returns (outcomes: member_id, outcome, missing; merged members table). Outcomes are 'updated', 'inserted',
    'kept' (invalid, key exists) and 'rejected' (invalid, new key). Of several valid records for a key, the last one in
    ``order``, a column of the batch, is stored, and the others are 'replaced'; without ``order``, any one of them is.
    """
    checked = batch.withColumn("missing", _missing(batch, MEMBER_REQUIRED, False))
    valid = F.size("missing") == 0
    rank = [F.col(order).desc()] if order else []
    latest = Window.partitionBy("member_id", valid).orderBy(*rank, F.xxhash64(*target.columns))
    checked = checked.withColumn("_last", F.row_number().over(latest) == 1)
    keys = target.select("member_id", F.lit(True).alias("_exists"))
    outcomes = checked.join(keys, "member_id", "left").select(
        "member_id",
        F.when(valid & ~F.col("_last"), "replaced").when(valid, F.when(F.col("_exists"), "updated").otherwise("inserted"))
        .otherwise(F.when(F.col("_exists"), "kept").otherwise("rejected")).alias("outcome"),
        "missing")
    stored = checked.filter(valid & F.col("_last")).select(target.columns)
    merged = stored.unionByName(target.join(stored.select("member_id"), "member_id", "left_anti"))
    return outcomes, merged


def delete_members(t: Tables, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete members by key (exact match). Returns (member_id, removed, name per distinct key; remaining members).

    Charges, payments and sessions of deleted members stay as they are.
    """
    wanted = keys.select("member_id").filter(F.col("member_id").isNotNull()).distinct()
    hit = t.members.select("member_id", "name", F.lit(True).alias("removed"))
    outcomes = wanted.join(hit, "member_id", "left").select(
        "member_id", F.coalesce("removed", F.lit(False)).alias("removed"), "name")
    return outcomes, t.members.join(wanted, "member_id", "left_anti")


# Table and key column of each kind of record that the desk deletes by key.
DELETABLE = {"coach": ("coaches", "coach_id"), "product": ("products", "product_code"), "pack": ("packs", "pack_code"),
             "payment": ("payments", "payment_id"), "session": ("trainings", "training_id")}


def delete_records(t: Tables, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete records by ``keys`` (entity, record_key as text); keys compare exactly and nothing cascades.

    Returns (entity, record_key, removed per distinct key; the remaining rows per table).
    """
    wanted = keys.filter(F.col("record_key").isNotNull()).select("entity", "record_key").distinct()
    held, remaining = None, {}
    for entity, (name, key) in DELETABLE.items():
        table = getattr(t, name).withColumn("record_key", F.col(key).cast("string"))
        gone = wanted.filter(F.col("entity") == entity).select("record_key")
        remaining[name] = table.join(gone, "record_key", "left_anti").drop("record_key")
        present = table.join(gone, "record_key", "left_semi").select(
            F.lit(entity).alias("entity"), "record_key", F.lit(True).alias("removed")).distinct()
        held = present if held is None else held.unionByName(present)
    outcomes = wanted.join(held, ["entity", "record_key"], "left").withColumn(
        "removed", F.coalesce("removed", F.lit(False)))
    return outcomes, remaining


def upsert_team(t: Tables, coaches: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create and edit coaches and desk users (one request per key); invalid requests change nothing.

    A coach edit replaces the record and also needs a colour; an edit of a desk user replaces the email only. Returns
    (entity, record_key, outcome, missing, and email and role as stored afterwards; merged coaches; merged staff).
    """
    def judged(batch: DataFrame, stored: DataFrame, key: str, new: list[str], edit: list[str]) -> DataFrame:
        known = stored.select(key, F.struct(*stored.columns).alias("stored"))
        out = batch.join(known, key, "left")
        exists = F.col("stored").isNotNull()
        out = out.withColumn("missing", F.when(exists, _missing(batch, edit, False)).otherwise(_missing(batch, new, False)))
        valid = F.size("missing") == 0
        return out.withColumn("outcome", F.when(valid & exists, "updated").when(valid, "inserted")
                              .when(exists, "kept").otherwise("rejected"))

    fields = ["name", "email", "address", "phone"]
    c = judged(coaches, t.coaches, "coach_id", fields, [*fields, "color"])
    s = judged(staff, t.staff, "username", ["username", "email"], ["username", "email"])
    valid = F.col("outcome").isin("updated", "inserted")
    email = F.when(valid, F.col("email")).otherwise(F.col("stored.email"))
    role = F.coalesce("stored.role", F.when(F.col("outcome") == "inserted", F.col("role")))
    outcomes = c.select(F.lit("coach").alias("entity"), F.col("coach_id").alias("record_key"), "outcome", "missing",
                        email.alias("email"), F.lit(None).cast("string").alias("role")).unionByName(
        s.select(F.lit("staff").alias("entity"), F.col("username").alias("record_key"), "outcome", "missing",
                 email.alias("email"), role.alias("role")))
    new_coaches = c.filter(valid).select(t.coaches.columns)
    new_staff = s.filter(valid).select("username", "email", role.alias("role"))
    return (outcomes,
            t.coaches.join(new_coaches.select("coach_id"), "coach_id", "left_anti").unionByName(new_coaches),
            t.staff.join(new_staff.select("username"), "username", "left_anti").unionByName(new_staff))


def post_payments(t: Tables, batch: DataFrame, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> tuple[
        DataFrame, DataFrame]:
    """Post desk payments; a missing or empty date becomes ``as_of`` cut to the minute. Nothing is rejected.

    Returns (outcomes with paid_at_text, parsed paid_at and defaulted flag; the batch as rows of payments).
    """
    sent = F.col("paid_at").isNotNull() & (F.col("paid_at") != "")
    text = F.when(sent, F.col("paid_at")).otherwise(F.lit(as_of.strftime("%Y-%m-%d %H:%M")))
    posted = batch.withColumn("paid_at_text", text).withColumn("defaulted", ~sent)
    outcomes = posted.select("payment_id", "member_id", "amount", "paid_at_text",
                             parse_text_timestamp("paid_at_text", cfg.time_zone).alias("paid_at"), "defaulted",
                             "method")
    return outcomes, posted.select(
        "payment_id", "member_id", "amount", F.col("paid_at_text").alias("paid_at"), "username", "method")


def split_changes(changes: DataFrame, code: str) -> tuple[DataFrame, DataFrame]:
    """Split catalog changes into those that can be applied and the others, which get a ``reason``.

    A change needs the record's ``code``, a date (``changed_at``) and a ``name``. Every row is in exactly one of both.
    """
    reason = F.when(F.col(code).isNull(), "no code").when(F.col("changed_at").isNull(), "no date").when(
        F.col("name").isNull(), "no name")
    return changes.filter(reason.isNull()), changes.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _history_rows(changes: DataFrame, code: str, value_cols: list[str]) -> DataFrame:
    """Type-2 versions from ordered changes: each change opens a version that the next change of the code closes."""
    nxt = Window.partitionBy(code).orderBy("changed_at", "seq")
    return changes.withColumn("valid_to", F.lead("changed_at").over(nxt)).select(
        code, *value_cols, F.date_format("changed_at", "yyyy/MM/dd HH:mm:ss").alias("valid_from"),
        F.date_format("valid_to", "yyyy/MM/dd HH:mm:ss").alias("valid_to"))


def apply_product_changes(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply product creations, edits and restocks in (changed_at, seq) order.

    ``changes``: product_code, name, description, stock, price, cost, enabled, restock (NULL for an edit),
    changed_at (timestamp), seq. A restock adds ``restock`` units and records them as bought; any other change
    sets the stock and records all of it as bought (so it counts again in purchase spend). Each change closes the
    code's open version and opens a new one. Returns (products, product_versions).
    """
    w = Window.partitionBy("product_code").orderBy("changed_at", "seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    c = changes.withColumn("is_restock", F.col("restock").isNotNull())
    # stock after each change: the last overwrite plus the restocks since it
    c = c.withColumn("_epoch", F.sum(F.when(~F.col("is_restock"), 1).otherwise(0)).over(upto))
    base = t.products.select("product_code", F.col("stock").alias("_stock0"))
    c = c.join(base, "product_code", "left")
    since = Window.partitionBy("product_code", "_epoch").orderBy("changed_at", "seq").rowsBetween(
        Window.unboundedPreceding, 0)
    anchor = F.first(F.when(~F.col("is_restock"), F.col("stock")), ignorenulls=True).over(since)
    start = F.when(F.col("_epoch") == 0, F.coalesce("_stock0", F.lit(0))).otherwise(anchor)
    c = c.withColumn("stock_after", start + F.sum(F.coalesce("restock", F.lit(0))).over(since)).withColumn(
        "stock_in", F.when(F.col("is_restock"), F.col("restock")).otherwise(F.col("stock")))
    # close the open versions of changed codes at their first change, then append the new versions
    first_change = changes.groupBy("product_code").agg(F.min("changed_at").alias("_first"))
    old = t.product_versions.join(first_change, "product_code", "left").withColumn(
        "valid_to", F.when(F.col("valid_to").isNull() & F.col("_first").isNotNull(),
                           F.date_format("_first", "yyyy/MM/dd HH:mm:ss")).otherwise(F.col("valid_to"))).drop(
        "_first")
    new_versions = _history_rows(c, "product_code", ["stock_in", "cost", "price"])
    versions = old.unionByName(new_versions)
    last = c.withColumn("_rn", F.row_number().over(w.orderBy(F.col("changed_at").desc(), F.col("seq").desc()))) \
        .filter("_rn = 1").select("product_code", "name", "description", F.col("stock_after").alias("stock"),
                                  "price", "cost", "enabled")
    products = t.products.join(last.select("product_code"), "product_code", "left_anti").unionByName(last)
    return products, versions


def apply_pack_changes(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply bundle creations and edits in (changed_at, seq) order.

    ``changes``: pack_code, name, price, items (array of (code, qty); used on creation), changed_at, seq. A
    creation writes the bundle, its components and a first price version; an edit changes name and price only and
    always opens a new version. Returns (packs, pack_items, pack_versions).
    """
    w = Window.partitionBy("pack_code").orderBy("changed_at", "seq")
    existing = t.packs.select("pack_code", F.lit(True).alias("_known"))
    c = changes.join(existing, "pack_code", "left").withColumn("_n", F.row_number().over(w))
    creations = c.filter(F.col("_known").isNull() & (F.col("_n") == 1))
    items = creations.select("pack_code", F.explode_outer("items").alias("i")).filter(F.col("i").isNotNull()).select(
        "pack_code", F.col("i.code").alias("product_code"), F.col("i.qty").alias("qty"))
    first_change = changes.groupBy("pack_code").agg(F.min("changed_at").alias("_first"))
    old = t.pack_versions.join(first_change, "pack_code", "left").withColumn(
        "valid_to", F.when(F.col("valid_to").isNull() & F.col("_first").isNotNull(),
                           F.date_format("_first", "yyyy/MM/dd HH:mm:ss")).otherwise(F.col("valid_to"))).drop("_first")
    versions = old.unionByName(_history_rows(c, "pack_code", ["price"]))
    last = c.withColumn("_rn", F.row_number().over(w.orderBy(F.col("changed_at").desc(), F.col("seq").desc()))) \
        .filter("_rn = 1").select("pack_code", "name", "price")
    packs = t.packs.join(last.select("pack_code"), "pack_code", "left_anti").unionByName(last)
    return packs, t.pack_items.unionByName(items), versions


def typed_tables(t: Tables, cfg: StudioConfig = DEFAULT) -> dict[str, DataFrame]:
    """Every table with each text date column joined by its parsed value (``<column>_ts``); all rows kept."""
    out = {}
    for name in t.names():
        df = getattr(t, name)
        for col in TEXT_DATE_COLUMNS.get(name, ()):
            df = df.withColumn(f"{col}_ts", parse_text_timestamp(col, cfg.time_zone))
        out[name] = df
    return out


def parse_counts(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per text date column: rows, null_rows, parsed_rows, rejected_rows (one aggregate per table)."""
    parts = []
    for name, cols in TEXT_DATE_COLUMNS.items():
        df = getattr(t, name)
        aggs = [F.count("*").alias("rows")]
        for col in cols:
            parsed = parse_text_timestamp(col, cfg.time_zone)
            aggs += [F.count_if(F.col(col).isNull()).alias(f"{col}__null"),
                     F.count_if(parsed.isNotNull()).alias(f"{col}__parsed"),
                     F.count_if(F.col(col).isNotNull() & parsed.isNull()).alias(f"{col}__rejected")]
        counted = df.agg(*aggs)
        for col in cols:
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "rows",
                                        F.col(f"{col}__null").alias("null_rows"),
                                        F.col(f"{col}__parsed").alias("parsed_rows"),
                                        F.col(f"{col}__rejected").alias("rejected_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Tables whose rows need a date to be usable: a NULL date sends them to quarantine too.
DATE_REQUIRED = {"charges", "payments", "calendar_rows"}


def quarantine(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Rows with a rejected text date, plus dated facts whose date is missing: table, key, column, reason."""
    parts = []
    for name, cols in TEXT_DATE_COLUMNS.items():
        df = getattr(t, name)
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in KEYS[name]])
        for col in cols:
            parsed = parse_text_timestamp(col, cfg.time_zone)
            reason = F.when(F.col(col).isNotNull() & parsed.isNull(), "rejected")
            if name in DATE_REQUIRED:
                reason = reason.when(F.col(col).isNull(), "missing")
            parts.append(df.select(F.lit(name).alias("table_name"), key.alias("record_key"),
                                   F.lit(col).alias("column_name"), F.col(col).alias("raw"), reason.alias("reason"))
                         .filter(F.col("reason").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
