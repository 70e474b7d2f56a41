"""Explicit schemas of the studio's twelve raw tables.

Tables are read with these schemas, never inferred, so a file with a drifted column fails at read time instead of
silently changing types. Money is ``decimal(18,2)``; native timestamps are local wall-clock time without a zone;
dates the desk typed by hand stay text (see ``TEXT_DATE_COLUMNS``) and are parsed by ``repsheet.functions.dates``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()

LINE = T.StructType([T.StructField("code", T.StringType()), T.StructField("qty", T.LongType())])
LINES = T.ArrayType(LINE)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, B = T.StringType(), T.LongType(), T.BooleanType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("member_id", S), ("name", S), ("email", S), ("phone", S), ("address", S), ("birth_date", S),
        ("prepaid", B), ("session_price", MONEY), ("enabled", B), ("statement_sent", B),
        ("statement_sent_at", TS), ("last_notice_at", TS),
    ),
    "coaches": _schema(("coach_id", S), ("name", S), ("email", S), ("phone", S), ("address", S), ("color", S)),
    "staff": _schema(("username", S), ("email", S), ("role", S)),
    "products": _schema(
        ("product_code", S), ("name", S), ("description", S), ("stock", L), ("price", MONEY), ("cost", MONEY),
        ("enabled", B),
    ),
    "product_versions": _schema(
        ("product_code", S), ("stock_in", L), ("cost", MONEY), ("price", MONEY), ("valid_from", S), ("valid_to", S),
    ),
    "packs": _schema(("pack_code", S), ("name", S), ("price", MONEY)),
    "pack_items": _schema(("pack_code", S), ("product_code", S), ("qty", L)),
    "pack_versions": _schema(("pack_code", S), ("price", MONEY), ("valid_from", S), ("valid_to", S)),
    "charges": _schema(
        ("charge_id", L), ("member_id", S), ("sold_at", S), ("amount", MONEY), ("username", S), ("training_id", L),
        ("products", LINES), ("packs", LINES),
    ),
    "payments": _schema(
        ("payment_id", L), ("member_id", S), ("amount", MONEY), ("paid_at", S), ("username", S), ("method", S),
    ),
    "trainings": _schema(
        ("training_id", L), ("coach_id", S), ("member_id", S), ("starts_at", TS), ("attended", B), ("virtual", B),
    ),
    "calendar_rows": _schema(
        ("batch_id", L), ("seq", L), ("trainer_text", S), ("client_text", S), ("starts_at", S), ("attended", B),
        ("username", S),
    ),
}

# Key columns of each table (the calendar rows are keyed by their position in the import).
KEYS: dict[str, tuple[str, ...]] = {
    "members": ("member_id",),
    "coaches": ("coach_id",),
    "staff": ("username",),
    "products": ("product_code",),
    "product_versions": ("product_code", "valid_from"),
    "packs": ("pack_code",),
    "pack_items": ("pack_code", "product_code"),
    "pack_versions": ("pack_code", "valid_from"),
    "charges": ("charge_id",),
    "payments": ("payment_id",),
    "trainings": ("training_id",),
    "calendar_rows": ("batch_id", "seq"),
}

# Columns that hold dates typed as free text.
TEXT_DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "members": ("birth_date",),
    "charges": ("sold_at",),
    "payments": ("paid_at",),
    "product_versions": ("valid_from", "valid_to"),
    "pack_versions": ("valid_from", "valid_to"),
    "calendar_rows": ("starts_at",),
}

# Tables that stay small as the business grows (catalogs); joins may broadcast them after a size check.
CATALOG_TABLES = ("coaches", "staff", "products", "product_versions", "packs", "pack_items", "pack_versions")
