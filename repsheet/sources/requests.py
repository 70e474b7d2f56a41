"""Sale requests as the desk's forms send them: JSON objects with nested, ordered lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig

_LINES = "array<struct<codigo: string, cantidad: bigint>>"
SALE_REQUEST_SCHEMA = (f"id bigint, cliente string, fecha string, valor decimal(18,2), productos {_LINES}, "
                       f"paquetes {_LINES}")


def read_sale_requests(spark: SparkSession, path: str, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Read sale requests (JSON lines) below ``path``, ready for registration.

    A missing or empty date becomes ``as_of`` (defaulted). ``lines`` holds the product lines, then the bundle lines, as
    (kind, code, qty) in the order sent. ``has_sessions`` tells sales of sessions, assessments or plans of them.
    """
    raw = spark.read.schema(SALE_REQUEST_SCHEMA).json(path)
    dated = F.coalesce(F.col("fecha") != "", F.lit(False))

    def lines(column: str, kind: str) -> Column:
        return F.coalesce(F.transform(column, lambda l: F.struct(
            F.lit(kind).alias("kind"), l["codigo"].alias("code"), l["cantidad"].alias("qty"))), F.array())

    def holds(code: Column, text: str) -> Column:
        return F.coalesce(F.contains(code, F.lit(text)), F.lit(False))

    def is_session(line: Column) -> Column:
        code = line["code"]
        session = F.when(line["kind"] == "pack", holds(code, cfg.session_marker)).otherwise(
            code.eqNullSafe(F.lit(cfg.session_code)))
        return session | holds(code, cfg.assessment_marker)

    return raw.select(
        F.col("id").alias("charge_id"), F.col("cliente").alias("member_id"), F.col("valor").alias("amount"),
        F.when(dated, F.col("fecha")).otherwise(as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("sold_at_text"),
        (~dated).alias("defaulted"), F.concat(lines("productos", "product"), lines("paquetes", "pack")).alias("lines"),
    ).select("charge_id", "member_id", "amount", "sold_at_text", "defaulted",
             F.exists("lines", is_session).alias("has_sessions"), "lines")
