"""Interval (as-of) joins against the type-2 price histories.

Each product or plan version is valid from ``valid_from`` to ``valid_to``; an open version (``valid_to`` NULL) runs
to the run time ``as_of``. A sale matches the versions whose interval holds its time. The histories are catalogs
(a few versions per code), so the join broadcasts them after the size check and runs as a hash join on the code
with the interval as a residual condition: no shuffle of the sales, and a hot product costs nothing extra. Histories
that are too large for that are laid out by week, and the join is by code and week, so that the sales of a popular
product are spread over its history.

Two interval rules exist. Profitability uses closed intervals to the second, so a sale at the instant of a price
change matches both versions. Statements cut times to the minute and use open intervals, so such a sale matches
neither. Both are kept because the reports differ on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.dates import epoch_seconds, minute_floor, parse_text_timestamp, ts_literal
from repsheet.sources.tables import Tables


def _versions(t: Tables, table: str, code_col: str, as_of: dt.datetime, cfg: StudioConfig,
              extra: tuple[str, ...]) -> DataFrame:
    df = getattr(t, table)
    valid_to = F.when(F.col("valid_to").isNull(), ts_literal(as_of)).otherwise(
        parse_text_timestamp("valid_to", cfg.time_zone))
    out = df.select(
        F.col(code_col).alias("v_code"), F.col("price").alias("v_price"), *extra,
        parse_text_timestamp("valid_from", cfg.time_zone).alias("v_from"), valid_to.alias("v_to"),
    )
    if t.is_small(table):
        return F.broadcast(out)
    weeks = F.sequence(_week("v_from"), _week("v_to"))
    return out.filter(F.col("v_from") <= F.col("v_to")).withColumn("v_week", F.explode(weeks))


def _week(at: str) -> Column:
    return F.floor(epoch_seconds(at) / (7 * 86_400))


def product_versions(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Product history as (v_code, v_price, v_from, v_to), marked for broadcast if it is small."""
    return _versions(t, "product_versions", "product_code", as_of, cfg, ())


def pack_versions(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Plan history as (v_code, v_price, v_from, v_to), marked for broadcast if it is small."""
    return _versions(t, "pack_versions", "pack_code", as_of, cfg, ())


def closed_match(at: Column) -> Column:
    """valid_from <= at <= valid_to, to the second."""
    return (F.col("v_from") <= at) & (at <= F.col("v_to"))


def open_minute_match(at: Column) -> Column:
    """valid_from < at < valid_to with every time cut to the minute."""
    at_min = minute_floor(at)
    return (minute_floor("v_from") < at_min) & (at_min < minute_floor("v_to"))


def at_versions(lines: DataFrame, versions: DataFrame, code: str, at: str, rule: str = "closed") -> DataFrame:
    """Pair each line with every version of ``code`` valid at ``at``; adds v_price (and the version columns)."""
    cond = closed_match(F.col(at)) if rule == "closed" else open_minute_match(F.col(at))
    cond = (F.col(code) == F.col("v_code")) & cond
    if "v_week" in versions.columns:
        return lines.join(versions, cond & (_week(at) == F.col("v_week"))).drop("v_week")
    return lines.join(versions, cond)
