"""Product profitability at historical prices.

Revenue of a product has two sources: direct product lines valued at the price valid when the charge was made, and
its share of bundle sales. A bundle sale is spread over its components in proportion to their historical value:
the discount ratio of a (charge, bundle) is the bundle's current price over the sum of its components' historical
values, and each component earns ratio x quantities x its historical price. Purchase spend is cost times units
bought over the product's price history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.dates import parse_text_timestamp
from repsheet.operators.intervals import at_versions, product_versions
from repsheet.operators.lines import pack_components, pack_lines, product_lines
from repsheet.sources.tables import Tables


def _dated_charges(t: Tables, cfg: StudioConfig) -> DataFrame:
    return t.charges.withColumn("sold_ts", parse_text_timestamp("sold_at", cfg.time_zone)).filter(
        F.col("sold_ts").isNotNull())


def direct_revenue(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per product: qty x version price over distinct (charge, product, qty, version price) tuples."""
    known = t.small("products", t.products.select(F.col("product_code").alias("code")))
    lines = product_lines(_dated_charges(t, cfg), "sold_ts").join(known, "code", "left_semi")
    priced = at_versions(lines, product_versions(t, as_of, cfg), "code", "sold_ts")
    tuples = (
        priced.filter(F.col("qty").isNotNull() & F.col("v_price").isNotNull())
        .select("charge_id", F.col("code").alias("product_code"), "qty", "v_price")
        .distinct()
    )
    return tuples.groupBy("product_code").agg(
        F.sum(F.col("qty") * F.col("v_price")).cast("decimal(18,2)").alias("direct"))


def _component_terms(t: Tables, as_of: dt.datetime, cfg: StudioConfig) -> DataFrame:
    """One row per (pack line, component row, matching component version) of a known bundle."""
    known_packs = t.small("packs", t.packs.select(F.col("pack_code").alias("code"), F.col("price").alias("pack_price")))
    lines = (
        pack_lines(_dated_charges(t, cfg), "sold_ts")
        .withColumnRenamed("qty", "line_qty")
        .join(known_packs, "code")
    )
    comps = pack_components(t)
    expanded = lines.join(comps, F.col("code") == comps.pack_code).drop("pack_code")
    return at_versions(expanded, product_versions(t, as_of, cfg), "component_code", "sold_ts").filter(
        F.col("component_qty").isNotNull() & F.col("v_price").isNotNull())


def pack_discount_ratio(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per (charge, bundle): divisor = sum of component qty x historical price; ratio = current price / divisor."""
    terms = _component_terms(t, as_of, cfg)
    return (
        terms.groupBy("charge_id", F.col("code").alias("pack_code"))
        .agg(F.sum(F.col("component_qty") * F.col("v_price")).cast("decimal(18,2)").alias("divisor"),
             F.first("pack_price").alias("pack_price"))
        .withColumn("ratio", F.when(F.col("divisor") != 0,
                                    F.col("pack_price").cast("double") / F.col("divisor").cast("double")))
        .select("charge_id", "pack_code", "divisor", "ratio")
    )


def allocated_revenue(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per product: sum of ratio x line qty x component qty x historical price over bundle sales.

    The ratio's divisor is a window sum over the terms of the same (charge, bundle), so the charges are read
    once and no aggregate is joined back.
    """
    terms = _component_terms(t, as_of, cfg)
    pair = Window.partitionBy("charge_id", "code")
    divisor = F.sum(F.col("component_qty") * F.col("v_price")).over(pair).cast("decimal(18,2)")
    ratio = F.when(F.col("_divisor") != 0, F.col("pack_price").cast("double") / F.col("_divisor").cast("double"))
    known = t.small("products", t.products.select(F.col("product_code").alias("component_code")))
    value = (F.col("_ratio") * F.col("line_qty").cast("double") * F.col("component_qty").cast("double")
             * F.col("v_price").cast("double"))
    return (
        terms.withColumn("_divisor", divisor).withColumn("_ratio", ratio)
        .join(known, "component_code", "left_semi")
        .filter(value.isNotNull())
        .groupBy(F.col("component_code").alias("product_code"))
        .agg(F.sum(value).alias("allocated"))
    )


def purchase_cost(t: Tables) -> DataFrame:
    """Per product with history: spend = sum of cost x stock_in over every version row (NULL terms add 0)."""
    known = t.products.select("product_code")
    return (
        t.product_versions.join(known, "product_code", "left_semi")
        .groupBy("product_code")
        .agg(F.coalesce(F.sum(F.col("cost") * F.col("stock_in")), F.lit(0)).cast("decimal(18,2)").alias("spend"))
    )


def units_sold(t: Tables) -> DataFrame:
    """Per code: direct units, units inside bundles, and units (equal sides count once)."""
    direct = (
        product_lines(t.charges).filter(F.col("qty").isNotNull() & F.col("code").isNotNull())
        .groupBy(F.col("code").alias("product_code")).agg(F.sum("qty").cast("long").alias("direct"))
    )
    comps = pack_components(t)
    in_packs = (
        pack_lines(t.charges).join(comps, F.col("code") == comps.pack_code)
        .filter(F.col("qty").isNotNull() & F.col("component_qty").isNotNull() & F.col("component_code").isNotNull())
        .groupBy(F.col("component_code").alias("product_code"))
        .agg(F.sum(F.col("qty") * F.col("component_qty")).cast("long").alias("in_packs"))
    )
    both = direct.join(in_packs, "product_code", "full")
    units = F.when(F.col("direct").isNotNull() & F.col("in_packs").isNotNull() & (F.col("direct") == F.col("in_packs")),
                   F.col("direct")).otherwise(F.coalesce("direct", F.lit(0)) + F.coalesce("in_packs", F.lit(0)))
    return both.select("product_code", "direct", "in_packs", units.cast("long").alias("units"))


def product_profitability(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per product with price history: stock, prices, units, revenue, spend and profit."""
    with_history = t.products.join(t.product_versions.select("product_code"), "product_code", "left_semi")
    spend = t.product_versions.groupBy("product_code").agg(
        F.coalesce(F.sum(F.col("cost") * F.col("stock_in")), F.lit(0)).alias("spend_raw"))
    direct = direct_revenue(t, as_of, cfg)
    allocated = allocated_revenue(t, as_of, cfg)
    units = units_sold(t).select("product_code", "units")
    df = (
        with_history.join(spend, "product_code", "left")
        .join(direct, "product_code", "left")
        .join(allocated, "product_code", "left")
        .join(units, "product_code", "left")
    )
    d, a = F.col("direct"), F.col("allocated")
    neither = d.isNull() & a.isNull()
    same = d.isNotNull() & a.isNotNull() & (d.cast("double") == a)
    earned = (F.when(a.isNull(), d.cast("double")).when(d.isNull(), a).when(same, d.cast("double"))
              .otherwise(d.cast("double") + a))
    exact = d.isNotNull() & (a.isNull() | same)
    revenue = (F.when(neither, F.lit(0)).when(exact, F.round(d, 2)).otherwise(F.round(earned, 2)))
    profit = (F.when(neither, F.lit(2))
              .when(exact, F.round(d - F.col("spend_raw"), 0))
              .otherwise(F.round(earned - F.col("spend_raw").cast("double"), 0)))
    return df.select(
        "product_code", "name", "stock", "price", "cost",
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        revenue.cast("decimal(18,2)").alias("revenue"),
        F.round("spend_raw", 2).cast("decimal(18,2)").alias("spend"),
        profit.cast("decimal(18,2)").alias("profit"),
    )
