"""Charge lines and plan composition.

A charge carries two nested lists of lines, ``products`` and ``packs`` (plans and bundles), each an array of
``(code, qty)``. Most reports need them flat; ``posexplode`` keeps each line's 1-based position so the order the
desk entered is never lost. Plans expand into their components through the small ``pack_items`` bridge table,
which joins by broadcast after its size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.codes import is_session_code
from repsheet.sources.tables import Tables


def flatten_lines(charges: DataFrame, *carry: str) -> DataFrame:
    """One row per element of ``products`` (kind 'product') and ``packs`` (kind 'pack').

    Columns: charge_id, ``carry``..., kind, pos (1-based), code, qty. NULL or empty lists give no rows; a NULL
    element gives a row with NULL code and qty.
    """
    keep = ["charge_id", *carry]
    parts = []
    for kind, column in (("product", "products"), ("pack", "packs")):
        parts.append(
            charges.select(*keep, F.posexplode(column).alias("pos0", "line"))
            .select(
                *keep,
                F.lit(kind).alias("kind"),
                (F.col("pos0") + 1).cast("int").alias("pos"),
                F.col("line.code").alias("code"),
                F.col("line.qty").alias("qty"),
            )
        )
    return parts[0].unionByName(parts[1])


def product_lines(charges: DataFrame, *carry: str) -> DataFrame:
    """Product lines only: charge_id, ``carry``..., pos, code, qty."""
    return (
        charges.select("charge_id", *carry, F.posexplode("products").alias("pos0", "line"))
        .select("charge_id", *carry, (F.col("pos0") + 1).cast("int").alias("pos"),
                F.col("line.code").alias("code"), F.col("line.qty").alias("qty"))
    )


def pack_lines(charges: DataFrame, *carry: str) -> DataFrame:
    """Plan and bundle lines only: charge_id, ``carry``..., pos, code, qty."""
    return (
        charges.select("charge_id", *carry, F.posexplode("packs").alias("pos0", "line"))
        .select("charge_id", *carry, (F.col("pos0") + 1).cast("int").alias("pos"),
                F.col("line.code").alias("code"), F.col("line.qty").alias("qty"))
    )


def pack_session_sizes(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Per plan that holds sessions: pack_code, sessions (sum of component qty of session products, NULL as 0)."""
    items = t.pack_items.filter(is_session_code("product_code", cfg))
    sizes = items.groupBy("pack_code").agg(F.sum(F.coalesce("qty", F.lit(0))).cast("long").alias("sessions"))
    return t.small("pack_items", sizes)


def session_units(t: Tables, charges: DataFrame | None = None, carry: tuple[str, ...] = (),
                  cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Sessions bought per charge line: charge_id, member_id, ``carry``..., source ('direct' or 'pack'), units.

    Direct units are the qty of product lines whose code is a session code; plan units are line qty times the
    plan's session components. NULL quantities count 0 and unknown plans add nothing.
    """
    charges = t.charges if charges is None else charges
    keep = ("member_id", *carry)
    direct = (
        product_lines(charges, *keep)
        .filter(is_session_code("code", cfg))
        .select("charge_id", *keep, F.lit("direct").alias("source"),
                F.coalesce("qty", F.lit(0)).cast("long").alias("units"))
    )
    sizes = pack_session_sizes(t, cfg)
    in_packs = (
        pack_lines(charges, *keep)
        .join(sizes, F.col("code") == sizes.pack_code)
        .select("charge_id", *keep, F.lit("pack").alias("source"),
                (F.coalesce("qty", F.lit(0)) * F.col("sessions")).cast("long").alias("units"))
    )
    return direct.unionByName(in_packs)


def pack_components(t: Tables) -> DataFrame:
    """pack_items as (pack_code, component_code, component_qty), marked for broadcast after the size check."""
    return t.small(
        "pack_items",
        t.pack_items.select("pack_code", F.col("product_code").alias("component_code"),
                            F.col("qty").alias("component_qty")),
    )


def expanded_quantities(t: Tables, charges: DataFrame, *carry: str) -> DataFrame:
    """Units of each product moved by charges: charge_id, ``carry``..., product_code, qty.

    Product lines count their own qty; each plan line counts line qty times component qty for every component
    row. Every line counts, repeats included; NULL quantities count 0.
    """
    direct = product_lines(charges, *carry).select(
        "charge_id", *carry, F.col("code").alias("product_code"), F.coalesce("qty", F.lit(0)).alias("qty"))
    comps = pack_components(t)
    via_packs = (
        pack_lines(charges, *carry)
        .join(comps, F.col("code") == comps.pack_code)
        .select("charge_id", *carry, F.col("component_code").alias("product_code"),
                (F.coalesce("qty", F.lit(0)) * F.coalesce("component_qty", F.lit(0))).alias("qty"))
    )
    return direct.unionByName(via_packs)
