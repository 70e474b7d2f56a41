"""Money expressions. Amounts stay ``decimal(18,2)`` end to end; nothing passes through floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repsheet.sources.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def round_pesos(c: Column | str) -> Column:
    """Round to whole pesos, half away from zero, keeping the money type (NULL stays NULL)."""
    return F.round(_col(c), 0).cast(MONEY)


def round_cents(c: Column | str) -> Column:
    """Round to two decimals, half away from zero."""
    return F.round(_col(c), 2).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Sum of amounts, NULLs ignored, 0 when there is none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY)


def format_pesos(c: Column | str) -> Column:
    """Colombian display of an amount: dot as thousands separator, comma for decimals, ``$`` in front."""
    text = F.format_number(_col(c).cast("double"), 0)
    return F.concat(F.lit("$"), F.translate(text, ",", "."))
