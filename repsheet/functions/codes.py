"""Catalog code rules.

A product whose code contains the session marker (``SES`` by default, case-sensitive) is a session product, so
``CLASES-GRUP`` is one and ``ses`` is not. A plan holds sessions when one of its components is a session product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_session_code(c: Column | str, cfg: StudioConfig = DEFAULT) -> Column:
    """True when the code contains the session marker; NULL codes are not session codes."""
    return F.coalesce(F.instr(_col(c), cfg.session_marker) > 0, F.lit(False))


def contains_literal(haystack: Column | str, needle: Column | str) -> Column:
    """Case-sensitive literal substring test; ``%`` and ``_`` are plain characters, empty text matches."""
    return F.instr(_col(haystack), _col(needle)) > 0
