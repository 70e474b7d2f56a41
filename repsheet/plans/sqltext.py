"""Building blocks of the reference SQL that the tests run in DuckDB next to each Spark job.

Each job module keeps its reference SQL as top-level constants named after what they compute; these helpers spell
the shared rules once. The SQL is written independently of the Spark code, so agreement between the two is a real
check of the job.
"""

from __future__ import annotations

# Accepted text date shape in RE2 syntax (no back-references): date, optional time, optional Z.
_SHAPE = (
    r"(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})"
    r"([Tt ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?[Zz]?)?"
)


def text_ts(expr: str) -> str:
    """DuckDB expression: local timestamp of a text date, NULL when NULL or rejected."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    body = f"replace(replace(replace(rtrim(rtrim({t}, 'Z'), 'z'), 'T', ' '), 't', ' '), '/', '-')"
    parsed = f"try_cast(substr({body}, 1, 26) AS TIMESTAMP)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_SHAPE}') THEN "
        f"CASE WHEN {t} ILIKE '%z' THEN (({parsed}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Bogota' "
        f"ELSE {parsed} END END)"
    )


def r0(expr: str) -> str:
    """Round to whole pesos, half away from zero, as decimal(18,2)."""
    return f"CAST(round({expr}, 0) AS DECIMAL(18,2))"


def ts(literal: str) -> str:
    return f"TIMESTAMP '{literal}'"
