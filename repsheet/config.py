"""Business configuration shared by every operator.

Nothing in the library reads the clock: the run time ``as_of`` is a parameter. ``REPORT_AS_OF`` is the run time
the packaged jobs use when the caller gives none, so that reruns of a report are reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default run time of the packaged jobs (local wall-clock time of the studio).
REPORT_AS_OF = dt.datetime(2025, 7, 15, 12, 0, 0)

# Default period of the ranged reports (inclusive start day, end day at 00:00).
REPORT_RANGE_START = dt.date(2025, 1, 1)
REPORT_RANGE_END = dt.date(2025, 6, 30)


@dataclass(frozen=True)
class StudioConfig:
    """Studio-wide constants.

    time_zone: zone of the studio; texts ending in ``Z`` are UTC and are shifted into it.
    session_code: product code of an in-person session; its price is the default session price.
    virtual_session_code: product code of a virtual session.
    session_marker: a product whose code contains this text is a session product (case-sensitive).
    assessment_marker: a product or plan whose code contains this text is an assessment.
    session_minutes: length of a booked session.
    coach_busy_minutes, member_busy_minutes: how far ahead of a requested start a stored session blocks it.
    calendar_lookback_months: how far back the session calendar starts.
    """

    time_zone: str = "America/Bogota"
    session_code: str = "SES"
    virtual_session_code: str = "SESV"
    session_marker: str = "SES"
    assessment_marker: str = "VAL"
    session_minutes: int = 75
    coach_busy_minutes: int = 59
    member_busy_minutes: int = 74
    calendar_lookback_months: int = 2


DEFAULT = StudioConfig()
