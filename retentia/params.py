"""Parameters shared by every job, so each result can be reproduced."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RetentionParams:
    """Reference date, calendar range and label choices of a build.

    as_of stands in for "today": open intervals run to it and the active flags
    are judged on it. The calendar (spine) bounds the customer-day fact.
    """

    as_of: dt.date = dt.date(2024, 8, 16)
    spine_start: dt.date = dt.date(2019, 1, 1)
    spine_end: dt.date = dt.date(2024, 12, 31)
    # Countries shown in segment analyses, and countries accepted as clean.
    focus_countries: tuple[str, ...] = ("Brazil", "United Kingdom")
    accepted_countries: tuple[str, ...] = ("Brazil", "United Kingdom")
    unknown_label: str = "Unknown"

    def with_as_of(self, as_of: dt.date) -> "RetentionParams":
        return replace(self, as_of=as_of)


DEFAULT = RetentionParams()
# End of the feed delivery window: the reference date after feed merges.
FEED_AS_OF = dt.date(2024, 9, 30)
FEED_PARAMS = RetentionParams(as_of=FEED_AS_OF)
