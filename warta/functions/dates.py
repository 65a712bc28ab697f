"""Publish-date parsing as pure Spark column expressions.

Three text shapes are read, each as the calendar date written in the text,
never shifted by a zone:

* ISO: ``2026-10-05``, optionally followed by ``T`` or a space and a time of
  day with an optional fraction and zone (``Z``, ``+07:00``, ``+0700``).
* RFC 822 (RSS): ``Mon, 05 Oct 2026 01:27:00 +0700``; the weekday is optional.
* Compact UTC (news search): ``20261004T182700Z``.

Anything else, impossible dates and NULL give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)
# English weekday and month abbreviations, as RFC 822 writes them.
WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
RFC822_SHAPE = (
    rf"^(?:(?:{WEEKDAYS}),\s*)?(\d{{1,2}})\s+({MONTHS})\s+(\d{{4}})"
    r"\s+\d{1,2}:\d{2}(?::\d{2})?\s+(?:[+-]\d{4}|[A-Z]{1,5})$"
)
COMPACT_SHAPE = r"^(\d{8})T\d{6}Z$"

_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (Unicode aware, unlike ``trim``)."""
    return F.regexp_replace(col, _SURROUNDING_SPACE, "")


def parse_published_date(col: Column) -> Column:
    """Calendar date written in a publish-time text, or NULL."""
    text = strip_space(col)
    iso = F.when(
        text.rlike(ISO_SHAPE),
        F.try_to_date(F.regexp_extract(text, ISO_SHAPE, 1), "yyyy-MM-dd"),
    )
    rfc = F.when(
        text.rlike(RFC822_SHAPE),
        F.try_to_date(
            F.concat_ws(
                " ",
                F.regexp_extract(text, RFC822_SHAPE, 1),
                F.regexp_extract(text, RFC822_SHAPE, 2),
                F.regexp_extract(text, RFC822_SHAPE, 3),
            ),
            "d MMM yyyy",
        ),
    )
    compact = F.when(
        text.rlike(COMPACT_SHAPE),
        F.try_to_date(F.regexp_extract(text, COMPACT_SHAPE, 1), "yyyyMMdd"),
    )
    return F.coalesce(iso, rfc, compact)
