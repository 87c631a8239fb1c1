"""Column functions for interaction events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankfold.config import EVENT_FLAGS, KNOWN_EVENT_TYPES, RELEVANCE_GRADES

# ISO-8601 date-time with seconds, optional fraction and the UTC designator.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:00)\z"


def parse_utc_instant(text: Column) -> Column:
    """The instant named by ISO-8601 text, or null when it is not a real one.

    The pattern check rejects partial dates and free text; the cast then rejects
    impossible calendar values such as 30 February or minute 61.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def type_flag(event_type: Column, wanted: str) -> Column:
    """1 when the type is exactly ``wanted`` (case-sensitive, untrimmed), else 0."""
    return F.when(event_type == F.lit(wanted), F.lit(1)).otherwise(F.lit(0))


def flag_columns(event_type: Column) -> dict[str, Column]:
    return {name: type_flag(event_type, wanted) for name, wanted in EVENT_FLAGS}


def relevance_grade(event_type: Column) -> Column:
    """Grade of one interaction: purchase 3, like 2, view 1, anything else 0."""
    expr = F.lit(0)
    for wanted, grade in reversed(RELEVANCE_GRADES):
        expr = F.when(event_type == F.lit(wanted), F.lit(grade)).otherwise(expr)
    return expr


def is_known_type(event_type: Column) -> Column:
    return F.coalesce(event_type.isin(*KNOWN_EVENT_TYPES), F.lit(False))
