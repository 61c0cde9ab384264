"""Column expressions shared by the operators (all JVM-side built-ins)."""

from dailybars.functions.numeric import (
    is_missing, percent_change, round_half_even,
)
from dailybars.functions.dates import (
    calendar_days, parse_utc_timestamp, utc_date, week_start,
)

__all__ = [
    "is_missing", "percent_change", "round_half_even",
    "calendar_days", "parse_utc_timestamp", "utc_date", "week_start",
]
