"""Calendar and time-of-day expressions. None of them depends on the session's time zone."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from gridlens.schema import Grain


class TimeBand(NamedTuple):
    """An inclusive range of local hours within a day."""

    first_hour: int
    last_hour: int

    @property
    def name(self) -> str:
        return f"h{self.first_hour:02}_{self.last_hour:02}"


# The six time-of-use bands of the regulated tariff.
TARIFF_BANDS = (
    TimeBand(0, 7),
    TimeBand(8, 9),
    TimeBand(10, 13),
    TimeBand(14, 17),
    TimeBand(18, 21),
    TimeBand(22, 23),
)

# The finest resolution of a price series, in seconds.
QUARTER_HOUR = 900

# Expressions over the columns of a price row.
HAS_VALID_TIME = "second_of_day BETWEEN 0 AND 86399"
LOCAL_HOUR = "CAST(second_of_day DIV 3600 AS INT)"

# Nearly every row has one of these offsets, so look up their value in seconds to skip parsing.
_COMMON_UTC_OFFSETS = {"+01:00": 3600, "+02:00": 7200, "+00:00": 0}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_band(second_of_day: str, bands: Sequence[TimeBand] = TARIFF_BANDS) -> str:
    """Map a time of day to its band name. Bands end at exactly hh:59:00, so 07:59:30 matches none and maps to null."""
    cases = " ".join(
        f"WHEN {second_of_day} BETWEEN {band.first_hour * 3600} AND {band.last_hour * 3600 + 59 * 60}"
        f" THEN '{band.name}'"
        for band in bands
    )
    return f"CASE {cases} END"


def month_number(day: str) -> str:
    """Return the month of a date or timestamp as a yyyyMM integer."""
    return f"(year({day}) * 100 + month({day}))"


def parse_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd string as a date; null for any other format or an invalid date."""
    return rf"IF({text} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS DATE), NULL)"


def is_valid_time(text: str) -> str:
    """Check whether a string is a valid time of day in strict HH:mm:ss format."""
    return rf"({text} RLIKE r'\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z')"


def time_in_seconds(text: str, start: int = 1) -> str:
    """Convert the HH:mm:ss substring at position ``start`` to seconds since midnight. The time must be valid."""
    hours, minutes, seconds = (
        f"CAST(substr({text}, {start + offset}, 2) AS INT)" for offset in (0, 3, 6)
    )
    return f"({hours} * 3600 + {minutes} * 60 + {seconds})"


def parse_utc_offset(text: str) -> str:
    """Parse a strict +HH:MM or -HH:MM offset into seconds; null for any other format."""
    common_cases = " ".join(
        f"WHEN {text} = '{offset}' THEN {seconds}"
        for offset, seconds in _COMMON_UTC_OFFSETS.items()
    )
    hours, minutes = (
        f"try_cast(substr({text}, {start}, 2) AS INT)" for start in (2, 5)
    )
    seconds = f"IF(startswith({text}, '-'), -1, 1) * ({hours} * 3600 + {minutes} * 60)"
    return rf"CASE {common_cases} WHEN {text} RLIKE r'\A[+-]\d\d:\d\d\z' THEN {seconds} END"


def epoch_second(day: str, second_of_day: str, utc_offset: str) -> str:
    """Convert a local date and time to Unix epoch seconds; null if the offset is malformed."""
    return f"(unix_date({day}) * 86400L + {second_of_day} - {parse_utc_offset(utc_offset)})"


def epoch_to_utc_timestamp(seconds: str) -> str:
    """Convert Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"({_EPOCH} + {seconds} * INTERVAL '1' SECOND)"


def epoch_minute(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to whole minutes since the epoch."""
    return f"(CAST({timestamp} - {_EPOCH} AS BIGINT) DIV 60)"


def hours_in_day(day: str) -> str:
    """Return the DST-aware day length: 23 on the last Sunday of March, 25 on that of October, otherwise 24."""
    dst_adjustment = f"CASE month({day}) WHEN 3 THEN -1 WHEN 10 THEN 1 ELSE 0 END"
    return f"(24 + IF(weekday({day}) = 6 AND dayofmonth({day}) >= 25, {dst_adjustment}, 0))"


def window_start(day: str, grain: Grain) -> str:
    """Return the first day of the calendar month or year containing ``day``."""
    return f"trunc({day}, '{grain}')"


def window_end(day: str, grain: Grain) -> str:
    """Return the last day of the calendar month or year containing ``day``."""
    return f"last_day({day})" if grain == "month" else f"make_date(year({day}), 12, 31)"


def is_calendar_window(first_day: str, last_day: str, grain: Grain) -> str:
    """Check whether a date range covers exactly one calendar month or year."""
    return f"({first_day} = {window_start(first_day, grain)} AND {last_day} = {window_end(first_day, grain)})"


def request_bounds(first_day: str, last_day: str) -> dict[str, str]:
    """Format a date range as the ``start_text`` and ``end_text`` of a feed request."""
    return {
        "start_text": f"concat(CAST({first_day} AS STRING), 'T00:00')",
        "end_text": f"concat(CAST({last_day} AS STRING), 'T23:59')",
    }
