"""Date and timestamp helpers. All results are independent of the Spark session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from marketloom.functions.expressions import literal
from marketloom.functions.text import matches, quoted, replace_all

YEAR_PATTERN = "(?!0000)[0-9]{4}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATETIME_PATTERN = (
    rf"^{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}[T ]{TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
)
_UTC_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The range ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def ending(cls, end: date, num_days: int) -> DateRange:
        """Return the range of ``num_days`` days ending on ``end``."""
        return cls(end - timedelta(num_days - 1), end)

    @classmethod
    def covering(cls, days: Iterable[date]) -> list[DateRange]:
        """Merge consecutive dates into the fewest sorted ranges that cover exactly ``days``."""
        unique_days = set(days)
        starts = sorted(
            day for day in unique_days if day - timedelta(1) not in unique_days
        )
        ends = sorted(
            day for day in unique_days if day + timedelta(1) not in unique_days
        )
        return list(map(cls, starts, ends))

    def days(self) -> list[date]:
        """Return every date in the range, in ascending order."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def shifted(self, offset_days: int) -> DateRange:
        """Return the range shifted by ``offset_days``; a negative offset moves it earlier."""
        return DateRange(
            self.start + timedelta(offset_days), self.end + timedelta(offset_days)
        )

    def chunks(self, num_days: int) -> list[DateRange]:
        """Split the range into consecutive chunks of ``num_days`` days; the last may be shorter."""
        if num_days < 1:
            raise ValueError("A chunk needs at least one day")
        return [
            DateRange(start, min(start + timedelta(num_days - 1), self.end))
            for start in self.days()[::num_days]
        ]

    def holds(self, date_expr: str) -> str:
        """Build a predicate that checks whether ``date_expr`` is in the range and can be pushed down to file scans."""
        return f"({date_expr} >= {literal(self.start)} AND {date_expr} <= {literal(self.end)})"


def make_date(year: str, month: str, day: str) -> str:
    """Build a date from string year, month and day expressions; null if the date is invalid."""
    return f"try_cast(concat(nullif({year}, '0000'), '-', {month}, '-', {day}) AS date)"


def parse_date(text: str, separators: Sequence[str] = ("-", ".", "")) -> str:
    """Parse a year, two-digit month and two-digit day delimited by one of ``separators``; null if invalid."""
    pattern = rf"^({YEAR_PATTERN})({'|'.join(map(quoted, separators))})([0-9]{{2}})\2([0-9]{{2}})\z"
    return f"if({matches(text, pattern)}, try_cast({replace_all(text, pattern, '$1-$3-$4')} AS date), NULL)"


def parse_timestamp(text: str, time_zone: str) -> str:
    """Parse an ISO timestamp or a date, assuming ``time_zone`` when there is no UTC offset; null if invalid."""
    with_offset = matches(text, rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z")
    without_offset = matches(text, rf"{_DATETIME_PATTERN}\z")
    return f"""(CASE
        WHEN {with_offset} THEN try_cast({text} AS timestamp)
        WHEN {without_offset} THEN try_cast(concat({text}, ' ', {literal(time_zone)}) AS timestamp)
        ELSE {make_local_timestamp(parse_date(text), time_zone)} END)"""


def make_local_timestamp(date_expr: str, time_zone: str, minutes: str = "0") -> str:
    """Build the timestamp for the wall-clock time ``minutes`` past midnight on ``date_expr`` in ``time_zone``."""
    local_timestamp = f"timestamp_seconds(unix_date({date_expr}) * {_SECONDS_PER_DAY}L + ({minutes}) * 60)"
    return f"to_utc_timestamp({local_timestamp}, {literal(time_zone)})"


def to_local_date(timestamp: str, time_zone: str) -> str:
    """Convert ``timestamp`` to its local date in ``time_zone``."""
    local_seconds = (
        f"unix_seconds(from_utc_timestamp({timestamp}, {literal(time_zone)}))"
    )
    return f"date_from_unix_date(int(floor({local_seconds} / {_SECONDS_PER_DAY})))"
