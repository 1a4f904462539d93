"""Defaults shared by the reports. The library never reads the system clock."""

from datetime import date

TIME_ZONE = "Asia/Seoul"

# Default as-of date for the named reports: the last complete day they cover.
REPORT_DAY = date(2025, 3, 31)
