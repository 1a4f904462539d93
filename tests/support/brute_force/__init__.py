"""Pure Python reference implementations of reports that SQL cannot express, written for clarity over speed."""

from tests.support.brute_force import banners, json_feeds, pages
from tests.support.brute_force.tables import Tables

EXPECTED = {
    report.__name__: report
    for module in (json_feeds, pages, banners)
    for report in module.REPORTS
}

__all__ = ["EXPECTED", "Tables"]
