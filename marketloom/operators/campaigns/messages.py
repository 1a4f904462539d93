"""Campaign message content: titles from the send calendar, overridden by a manually edited workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.dates import make_date
from marketloom.functions.expressions import computed_once, is_in, aliased_columns
from marketloom.functions.text import (
    WHITESPACE_CHAR_CLASS,
    clean_cell,
    extract,
    first_non_empty,
)
from marketloom.operators.campaigns.attribution import CAMPAIGN_KEY
from marketloom.operators.ranking import first_per_group
from marketloom.operators.sheets import cell, filter_by_folder

# Index of the title cell in each channel's block of the calendar. The date is in the next cell.
SCHEDULE_TITLE_CELLS = {"TALK": 3, "LMS": 12, "EDM": 22}
NUMERIC_DATE_PATTERN = "(?<![0-9])(20[0-9]{2})(?:([0-9]{2})([0-9]{2})|[^0-9]([0-9]{1,2})[^0-9]([0-9]{1,2}))(?![0-9])"
KOREAN_DATE_PATTERN = f"(?<![0-9])([0-9]{{1,2}})[{WHITESPACE_CHAR_CLASS}]*월[{WHITESPACE_CHAR_CLASS}]*([0-9]{{1,2}})[{WHITESPACE_CHAR_CLASS}]*일"

ACTIVE_VALUES = ("y", "yes", "true", "1", "active")
MESSAGE_FIELDS = ("is_active", "message_title", "message_body", "note")
WORKBOOK_COLUMNS = CAMPAIGN_KEY + MESSAGE_FIELDS

_TEXT_KEYS = CAMPAIGN_KEY[1:]


def parse_schedule_entries(sheets: DataFrame) -> DataFrame:
    """Parse the dated entries in the send calendars into distinct rows of day, channel and title."""
    stack_args = ", ".join(
        f"'{channel}', {cell(index)}, {cell(index + 1)}"
        for channel, index in SCHEDULE_TITLE_CELLS.items()
    )
    year, *parts = (
        extract("sent_on", NUMERIC_DATE_PATTERN, group) for group in range(1, 6)
    )
    numeric_date = make_date(
        year, f"concat({parts[0]}, {parts[2]})", f"concat({parts[1]}, {parts[3]})"
    )
    korean_date = make_date(
        f"nullif({extract('source_file', '20[0-9]{2}', 0)}, '')",
        extract("sent_on", KOREAN_DATE_PATTERN, 1),
        extract("sent_on", KOREAN_DATE_PATTERN, 2),
    )
    return (
        filter_by_folder(sheets, "schedule")
        .selectExpr(
            "source_file",
            f"stack({len(SCHEDULE_TITLE_CELLS)}, {stack_args}) AS (channel, title, sent_on)",
        )
        .selectExpr(
            f"if({year} != '', {numeric_date}, {korean_date}) AS day",
            "channel",
            f"{clean_cell('title')} AS title",
        )
        .transform(computed_once, "day")
        .filter("day IS NOT NULL AND title != ''")
        .distinct()
    )


def aggregate_schedule_titles(sheets: DataFrame) -> DataFrame:
    """Sort and concatenate the scheduled titles for each day and channel."""
    return (
        parse_schedule_entries(sheets)
        .groupBy("day", "channel")
        .agg(
            *aliased_columns(
                titles="listagg(title, ' | ') WITHIN GROUP (ORDER BY title)",
                title_count="count(*)",
            )
        )
    )


def sync_workbook(
    campaigns: DataFrame, edits: DataFrame, titles: DataFrame
) -> DataFrame:
    """Merge a template row for every campaign into the workbook, preserving manual edits.

    Non-empty edited cells override template values. Columns missing from the workbook are treated as blank.
    """
    missing_columns = [name for name in WORKBOOK_COLUMNS if name not in edits.columns]
    aligned_edits = edits.selectExpr(
        "*",
        *(
            f"{'date' if name == 'day' else 'string'}(NULL) AS {name}"
            for name in missing_columns
        ),
    )
    cleaned_edits = aligned_edits.selectExpr(
        "edit_id", "day", *_clean_cell_exprs(*_TEXT_KEYS, *MESSAGE_FIELDS)
    )
    deduplicated_edits = first_per_group(cleaned_edits, CAMPAIGN_KEY, ["edit_id"])
    templates = (
        campaigns.selectExpr("day", *_clean_cell_exprs(*_TEXT_KEYS))
        .join(titles, ["day", "channel"], "left")
        .selectExpr(*CAMPAIGN_KEY, "coalesce(titles, '') AS planned_title")
        .distinct()
    )
    default_is_active = "if(planned_title IS NULL, '', 'Y')"
    return templates.join(deduplicated_edits, list(CAMPAIGN_KEY), "full").selectExpr(
        *CAMPAIGN_KEY,
        f"{first_non_empty('is_active', default_is_active)} AS is_active",
        f"{first_non_empty('message_title', 'planned_title')} AS message_title",
        "coalesce(message_body, '') AS message_body",
        "coalesce(note, '') AS note",
        "CASE WHEN edit_id IS NULL THEN 'template' WHEN planned_title IS NULL THEN 'edit' ELSE 'both' END AS origin",
    )


def attach_messages(
    campaigns: DataFrame, workbook: DataFrame, titles: DataFrame
) -> DataFrame:
    """Add each campaign's title and body from its active workbook row; the title falls back to the calendar."""
    active_messages = workbook.filter(
        is_in("lower(is_active)", ACTIVE_VALUES)
    ).selectExpr(
        f"struct({', '.join(CAMPAIGN_KEY)}) AS _key",
        "message_title AS _title",
        "message_body AS _body",
    )
    return (
        campaigns.selectExpr(
            "*", f"struct(day, {', '.join(_clean_cell_exprs(*_TEXT_KEYS))}) AS _key"
        )
        .join(active_messages, "_key", "left")
        .join(titles, ["day", "channel"], "left")
        .selectExpr(
            *campaigns.columns,
            f"{first_non_empty('_title', 'titles')} AS message_title",
            "coalesce(_body, '') AS message_body",
        )
    )


def _clean_cell_exprs(*columns: str) -> list[str]:
    return [f"{clean_cell(name)} AS {name}" for name in columns]
