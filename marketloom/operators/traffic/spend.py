"""Parse ad spend from agency spreadsheets and compute return on ad spend (ROAS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import TIME_PATTERN, DateRange, parse_date
from marketloom.functions.expressions import computed_once, aliased_columns
from marketloom.functions.numbers import (
    MONEY_TYPE,
    to_money,
    parse_grouped_number,
    parse_number,
    safe_divide,
)
from marketloom.functions.rules import RuleBook, first_matching_label, lookup_label
from marketloom.functions.text import join_texts, matches, replace_all, trim
from marketloom.operators.combining import union_all
from marketloom.operators.periods import (
    PERIOD_DAYS,
    REPORT_KEY,
    explode_to_periods,
    filter_by_days,
    expand_report_modes,
)
from marketloom.operators.ranking import first_per_group
from marketloom.operators.sheets import (
    FILE_KEY,
    extract_data_rows,
    cell,
    find_headers,
    filter_by_folder,
)
from marketloom.operators.traffic.kpis import TRAFFIC_METRICS

REPORT_FILE_NAME = r"(?i)report_[0-9]{6,8}\.(?:xlsx|xlsm|xls)\z"
LOCK_FILE_PREFIX = "~$"
REQUIRED_LABELS = ("date", "media", "cost")
OPTIONAL_LABELS = ("campaign_type", "device", "segment")
MAX_HEADER_ROW = 20

LEDGER_KEY = ("day", "channel", "sub_channel")
# Targets above this threshold are interpreted as percentages rather than multiples.
MAX_TARGET_MULTIPLE = 10

_DAY_EXPR = parse_date(
    replace_all("date", rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) {TIME_PATTERN}\z", "$1"),
    ("-", ".", "/"),
)
_FILE_SKIP_REASON = f"""CASE
    WHEN startswith(source_file, '{LOCK_FILE_PREFIX}') THEN 'lock_file'
    WHEN NOT {matches('source_file', REPORT_FILE_NAME)} THEN 'not_a_report' END"""


def parse_spend_lines(sheets: DataFrame) -> DataFrame:
    """Parse agency reports into typed rows. Unparseable dates become null and unparseable costs become 0."""
    report_rows = _filter_report_rows(sheets)
    return extract_data_rows(
        report_rows,
        _find_report_headers(report_rows),
        REQUIRED_LABELS + OPTIONAL_LABELS,
    ).selectExpr(
        "line_id",
        "source_file",
        "source_mtime",
        f"{_DAY_EXPR} AS day",
        "media",
        *OPTIONAL_LABELS,
        f"{to_money(parse_grouped_number('cost', MONEY_TYPE))} AS spend",
    )


def has_usable_report(sheets: DataFrame) -> bool:
    """Return whether any agency report has a valid header. Data rows are not checked."""
    return not _find_report_headers(_filter_report_rows(sheets)).isEmpty()


def find_skipped_spend_files(sheets: DataFrame) -> DataFrame:
    """Return the files in the spend folder that parsing skips, each with its ``reason``."""
    spend_rows = filter_by_folder(sheets, "spend")
    reason_expr = (
        f"coalesce({_FILE_SKIP_REASON}, if(header_row IS NULL, 'no_header', NULL))"
    )
    return (
        spend_rows.select(*FILE_KEY)
        .distinct()
        .join(_find_report_headers(spend_rows), list(FILE_KEY), "left")
        .selectExpr("source_file", "source_mtime", f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
    )


def build_ledger(spend_lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Aggregate spend by day and sub-channel. Reports overlap, so each key takes its value from the latest file."""
    classified_lines = (
        computed_once(spend_lines, "day")
        .filter("day IS NOT NULL")
        .selectExpr(
            "*",
            "lower(media) AS _media",
            f"lower({join_texts('media', *OPTIONAL_LABELS)}) AS _placement",
        )
        .selectExpr(
            "*", f"{first_matching_label(rules['spend_medium'], '_media')} AS channel"
        )
        .transform(computed_once, "channel")
        .filter("channel IS NOT NULL")
        .selectExpr(
            "*",
            f"{first_matching_label(rules['spend_sub'], '_placement', otherwise='channel')} AS sub_channel",
        )
    )
    spend_per_file = classified_lines.groupBy(
        *LEDGER_KEY, "source_file", "source_mtime"
    ).agg(*aliased_columns(spend=to_money("sum(spend)")))
    latest_spend = first_per_group(
        spend_per_file, LEDGER_KEY, ["source_mtime DESC", "source_file DESC"]
    )
    return latest_spend.select(*LEDGER_KEY, "spend", "source_file")


def aggregate_spend(
    ledger: DataFrame, date_range: DateRange, level: str = "channel"
) -> DataFrame:
    """Sum spend within ``date_range`` by 'channel' or 'sub_channel'."""
    if level not in ("channel", "sub_channel"):
        raise ValueError(
            f"Spend is totalled per channel or sub_channel, not per {level}"
        )
    return (
        ledger.filter(date_range.holds("day"))
        .groupBy(level)
        .agg(*aliased_columns(spend=to_money("sum(spend)")))
    )


def aggregate_manual_spend(spend_lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Sum manually entered ``spend`` by medium and ``span``, and map each medium to its ``channel``.

    ``span`` is a date, a year, or 'always' for an undated sheet. A medium that matches no rule is used as the channel
    name. Rows missing the medium, or the date or year that their sheet is keyed by, do not count towards any report.
    """
    year_expr = f"string({parse_number('year', 'double')}::bigint)"
    span_expr = f"CASE dated_by WHEN 'date' THEN string({_DAY_EXPR}) WHEN 'year' THEN {year_expr} ELSE 'always' END"
    return (
        spend_lines.selectExpr(
            "dated_by",
            "year",
            "amount",
            f"{trim('date')} AS date",
            f"lower({trim('media')}) AS media",
        )
        .filter("media != ''")
        .groupBy("media", *aliased_columns(span=span_expr))
        .agg(
            *aliased_columns(
                spend=f"sum({to_money(parse_grouped_number('amount', MONEY_TYPE))})"
            )
        )
        .selectExpr(
            "span",
            f"{first_matching_label(rules['spend_medium'], 'media', otherwise='media')} AS channel",
            "spend",
        )
    )


def aggregate_spend_per_report(spend: DataFrame, days: DataFrame) -> DataFrame:
    """Sum spend by channel for each daily and weekly report.

    ``spend`` has the output schema of :func:`aggregate_manual_spend`. Annual spend is applied in full, not prorated,
    to every period that starts in that year.
    """
    period_start = f"date_sub(day, {PERIOD_DAYS} - 1)"
    spans_expr = f"concat(cast(sequence({period_start}, day) AS array<string>), array(string(year({period_start})), 'always'))"
    report_spans = expand_report_modes(days).selectExpr(
        *REPORT_KEY, f"explode({spans_expr}) AS span"
    )
    return (
        spend.join(F.broadcast(report_spans), "span")
        .groupBy(*REPORT_KEY, "channel")
        .agg(*aliased_columns(spend=to_money("sum(spend)")))
    )


def parse_roas_targets(sheets: DataFrame) -> DataFrame:
    """Parse the ROAS ``target`` for each lowercased channel or sub-channel ``name``, keeping its last valid row."""
    return (
        filter_by_folder(sheets, "targets")
        .selectExpr(
            "line_id",
            f"lower({trim(cell(1))}) AS name",
            f"{parse_number(cell(2), 'double')} AS number",
        )
        .filter("name != '' AND number IS NOT NULL")
        .groupBy("name")
        .agg(
            *aliased_columns(
                target=f"max_by(if(number > {MAX_TARGET_MULTIPLE}, number / 100, number), line_id)"
            )
        )
    )


def compute_roas(
    traffic: DataFrame,
    ledger: DataFrame,
    targets: DataFrame,
    days: DataFrame,
    rules: RuleBook,
) -> DataFrame:
    """Compute actual and target ROAS per report and paid sub-channel.

    A parent medium with no spend of its own gets the rolled-up spend of its children, flagged with ``is_subtotal``
    to prevent double counting.
    """
    parent_expr = lookup_label(
        rules["paid_core"], "sub_channel", otherwise="sub_channel"
    )
    traffic_and_spend = union_all(
        traffic.filter("sub_channel IS NOT NULL").select(
            "day", "sub_channel", *TRAFFIC_METRICS
        ),
        ledger.selectExpr("day", "sub_channel", "spend AS own_spend"),
        ledger.filter(f"{parent_expr} != sub_channel").selectExpr(
            "day", f"{parent_expr} AS sub_channel", "spend AS child_spend"
        ),
    )
    totals = (
        filter_by_days(explode_to_periods(traffic_and_spend), days)
        .groupBy(*REPORT_KEY, "sub_channel")
        .agg(
            *aliased_columns(
                sessions="coalesce(sum(sessions), 0)",
                orders="coalesce(sum(orders), 0)",
                revenue=to_money("sum(revenue)"),
                spend=to_money("coalesce(sum(own_spend), sum(child_spend))"),
                is_subtotal="count(own_spend) = 0 AND count(child_spend) > 0",
            )
        )
        .selectExpr(
            "*",
            f"{safe_divide('revenue', 'spend')} AS roas",
            f"{safe_divide('orders', 'sessions')} AS cvr",
            f"{parent_expr} AS parent",
        )
        .filter("spend != 0 OR cvr != 0")
    )
    return (
        totals.join(
            targets.selectExpr("name AS sub_channel", "target AS own_target"),
            "sub_channel",
            "left",
        )
        .join(
            targets.selectExpr("name AS parent", "target AS parent_target"),
            "parent",
            "left",
        )
        .selectExpr(
            *REPORT_KEY,
            "sub_channel",
            *TRAFFIC_METRICS,
            "spend",
            "roas",
            "cvr",
            "coalesce(own_target, parent_target, 0D) AS target_roas",
            "is_subtotal",
        )
    )


def _filter_report_rows(sheets: DataFrame) -> DataFrame:
    return filter_by_folder(sheets, "spend").filter(f"{_FILE_SKIP_REASON} IS NULL")


def _find_report_headers(rows: DataFrame) -> DataFrame:
    normalized_label = trim(replace_all("label", r"[\r\n]"))
    position_exprs = {
        name: f"array_position(transform(cells, label -> {normalized_label}), '{name}')"
        for name in REQUIRED_LABELS + OPTIONAL_LABELS
    }
    return find_headers(rows, position_exprs, REQUIRED_LABELS, MAX_HEADER_ROW)
