"""Command-line interface with subcommands for the batch jobs, streams and named reports."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from marketloom.functions.dates import DateRange
from marketloom.jobs.banner_capture import publish_captures
from marketloom.jobs.banner_monitor import WINDOW_DAYS, monitor_snapshots
from marketloom.jobs.banner_watch import BannerWatch
from marketloom.jobs.brand_mentions import publish_mentions
from marketloom.jobs.daily_store import DailyStore, compute_daily_totals
from marketloom.jobs.kpi_summary import publish_cards
from marketloom.jobs.owned_campaigns import publish_campaigns
from marketloom.jobs.price_monitor import publish_price_runs
from marketloom.jobs.review_archive import ReviewArchive
from marketloom.jobs.review_backfill import backfill_reviews
from marketloom.jobs.review_dashboard import publish_dashboard
from marketloom.jobs.review_merge import publish_merged_reviews, read_merged_reviews
from marketloom.jobs.spend_ledger import channel_spend, publish_ledger
from marketloom.jobs.traffic_digest import publish_digests
from marketloom.operators.combining import union_all
from marketloom.operators.periods import YEAR_SHIFT
from marketloom.operators.prices.catalog import load_catalog
from marketloom.operators.prices.offers import MAX_PRICE
from marketloom.operators.reviews.archive import RECENT_DAYS
from marketloom.operators.reviews.feeds import STORE_URL
from marketloom.plans import (
    banners,
    campaigns,
    forums,
    incremental,
    prices,
    reviews,
    traffic,
)
from marketloom.runtime import build_session
from marketloom.sources.csv_files import (
    read_catalog_csv,
    read_sheet_files,
    read_workbook_csv,
)
from marketloom.sources.file_folders import read_json_files
from marketloom.sources.snapshot_files import read_snapshots
from marketloom.sources.stores import FORMAT_OPTIONS, publish
from marketloom.sources.tables import SESSION_DIR_SETTING, ShopTables
from marketloom.streaming.banner_changes import BannerStream
from marketloom.streaming.campaign_results import CampaignStream
from marketloom.streaming.daily_traffic import DailyTrafficStream
from marketloom.streaming.review_store import ReviewStream
from marketloom.streaming.session_store import SessionStream

Command = Callable[[ShopTables, Namespace], object]

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: report
    for module in (traffic, campaigns, reviews, forums, prices, banners, incremental)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "sessions": lambda shop, out_dir: SessionStream(shop.spark, out_dir),
    "traffic": lambda shop, out_dir: DailyTrafficStream(shop.spark, out_dir),
    "campaigns": lambda shop, out_dir: CampaignStream(shop.spark, out_dir),
    "reviews": lambda shop, out_dir: ReviewStream(shop.spark, out_dir),
    "banners": lambda shop, out_dir: BannerStream(shop.spark, out_dir, shop.rules),
}

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_LAST_DAY = {**_DAY, "required": True, "help": "the last day that the job covers"}
_SUMMARY = {"help": "the folder of the shared summary, if it is not --out"}
_SHEETS = {"help": "a folder of exported spreadsheets to read instead of the table"}
_RESPONSES = {"help": "a folder of saved JSON files to read instead of the table"}
_FLAG = {"action": "store_true"}

_commands: list[tuple[Command, dict[str, dict]]] = []


def register_command(**options: dict) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``argparse`` options in addition to the common ones."""

    def register(handler: Command) -> Command:
        _commands.append((handler, options))
        return handler

    return register


@register_command(
    name={
        "choices": sorted(REPORTS),
        "required": True,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    format={"choices": list(FORMAT_OPTIONS), "default": "parquet"},
    as_of={**_DAY, "help": "the last day, for the reports that cover a window"},
)
def report(shop: ShopTables, args: Namespace) -> None:
    """Write the rows of one named report, beside any files that it publishes itself."""
    report_fn = REPORTS[args.name]
    params = inspect.signature(report_fn).parameters
    if args.as_of and "as_of" not in params:
        raise ValueError(f"{args.name} covers all days and takes no --as-of")
    kwargs = {"as_of": args.as_of, "out_dir": args.out}
    df = report_fn(
        shop.spark,
        shop.folder,
        **{name: value for name, value in kwargs.items() if value and name in params},
    )
    publish(df, args.out, args.name, args.format)


@register_command(
    last_day=_LAST_DAY,
    days={"type": int, "default": 14},
    year_shift={"type": int, "default": YEAR_SHIFT},
    sheets=_SHEETS,
)
def traffic_digest(shop: ShopTables, args: Namespace) -> None:
    """Store the daily and weekly traffic digests."""
    digest_args = (args.last_day, args.days, args.year_shift, shop.stored_sessions)
    publish_digests(
        shop.events, _load_sheets(shop, args), shop.rules, args.out, *digest_args
    )


@register_command(
    first_day=_DAY,
    last_day=_DAY,
    recent_days={
        "type": int,
        "help": "instead of --first-day, how many days end on --last-day",
    },
    overwrite=_FLAG,
    workbook={
        "help": "the edited message workbook as CSV, to read instead of the table"
    },
    sheets=_SHEETS,
)
def owned_campaigns(shop: ShopTables, args: Namespace) -> None:
    """Store a bundle per day with the results of the shop's own sends; without a range, for all days."""
    date_range = None
    if args.first_day or args.last_day or args.recent_days:
        date_range = _resolve_date_range(
            args.first_day, args.last_day, args.recent_days or 1
        )
    edits = (
        read_workbook_csv(shop.spark, args.workbook)
        if args.workbook
        else shop.message_edits
    )
    publish_campaigns(
        shop.events,
        edits,
        _load_sheets(shop, args),
        args.out,
        date_range,
        args.overwrite,
        shop.stored_sessions,
    )


@register_command(last_day=_LAST_DAY, days={"type": int, "default": 7}, overwrite=_FLAG)
def refresh_days(shop: ShopTables, args: Namespace) -> None:
    """Take late events into the store of daily totals."""
    date_range = DateRange.ending(args.last_day, args.days)
    totals = compute_daily_totals(
        shop.events, f"refresh of {args.last_day}", date_range, shop.stored_sessions
    )
    DailyStore(shop.spark, args.out).refresh(totals, date_range, args.overwrite)


@register_command(sheets=_SHEETS)
def spend_ledger(shop: ShopTables, args: Namespace) -> None:
    """Rebuild the spend ledger from the agency reports."""
    publish_ledger(_load_sheets(shop, args), shop.rules, args.out)


@register_command(
    first_day=_DAY,
    last_day=_LAST_DAY,
    manual={
        "required": True,
        "help": "the hand-kept CSV that stands in when there is no report and no ledger",
    },
    sheets=_SHEETS,
)
def spend_by_channel(shop: ShopTables, args: Namespace) -> None:
    """Publish the daily and weekly spend per channel from the best source that has any."""
    date_range = _resolve_date_range(args.first_day, args.last_day, 1)
    publish(
        channel_spend(
            _load_sheets(shop, args), shop.rules, args.out, args.manual, date_range
        ),
        args.out,
        "channel_spend",
    )


@register_command(last_day=_LAST_DAY, responses=_RESPONSES)
def kpi_summary(shop: ShopTables, args: Namespace) -> None:
    """Publish every shop's KPI cards from its stored bundles."""
    publish_cards(
        _load_responses(shop, args, "digest"), shop.rules, args.out, args.last_day
    )


@register_command(
    first_day={
        **_DAY,
        "help": "leave out for the daily run, which loads --last-day alone",
    },
    last_day=_LAST_DAY,
    chunk_days={"type": int, "default": 14},
    max_chunks={"type": int, "help": "stop after this many chunks"},
    resume={"action": argparse.BooleanOptionalAction, "default": True},
    responses=_RESPONSES,
)
def review_backfill(shop: ShopTables, args: Namespace) -> None:
    """Add unseen widget reviews to a copy of the archive."""
    date_range = _resolve_date_range(args.first_day, args.last_day, 1)
    pages = _load_responses(shop, args, "widget")
    backfill_reviews(
        pages,
        shop.reviews,
        shop.catalog,
        args.out,
        date_range,
        args.chunk_days,
        args.resume,
        args.max_chunks,
    )


@register_command(
    marketplace_out={"help": "the folder for the marketplace-only reviews"},
    responses=_RESPONSES,
)
def review_merge(shop: ShopTables, args: Namespace) -> None:
    """Merge fetched marketplace reviews into the archive."""
    publish_merged_reviews(
        shop.reviews,
        _load_responses(shop, args, "market"),
        shop.rules,
        args.out,
        args.marketplace_out,
    )


@register_command(
    run_number={
        "type": int,
        "required": True,
        "help": "from 1; run 1 first takes in the reviews of --data",
    },
    store_url={
        "default": STORE_URL,
        "help": "the address for marketplace reviews that name no product page",
    },
    responses={
        "help": "a folder whose widget and market subfolders hold this run's JSON files, instead of the table"
    },
)
def review_archive(shop: ShopTables, args: Namespace) -> None:
    """Add one run's shop and marketplace reviews to the cumulative archive."""
    archive = ReviewArchive(shop.spark, args.out)
    if args.run_number == 1:
        archive.start_from(shop.reviews)
    if args.responses:
        feeds = (
            read_json_files(shop.spark, f"{args.responses}/{feed}", feed)
            for feed in ("widget", "market")
        )
        responses = union_all(*feeds)
    else:
        responses = shop.stored_json
    archive.add_responses(
        args.run_number,
        responses,
        load_catalog(shop.catalog),
        shop.rules,
        args.store_url,
    )


@register_command(
    last_day=_LAST_DAY,
    days={"type": int, "default": RECENT_DAYS},
    archive={
        "help": "the --out folder of review-archive, to read instead of the table"
    },
    merged={"help": "the --out folder of review-merge, to read instead of the table"},
)
def review_dashboard(shop: ShopTables, args: Namespace) -> None:
    """Publish the recent labelled reviews and their summary."""
    if args.archive:
        reviews_df = ReviewArchive(shop.spark, args.archive).read()
    else:
        reviews_df = (
            read_merged_reviews(shop.spark, args.merged)
            if args.merged
            else shop.reviews
        )
    publish_dashboard(reviews_df, shop.rules, args.out, args.last_day, args.days)


@register_command(
    oldest_day={**_DAY, "help": "reject posts from before this day"}, summary=_SUMMARY
)
def brand_mentions(shop: ShopTables, args: Namespace) -> None:
    """Publish how often each brand is talked about in the forums."""
    publish_mentions(
        shop.forum_posts, shop.rules, args.out, args.oldest_day, args.summary
    )


@register_command(
    catalog={"help": "a product list as CSV, to read instead of the table"},
    min_price={"type": int},
    max_price={"type": int, "default": MAX_PRICE},
    exclude={"nargs": "*", "default": [], "metavar": "CODE"},
)
def price_monitor(shop: ShopTables, args: Namespace) -> None:
    """Compare list prices with the marketplace; --out is the history folder."""
    catalog = (
        read_catalog_csv(shop.spark, args.catalog) if args.catalog else shop.catalog
    )
    filter_args = (args.min_price, args.max_price, args.exclude)
    publish_price_runs(
        catalog, shop.offers, shop.sheets, shop.rules, args.out, *filter_args
    )


@register_command(limit={"type": int, "help": "the most banners per site"})
def banner_capture(shop: ShopTables, args: Namespace) -> None:
    """Turn captured page elements into dated banner snapshots."""
    publish_captures(shop.page_nodes, shop.site_pages, shop.rules, args.out, args.limit)


@register_command(
    last_day=_LAST_DAY,
    days={"type": int, "default": WINDOW_DAYS},
    snapshots={"help": "a folder of dated snapshot files to read instead of the table"},
    summary=_SUMMARY,
)
def banner_monitor(shop: ShopTables, args: Namespace) -> None:
    """Publish which competitors changed their banners most."""
    snapshots = (
        read_snapshots(shop.spark, args.snapshots) if args.snapshots else shop.snapshots
    )
    monitor_snapshots(
        snapshots, shop.rules, args.out, args.last_day, args.days, args.summary
    )


@register_command(
    last_day=_LAST_DAY, days={"type": int, "default": WINDOW_DAYS}, summary=_SUMMARY
)
def banner_watch(shop: ShopTables, args: Namespace) -> None:
    """Add the captures of --last-day to the banner history in --out and publish that day's report."""
    watch = BannerWatch(shop.spark, args.out, shop.rules, args.summary)
    watch.start_from(shop.snapshots)
    sites = watch.run_day(shop.page_nodes, shop.site_pages, args.last_day, args.days)
    publish(sites, f"{args.out}/reports/{args.last_day}", "sites")


@register_command(
    name={"choices": list(STREAMS), "required": True},
    inbox={"required": True, "help": "the folder in which Parquet files arrive"},
    files_per_batch={"type": int},
)
def stream(shop: ShopTables, args: Namespace) -> None:
    """Bring a streaming store up to date with the files that have arrived since its last run."""
    STREAMS[args.name](shop, args.out).catch_up(args.inbox, args.files_per_batch)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per registered command."""
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Marketing analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _commands:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of collected tables"
        )
        subparser.add_argument("--out", required=True, help="the folder to write to")
        subparser.add_argument(
            "--sessions",
            default="",
            help="the folder of a session table, to read instead of events",
        )
        for name, settings in options.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", **settings)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.run(
        ShopTables(
            build_session(settings={SESSION_DIR_SETTING: args.sessions}), args.data
        ),
        args,
    )


def _resolve_date_range(
    first_day: date | None, last_day: date | None, default_num_days: int
) -> DateRange:
    if last_day is None:
        raise ValueError("A range of days needs --last-day")
    return DateRange(first_day or last_day - timedelta(default_num_days - 1), last_day)


def _load_sheets(shop: ShopTables, args: Namespace) -> DataFrame:
    return read_sheet_files(shop.spark, args.sheets) if args.sheets else shop.sheets


def _load_responses(shop: ShopTables, args: Namespace, feed: str) -> DataFrame:
    return (
        read_json_files(shop.spark, args.responses, feed)
        if args.responses
        else shop.stored_json
    )
