"""Readers for a shop's source tables, stored as Parquet in a single directory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import DateRange
from marketloom.functions.rules import RuleBook
from marketloom.operators.traffic.sessions import build_sessions
from marketloom.runtime import repartition_small_scan
from marketloom.sources import schemas
from marketloom.sources.stores import StoredTable

# Directory of a precomputed session table. When set, reports read it instead of sessionising the events.
SESSION_DIR_SETTING = "spark.marketloom.sessionDir"

REQUIRED_EVENT_COLUMNS = (
    "event_id",
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "event_params",
)
REQUIRED_REVIEW_COLUMNS = (
    "row_id",
    "review_id",
    "product_code",
    "product_name",
    "rating",
    "created_at",
    "text",
)


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the ``required`` columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")


def read_parquet(
    spark: SparkSession, path: str, schema: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns are read as null, or raise an error if ``required``."""
    if required:
        require_columns(spark.read.parquet(path), required, path)
    return spark.read.schema(schema).parquet(path)


def read_events(
    spark: SparkSession, path: str, date_range: DateRange | None = None
) -> DataFrame:
    """Read the analytics export, pruning partitions and row groups outside ``date_range`` if given."""
    return events_in(
        read_parquet(spark, path, schemas.WEB_EVENTS, REQUIRED_EVENT_COLUMNS),
        date_range,
    )


def events_in(events: DataFrame, date_range: DateRange | None) -> DataFrame:
    """Filter events to ``date_range``, or return all events if it is ``None``."""
    return events.filter(date_range.holds("event_date")) if date_range else events


def session_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the Parquet session table, partitioned by session start date."""
    return StoredTable(spark, folder, "sessions", partition_by=["day"])


class ShopTables:
    """Lazily loads the source tables in a data directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def events(self) -> DataFrame:
        """The nested analytics export."""
        return read_events(self.spark, self._path("web_events"))

    @cached_property
    def stored_sessions(self) -> DataFrame | None:
        """The session table configured by ``SESSION_DIR_SETTING``, or ``None`` if unset."""
        if not (folder := self.spark.conf.get(SESSION_DIR_SETTING, None)):
            return None
        table = session_table(self.spark, folder)
        if not table.exists():
            raise FileNotFoundError(f"There is no session table at {table.path}")
        return table.read(schemas.SESSIONS)

    @cached_property
    def sessions(self) -> DataFrame:
        """All sessions, read from the session table if configured and otherwise built from the events."""
        return (
            build_sessions(self.events)
            if self.stored_sessions is None
            else self.stored_sessions
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The product catalog."""
        return self._read("product_catalog", schemas.PRODUCT_CATALOG)

    @cached_property
    def sheets(self) -> DataFrame:
        """All spreadsheet rows, including headers."""
        return self._read("sheet_rows", schemas.SHEET_ROWS)

    @cached_property
    def message_edits(self) -> DataFrame:
        """The manually edited message workbook."""
        return self._read("message_edits", schemas.MESSAGE_EDITS)

    @cached_property
    def reviews(self) -> DataFrame:
        """The review archive."""
        return repartition_small_scan(
            self._read(
                "product_reviews", schemas.PRODUCT_REVIEWS, REQUIRED_REVIEW_COLUMNS
            ),
            "row_id",
        )

    @cached_property
    def stored_json(self) -> DataFrame:
        """Raw JSON payloads, as fetched or saved."""
        return repartition_small_scan(
            self._read("stored_json", schemas.STORED_JSON), "body_id"
        )

    @cached_property
    def forum_posts(self) -> DataFrame:
        """Forum search hits and crawled posts."""
        return repartition_small_scan(
            self._read("forum_posts", schemas.FORUM_POSTS), "post_id"
        )

    @cached_property
    def offers(self) -> DataFrame:
        """Marketplace search results from all price collection runs."""
        return self._read("mall_offers", schemas.MALL_OFFERS)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Daily banner snapshots from competitor sites."""
        return self._read("banner_snapshots", schemas.BANNER_SNAPSHOTS)

    @cached_property
    def page_nodes(self) -> DataFrame:
        """DOM elements captured by a browser on competitor sites."""
        return self._read("page_nodes", schemas.PAGE_NODES)

    @cached_property
    def site_pages(self) -> DataFrame:
        """Stored home, landing and article pages."""
        return repartition_small_scan(
            self._read("site_pages", schemas.SITE_PAGES), "page_id"
        )

    @cached_property
    def site_profiles(self) -> DataFrame:
        """Parsing profiles for each competitor's home page, including older versions."""
        return self._read("site_profiles", schemas.SITE_PROFILES)

    @cached_property
    def home_captures(self) -> DataFrame:
        """Rendered competitor home pages with element dimensions."""
        return self._read("home_captures", schemas.HOME_CAPTURES)

    @cached_property
    def rules(self) -> RuleBook:
        """The ordered rules, word lists and aliases."""
        return RuleBook.from_table(self._read("rule_book", schemas.RULE_BOOK))

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(
        self, table_name: str, schema: str, required: Iterable[str] = ()
    ) -> DataFrame:
        return read_parquet(self.spark, self._path(table_name), schema, required)
