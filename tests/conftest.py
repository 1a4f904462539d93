"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.operators.ranking import MAX_GROUP_ROWS_SETTING
from marketloom.runtime import build_session
from marketloom.sources.tables import ShopTables
from tests.support.awkward import write_corrupted_tables, write_empty_tables

# Tiny test queries do not benefit from the optimising JIT compiler, and Hadoop forks a process for every local file.
JAVA_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    JAVA_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "marketloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Deliberately far from the shop's time zone, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/odd"


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_corrupted_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def shop(spark: SparkSession, small_dir: str) -> ShopTables:
    return ShopTables(spark, small_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build DataFrames from dicts. The first column defaults to the 1-based row number and the others to null."""

    def create_df(schema: str, *rows: dict) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        numbered_rows = [
            {struct_type.names[0]: row_number} | row
            for row_number, row in enumerate(rows, 1)
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(numbered_rows, to_arrow_schema(struct_type)),
            struct_type,
        )

    return create_df


@pytest.fixture
def max_group_rows(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a setter for the group split threshold, so small inputs can exercise the large-group code path."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_SETTING, str(max_rows))
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
