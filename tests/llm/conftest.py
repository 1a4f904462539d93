"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from marketloom.llm.queries import SCHEMAS, TOKENIZER_FILE
from marketloom.llm.tokenizer import BroadcastTokenizer
from marketloom.operators.combining import MAX_BROADCAST_KEYS_SETTING


@pytest.fixture(scope="session")
def documents(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Build a documents DataFrame from strings or dicts, with IDs starting at 1."""
    return lambda *rows: table(
        SCHEMAS["documents"],
        *(row if isinstance(row, dict) else {"text": row} for row in rows),
    )


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark, TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes the full text directly to the tokenizers library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def one_broadcast_key(spark: SparkSession) -> Iterator[None]:
    """Set the broadcast key limit to 1, so small lookups exercise the code path for large key sets."""
    spark.conf.set(MAX_BROADCAST_KEYS_SETTING, "1")
    yield
    spark.conf.unset(MAX_BROADCAST_KEYS_SETTING)
