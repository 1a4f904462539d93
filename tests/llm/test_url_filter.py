"""URL rules and the learned filter. All addresses are made up for the test."""

from __future__ import annotations

import random

import pytest

from marketloom.llm import queries
from marketloom.llm.url_filter import UrlRule, classify_urls, train_url_model
from tests.llm.support import (
    preserves_conflicting_columns,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.comparing import collect_dicts

LABELLED_URLS_SCHEMA = "row_id bigint, url string, blocked boolean"


def make_synthetic_urls(count: int, seed: int) -> list[dict]:
    """Generate labelled URLs, half of which have a blocked keyword in the host or path."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        words = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(4)]
        if index % 2:
            words[rng.randrange(4)] = rng.choice(["casino", "jackpot", "cheappills"])
        rows.append(
            {
                "url": "https://{}-{}.example/{}/{}".format(*words),
                "blocked": bool(index % 2),
            }
        )
    return rows


@pytest.fixture(scope="module")
def model(table):
    return train_url_model(
        table(
            LABELLED_URLS_SCHEMA,
            *make_synthetic_urls(400, 1),
            {"url": None, "blocked": True},
            {"url": "a://b"},
        )
    )


def test_model_classifies_unseen_urls_without_shuffle(table, model):
    classified_df = classify_urls(
        table(LABELLED_URLS_SCHEMA, *make_synthetic_urls(300, 2)), model
    )
    assert (
        sum(
            (row["verdict"] == "block") == row["blocked"]
            for row in collect_dicts(classified_df)
        )
        >= 294
    )
    assert "Exchange" not in get_physical_plan(classified_df)


def test_longest_matching_rule_takes_precedence(table):
    expected = {
        "https://A.Example.ORG/es/x?q=/1#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x?://a.com/de/\nb://c/": ("a.com", "/de/\nb://c/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(queries.SCHEMAS["pages"], *({"url": url} for url in expected))
    rows = classify_urls(pages_df, None, queries.URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_rule_overrides_model_and_edge_cases_are_classified(table, model):
    urls = [
        "https://casino-jackpot.example/help",
        *["https://casino-jackpot.example/play"] * 2,
        None,
    ]
    pages_df = table(
        queries.SCHEMAS["pages"],
        *({"url": url} for url in urls),
        {"url": "a://b/" + "é" * 200_000},
    )
    pages_df = with_conflicting_columns(
        pages_df, "verdict", "features", "probability", "prediction", "label"
    )
    rows = collect_dicts(
        classify_urls(pages_df, model, [UrlRule("allow", "example", "/help")])
    )
    assert [row["verdict"] for row in rows] == [
        "allow",
        "block",
        "block",
        "allow",
        "allow",
    ]
    assert preserves_conflicting_columns(
        rows, "features", "probability", "prediction", "label"
    )


def test_handles_empty_labels_single_label_and_empty_pages(table):
    pages_df = table(queries.SCHEMAS["pages"], {"url": "https://a.example/"})
    assert (
        queries.url_verdicts(pages_df, table(LABELLED_URLS_SCHEMA)).first().verdict
        == "allow"
    )
    assert (
        queries.url_verdicts(
            pages_df, table(LABELLED_URLS_SCHEMA, {"url": "a://b/", "blocked": True})
        )
        .first()
        .verdict
        == "block"
    )
    assert queries.url_verdicts(
        pages_df.limit(0), table(LABELLED_URLS_SCHEMA)
    ).isEmpty()
