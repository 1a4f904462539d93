"""Tests for the scalar helpers on hand-picked and generated values."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from fractions import Fraction

import pytest

from marketloom.functions import display, numbers, text, urls
from marketloom.functions.dates import DateRange, to_local_date, parse_timestamp
from marketloom.functions.expressions import literal
from marketloom.functions.rules import (
    DEFAULT_MAX_RULES,
    Rule,
    RuleBook,
    all_matching_labels,
    first_matching_label,
)
from tests.support.brute_force import banners, tables
from tests.support.comparing import collect_dicts


@pytest.fixture
def apply(table):
    """Return a function that evaluates a SQL expression over ``x`` (and ``y``) for each value, in input order."""

    def evaluate(expression: str, values, data_type: str = "string") -> list:
        rows = (
            dict(zip("xy", value)) if isinstance(value, tuple) else {"x": value}
            for value in values
        )
        result = (
            table(f"id bigint, x {data_type}, y {data_type}", *rows)
            .orderBy("id")
            .selectExpr(f"{expression} AS result")
        )
        return [row["result"] for row in collect_dicts(result)]

    return evaluate


def make_random_texts(fragments, count: int = 400) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count)]


def test_string_literals_round_trip(spark):
    # Synthetic SQL injection payloads that try to break out of a quoted string.
    values = [
        "' OR '1'='1",
        "\\' --",
        "${spark.app.name}",
        "\\u0041\\%",
        '"',
        "a\nb\0",
        "😀",
        "{df}",
        "/* x */",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        literal(datetime(2025, 3, 31))


def test_trim_and_normalize_handle_all_whitespace_characters(apply):
    values = [
        None,
        *make_random_texts(
            [
                *text.WHITESPACE_CHARS,
                "a",
                "한",
                "😀",
                "\x1f",
                "\N{ZERO WIDTH SPACE}",
                "  ",
            ]
        ),
    ]
    assert apply(text.trim("x"), values) == list(map(tables.trim, values))
    assert apply(text.normalize_whitespace("x"), values) == list(
        map(tables.squeeze, values)
    )


def test_markup_is_decoded_only_once(apply):
    assert apply(
        text.strip_markup("x"), ["&amp;lt;a&gt; &lt;b&gt;x&copy;<>", None]
    ) == ["&lt;a> x&copy;<>", ""]


def test_parse_price_strips_non_digits(apply):
    assert apply(
        numbers.parse_price("x"), ["₩129,000", "12.5", "free", "9" * 19, None]
    ) == [
        129000,
        125,
        None,
        None,
        None,
    ]


def test_growth_functions_handle_zero_baseline(apply):
    pairs = [(5, 0), (0, 0), (3, 2)]
    assert apply(numbers.growth("x", "y"), pairs, "bigint") == [1.0, 0.0, 0.5]
    assert apply(numbers.growth_or_null("x", "y"), pairs, "bigint") == [None, None, 0.5]
    assert apply(numbers.growth_percent("x", "y"), pairs, "bigint") == [
        100.0,
        0.0,
        50.0,
    ]


def test_percentage_rounding_matches_exact_arithmetic(apply):
    pairs = [(value, base) for base in (8, 16, 40, 400, 2000) for value in range(60)]
    half_even = [
        float(round(Fraction(100 * (value - base), base), 1)) for value, base in pairs
    ]
    assert apply(numbers.growth_percent("x", "y"), pairs, "bigint") == half_even
    half_up = [
        int(Fraction(100 * value, base) + Fraction(1, 2)) for value, base in pairs
    ]
    assert apply(numbers.rounded_percent("x", "y"), pairs, "bigint") == half_up


def test_parse_timestamp_supports_multiple_formats(apply):
    timestamps = [
        "2025-03-31T15:00:00Z",
        "2025-03-31 10:00:00-05:00",
        "2025-04-01T00:00:00.0",
        "2025.04.01",
        "20250401",
    ]
    timestamp_expr = parse_timestamp("x", "Asia/Seoul")
    assert set(apply(timestamp_expr, timestamps)) == {
        datetime(2025, 3, 31, 15, tzinfo=timezone.utc)
    }
    assert set(apply(to_local_date(timestamp_expr, "Asia/Seoul"), timestamps)) == {
        date(2025, 4, 1)
    }
    assert set(
        apply(
            timestamp_expr,
            ["2025-02-29", "0000-01-01", "2025-03-31T10:00", "soon", "", None],
        )
    ) == {None}


def test_date_ranges():
    march = DateRange.ending(date(2025, 3, 31), 31)
    assert [len(chunk.days()) for chunk in march.chunks(14)] == [14, 14, 3]
    assert DateRange.covering([*march.days(), *march.shifted(-40).days()]) == [
        march.shifted(-40),
        march,
    ]
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(march.end, march.start)


def test_display_formats(apply):
    assert apply(display.show_currency("x"), [1234.5, -1235.5, None], "double") == [
        "₩1,234",
        "₩-1,236",
        "-",
    ]
    assert apply(display.show_change("x"), [0.125, -0.5, None], "double") == [
        "+12.5%",
        "-50.0%",
        "-",
    ]
    assert apply(display.show_points("x"), [-0.004], "double") == ["-0.40%p"]
    assert apply(display.show_percent("x"), [0.0325], "double") == ["3.25%"]


def test_resolve_url_matches_rfc_3986_examples(apply):
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g//../h": "http://a/b/c/g/h",
    }
    assert apply(urls.resolve_url("x", "'http://a/b/c/d;p?q'"), examples) == list(
        examples.values()
    )


def test_normalize_url_matches_form_encoding_and_is_idempotent(apply):
    fragments = [
        "&",
        "&",
        "=",
        "=",
        "a",
        "utm_",
        "id",
        "%",
        "%41",
        "%26",
        "%e2%82",
        "+",
        "*",
        "~",
        "é",
        "?",
        "#",
        "😀",
    ]
    raw_urls = [
        f"https://shop.example/p?{query}" for query in make_random_texts(fragments)
    ]
    normalized_urls = apply(urls.normalize_url("x", ["id", "é"]), raw_urls)
    assert normalized_urls == [
        banners.strip_tracking_params(url, ["id", "é"]) for url in raw_urls
    ]
    assert (
        apply(urls.normalize_url("x", ["id", "é"]), normalized_urls) == normalized_urls
    )


def test_first_matching_rule_takes_precedence_and_terms_match_literally(apply):
    rules = [
        Rule("both", "a.b", and_term="CPC"),
        Rule("word", "mg", whole_word=True),
        Rule("by campaign", "", campaign_term="\\E("),
        Rule("inside", "mg"),
    ]
    rows = [
        ("a.b / cpc", ""),
        ("axb / cpc", ""),
        ("img_mg", ""),
        ("img", ""),
        ("img", "x\\e("),
    ]
    assert apply(first_matching_label(rules, "x", "y"), rows) == [
        "both",
        None,
        "word",
        "inside",
        "by campaign",
    ]


def test_matching_labels_are_deduplicated_in_first_match_order(apply):
    rules = [
        Rule("late", "zzz"),
        Rule("early", "a"),
        Rule("late", "b"),
        Rule("early", "b"),
    ]
    assert apply(all_matching_labels(rules, "x"), ["ab", "b", ""]) == [
        ["early", "late"],
        ["late", "early"],
        [],
    ]


def test_count_matching_terms_supports_thousands_of_terms(apply):
    terms = [f"<{i}>" for i in range(2000)]
    assert apply(text.count_matching_terms("x", terms), ["<7> <1999> <7>", ""]) == [
        2,
        0,
    ]


def test_rule_book_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="more than"):
        RuleBook.from_table(spark.range(DEFAULT_MAX_RULES + 1))
