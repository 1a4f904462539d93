"""Secret scanning. Every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from marketloom.llm import queries
from marketloom.llm.randomness import (
    ENCODINGS,
    SIGNIFICANCE_LEVELS,
    select_significance_level,
)
from marketloom.llm.secret_scan import calibrate_levels, find_secrets, redact_secrets
from tests.llm.support import (
    preserves_conflicting_columns,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.comparing import collect_dicts

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_SECRET = "q7ZrK2vXw9LbT4mYc8NfJ1sHd6GpB3Ue"


def reference_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_patterns_match_reference_scan(documents):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        *":= \"'\n😀",
        "AKIA",
        "0123456789AB",
        "abcdef012345",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [None, "", "token:token:abcdefg", "apikey=AKIA" + "1" * 24]
    findings_df = find_secrets(
        with_conflicting_columns(
            documents(*texts), "secrets", "span", "found", "i", "level"
        )
    )
    rows = collect_dicts(findings_df)
    for row in rows:
        spans = [
            tuple(span.values())
            for span in row["secrets"]
            if span["kind"] in REFERENCE_PATTERNS
        ]
        assert spans == reference_spans(row["text"]), row["text"]
    assert preserves_conflicting_columns(rows, "span", "found")
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(findings_df))


def test_report_matches_reference_scan(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = queries.secret_findings(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id], whole_matches=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(formatted_spans)


def test_reported_assignment_span_starts_at_key_name(spark, documents, tmp_path):
    expected = {
        "😀 Token = 'hunter22'": "assign:2:19",
        "password = short": "",
        "apikey=AKIA" + "1" * 24: "assign:0:35,access:7:35,hex:11:35",
        "0" * 23 + "api_key:abcdef": "hex:0:24,assign:23:37",
        None: "",
    }
    documents(*expected).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(expected.values())
    for row in rows:
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == row.spans.count(kind) for kind in REFERENCE_PATTERNS
        )


def test_detects_random_keys_in_every_encoding(documents):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ENCODINGS.values()
        for size in (22, 40, 200) * 25
    ]
    rows = collect_dicts(
        find_secrets(documents(*(f"é {key}." for key in keys)), patterns=())
    )
    detected_kinds = [
        span["kind"]
        for row, key in zip(rows, keys)
        for span in row["secrets"]
        if span["end"] == 2 + len(key)
    ]
    assert len(detected_kinds) >= 0.96 * len(keys)
    assert set(detected_kinds) == {f"random_{name}" for name in ENCODINGS}


def test_does_not_flag_benign_long_strings(documents):
    benign_strings = [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONS",
        "getUserAccountByIdentifier2",
        "example/en/2024/some-long-article-name",
        "MAXIMUM_NUMBER_OF_RETRIES_V2",
        "123e4567-e89b-12d3-a456-426614174000",
        "73018264950172836459081726",
        "A1" * 20,
        "-" * 40,
        ENCODINGS["base64"],
        # Perfectly uniform but sequential, so only the adjacent-character tests can reject it.
        "0123456789ABCDEF" * 4,
    ]
    assert (
        find_secrets(documents(" ".join(benign_strings)), patterns=()).first().secrets
        == []
    )


def test_significance_level_rises_only_with_excess_false_positives():
    uniform_counts = [round(1000 * (1 - level)) for level in SIGNIFICANCE_LEVELS]
    assert select_significance_level(uniform_counts, 0.05) == SIGNIFICANCE_LEVELS[0]
    assert (
        select_significance_level([1, 1, 1, 0, 0, 0, 0, 0], 0.05)
        == SIGNIFICANCE_LEVELS[0]
    )
    inflated_counts = [
        count + extra
        for count, extra in zip(uniform_counts, (3000, 1500, 400, 60, 5, 0, 0, 0))
    ]
    assert select_significance_level(inflated_counts, 0.05) == SIGNIFICANCE_LEVELS[3]


def test_calibration_suppresses_short_identifiers_and_still_detects_long_keys(
    documents,
):
    rng = random.Random(2)
    words = "Buf Cfg Copy Dump Fix Get Job Key Lock Map Max Mux Pack Pkg Quick View Web Zip V2 X64".split()
    identifiers = ["".join(rng.choices(words, k=10))[:21] for _ in range(1500)]
    docs = documents(*identifiers, FAKE_SECRET)
    calibrated_levels = calibrate_levels(docs)
    assert set(calibrated_levels) == {("base62", 8)}
    default_rows, calibrated_rows = (
        find_secrets(docs, levels).filter("size(secrets) > 0").collect()
        for levels in ({}, calibrated_levels)
    )
    assert (
        len(calibrated_rows) < len(default_rows) / 2
        and calibrated_rows[-1].text == FAKE_SECRET
    )


def test_redaction_merges_overlapping_spans(documents):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        FAKE_SECRET: "#",
        f"\ufeff😀 {FAKE_SECRET}\ufeff token = '{'0a1b' * 7}.tail' end": "\ufeff😀 #\ufeff token = '#' end",
        "é passwd: hunter22 " * 20_000: "é passwd: # " * 20_000,
    }
    rows = collect_dicts(
        redact_secrets(
            with_conflicting_columns(
                documents(*expected, FAKE_SECRET), "secrets", "gap"
            ),
            "#",
        )
    )
    assert [row["text"] for row in rows] == [*expected.values(), "#"]
    assert preserves_conflicting_columns(rows, "secrets", "gap")
    assert redact_secrets(documents()).isEmpty()
