"""Tests for reading manually supplied and crawler-generated source files."""

from __future__ import annotations

import hashlib
import os
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from marketloom.functions.dates import DateRange
from marketloom.operators.banners.capture import with_fingerprint
from marketloom.plans import prices, reviews
from marketloom.runtime import session_setting, get_shared_folder
from marketloom.sources.csv_files import read_catalog_csv, read_sheet_files
from marketloom.sources.file_folders import (
    read_json_files,
    read_review_files,
    with_downloaded_images,
)
from marketloom.sources.snapshot_files import read_snapshots
from marketloom.sources.summary_store import SummaryStore
from tests.support.comparing import read_json_records, collect_tuples


def write(path, text: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding)
    return str(path)


@pytest.mark.parametrize(
    ("content", "encoding"),
    [
        (
            '상품코드, PRICE ,name_en\nab,1,Old\n ab ,"₩2,000","Two\nlines"\n,3,None\n',
            "utf-8-sig",
        ),
        (
            'no,what.is,`called`,local,costs\n1,ab,Old,,1\n2,AB,"Two\nlines",nan,2000\n',
            "utf-8",
        ),
    ],
)
def test_catalog_columns_are_resolved_by_alias_or_position(
    spark, tmp_path, content, encoding
):
    catalog = prices.catalog_load(
        spark, "unused", write(tmp_path / "list.csv", content, encoding)
    )
    assert collect_tuples(catalog) == [("AB", "Two\nlines", "", 2000, "", "", 2)]


@pytest.mark.parametrize("content", ["", "code,price\n", "price\n1\n"])
def test_rejects_catalog_without_products(spark, tmp_path, content):
    with pytest.raises(ValueError, match="empty"):
        read_catalog_csv(spark, write(tmp_path / "list.csv", content))


def test_reads_all_review_file_layouts_and_counts_skipped_input(spark, tmp_path):
    # Synthetic test data, some of it intentionally malformed.
    files = {
        "a.json": '[{"id": 1}, 5]',
        "b.json": '{"reviews": [{"id": 2}]}',
        "more/c.json": '{"reviews": [], "items": [{"id": 3}]}',
        "d.jsonl": '{"id": 4}\n\n{"id": cut\n"text"\n',
        "e.json": '[{"id": 6}, {"id"',
        "notes.txt": '[{"id": 7}]',
    }
    for name, body in files.items():
        write(tmp_path / "in" / name, body, "utf-8-sig")
    reviews_df = reviews.review_files_read(
        spark, "unused", str(tmp_path / "out"), str(tmp_path / "in")
    )
    assert collect_tuples(reviews_df, "review_id") == [("1",), ("2",), ("3",), ("4",)]
    expected_counts = {
        "files": 5,
        "skipped_files": 1,
        "skipped_lines": 1,
        "skipped_entries": 2,
        "reviews": 4,
    }
    assert read_json_records(tmp_path / "out") == [expected_counts]


def test_sheet_reader_preserves_folder_name_and_row_order(spark, tmp_path):
    os.utime(write(tmp_path / "spend" / "old.csv", "x\n"), (0, 0))
    write(tmp_path / "spend" / "a+b report.xlsx.csv", 'title\n"da\nte",cost\n')
    sheet_df = read_sheet_files(spark, str(tmp_path), newest_only=True)
    assert collect_tuples(sheet_df, "folder", "source_file", "row_no", "cells") == [
        ("spend", "a+b report.xlsx", 1, ["title", None]),
        ("spend", "a+b report.xlsx", 2, ["da\nte", "cost"]),
    ]


def test_each_catalog_file_is_parsed_with_its_own_header(spark, tmp_path):
    write(tmp_path / "a.csv", "code,price\nA,100\n")
    write(tmp_path / "b.csv", "price,code\n200,B\n")
    assert collect_tuples(
        read_catalog_csv(spark, str(tmp_path)), "code", "list_price"
    ) == [("A", "100"), ("B", "200")]


def test_wide_sheet_rows_are_not_truncated(spark, tmp_path):
    cells = [*map(str, range(49)), "two,\nlines", *map(str, range(50))]
    write(
        tmp_path / "wide.csv",
        "title\n" + ",".join(f'"{cell}"' if "," in cell else cell for cell in cells),
    )
    assert (
        read_sheet_files(spark, str(tmp_path)).filter("row_no = 2").first().cells
        == cells
    )


def test_saved_responses_are_numbered_by_mtime_then_file_name(spark, tmp_path):
    names = ["z.json", *(f"page {number}.json" for number in range(1, 7))]
    for name in names:
        os.utime(write(tmp_path / name, "{}"), (0, 1000 if name == "z.json" else 2000))
    assert collect_tuples(
        read_json_files(spark, str(tmp_path)), "body_id", "file_name"
    ) == list(enumerate(names, 1))


def test_large_jsonl_file_is_split_across_partitions_and_preserves_order(
    spark, tmp_path
):
    write(
        tmp_path / "in" / "large.jsonl",
        "".join(f'{{"id": {number}}}\n0\n' for number in range(1, 2001)),
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 4096):
        lines_df = read_review_files(spark, str(tmp_path / "in")).filter("body != ''")
        assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 4
        reviews_df = reviews.review_files_read(
            spark, "unused", str(tmp_path / "out"), str(tmp_path / "in")
        )
    assert (
        reviews_df.count()
        == reviews_df.filter("string(item_no) = review_id").count()
        == 2000
    )


def test_rejects_snapshot_file_with_mismatched_header(spark, tmp_path):
    write(tmp_path / "2025-03-31.csv", "brand_key,banner_id\nsite,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_snapshots(spark, str(tmp_path)).collect()


def test_snapshot_date_is_parsed_from_file_name(spark, tmp_path):
    for name in ("banners_2025-03-30.json", "banners_2025-03-31.json", "latest.json"):
        write(
            tmp_path / name,
            '{"banner_id": 1, "is_fallback": 1, "is_primary_hero": false}',
        )
    assert read_snapshots(spark, str(tmp_path), "json").count() == 2
    latest_df = read_snapshots(
        spark, str(tmp_path), "json", DateRange.ending(date(2025, 3, 31), 1)
    )
    assert collect_tuples(
        latest_df, "snapshot_date", "is_fallback", "is_primary_hero"
    ) == [(date(2025, 3, 31), True, False)]


def test_downloaded_images_are_fingerprinted_by_content(table, tmp_path):
    write(tmp_path / "a.png", "bytes")
    nodes = table(
        "node_id int, img_file string", {"img_file": "a.png"}, {"img_file": "gone.png"}
    )
    fingerprinted_df = with_fingerprint(
        with_downloaded_images(nodes, str(tmp_path)).selectExpr("*", "'' AS image_key")
    )
    assert collect_tuples(fingerprinted_df, "node_id", "signature") == [
        (1, hashlib.sha1(b"bytes").hexdigest()[:16]),
        (2, ""),
    ]


def test_rejects_path_traversal_in_report_key(spark, tmp_path):
    with pytest.raises(ValueError, match="plain name"):
        SummaryStore(spark, str(tmp_path)).update("../other", spark.range(0))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
