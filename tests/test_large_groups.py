"""Tests that the code paths for groups too large for one task give exactly the same results as the default paths."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest

from marketloom.operators import matching
from marketloom.operators.banners.profiles import track_recent_titles
from marketloom.operators.components import connected_components
from marketloom.operators.matching import match_in_order, match_large_groups
from marketloom.operators.ranking import has_oversized_group, number_rows
from marketloom.plans import banners, reviews, reviews_sql
from marketloom.runtime import session_setting
from tests.support.brute_force import EXPECTED, Tables
from tests.support.brute_force.banners import match_greedily, build_title_history
from tests.support.brute_force.tables import group_rows
from tests.support.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)

MATCH_ROWS_SCHEMA = "id bigint, group string, is_right boolean, rank int, identities array<string>, payload struct<id: bigint>"


def make_conflicting_rows(
    seed: int, groups: int, rows_per_group: int, spellings: int
) -> list[dict]:
    """Generate rows with low-cardinality match keys, so that many rows compete for the same match."""
    rng = random.Random(seed)
    return [
        {
            "id": row_id,
            "group": str(row_id // rows_per_group),
            "is_right": rng.random() < 0.5,
            "rank": rng.randrange(5),
            "identities": [
                rng.choice([None, str(rng.randrange(spellings))]) for _ in range(4)
            ],
            "payload": {"id": row_id},
        }
        for row_id in range(groups * rows_per_group)
    ]


def reference_greedy_matches(rows: list[dict]) -> list[tuple]:
    matches = []
    for members in group_rows(
        sorted(rows, key=lambda row: (row["rank"], row["id"])), "group"
    ).values():
        rows_by_side = group_rows(members, "is_right")
        group_matches = match_greedily(rows_by_side[False,], rows_by_side[True,])
        matches += [
            (left and left["id"], right and right["id"], level)
            for left, right, level in group_matches
        ]
    return sorted(matches, key=repr)


def test_range_partitioned_row_numbers_match_window_row_numbers(table, max_group_rows):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["hot"] * 6 + ["a", "b", None]),
            "score": rng.choice([None, 1, 2]),
        }
        for _ in range(300)
    ]
    df = table("id bigint, key string, score int", *rows)
    assert not has_oversized_group(df, ["key"])
    max_group_rows(100)
    assert has_oversized_group(df, ["key"])
    for keys in (["key"], []):
        with session_setting(
            df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", False
        ):
            by_ranges, by_window = (
                number_rows(df, keys, ["score DESC", "id"], "n", split)
                for split in (True, False)
            )
        assert collect_tuples(by_ranges) == collect_tuples(by_window)


def test_long_shuffled_chain_and_star_graph_form_two_components(table):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (500, 999),
    ]
    components_df = connected_components(
        table("a bigint, b bigint", *({"a": a, "b": b} for a, b in edges))
    )
    assert dict(collect_tuples(components_df)) == dict.fromkeys(
        range(1, 300), 0
    ) | dict.fromkeys([*range(501, 600), 999], 500)


def test_earlier_row_takes_precedence_over_later_row_with_better_match(table):
    rows = [
        {"is_right": False, "rank": 1, "identities": ["old link", "title"]},
        {"is_right": False, "rank": 2, "identities": ["link", None]},
        {"is_right": True, "rank": 1, "identities": ["link", "title"]},
    ]
    df = table(
        MATCH_ROWS_SCHEMA,
        *(
            row | {"group": "site", "payload": {"id": row_id}}
            for row_id, row in enumerate(rows, 1)
        ),
    )
    assert collect_tuples(match_in_order(df, 3, 3), "left.id", "right.id", "level") == [
        (1, 3, 1),
        (2, None, None),
    ]


def test_matching_within_tasks_equals_greedy_reference(table):
    rows = make_conflicting_rows(seed=1, groups=150, rows_per_group=14, spellings=3)
    matches = match_in_order(table(MATCH_ROWS_SCHEMA, *rows), len(rows), 14)
    assert collect_tuples(
        matches, "left.id", "right.id", "level"
    ) == reference_greedy_matches(rows)


@pytest.mark.parametrize(
    "max_contenders", [30, 8, 0], ids=["as bare rows", "partly in blocks", "by bidding"]
)
def test_matching_large_groups_equals_greedy_reference(table, max_contenders):
    rows = make_conflicting_rows(seed=2, groups=12, rows_per_group=30, spellings=4)
    matches = match_large_groups(table(MATCH_ROWS_SCHEMA, *rows), max_contenders)
    assert collect_tuples(
        matches, "left.id", "right.id", "level"
    ) == reference_greedy_matches(rows)


@pytest.mark.parametrize(("task_rows", "most_passes"), [(2500, 0), (800, 6)])
def test_long_conflict_chain_resolves_in_few_passes(
    table, max_group_rows, monkeypatch, task_rows, most_passes
):
    # Each left row's preferred match ends up assigned to the preceding left row.
    left_rows = [
        {"is_right": False, "identities": [f"link {i - 1}", f"title {i}"]}
        for i in range(1000)
    ]
    right_rows = [
        {"is_right": True, "identities": [f"link {i}", f"title {i}"]}
        for i in range(1000)
    ]
    one_to_one_rows = [
        {"is_right": bool(i % 2), "identities": [f"own {i // 2}", None]}
        for i in range(1000)
    ]
    rows = [
        row | {"id": row_id, "group": "site", "rank": 1, "payload": {"id": row_id}}
        for row_id, row in enumerate(left_rows + right_rows + one_to_one_rows)
    ]
    max_group_rows(task_rows)
    monkeypatch.setattr(
        matching,
        "_winning_bids",
        winning_bids_spy := Mock(wraps=matching._winning_bids),
    )
    matches = match_in_order(table(MATCH_ROWS_SCHEMA, *rows), len(rows), len(rows))
    expected = {(left, 1000 + left, 1) for left in range(1000)} | {
        (left, left + 1, 0) for left in range(2000, 3000, 2)
    }
    assert collect_tuples(matches, "left.id", "right.id", "level") == sorted(
        expected, key=repr
    )
    assert winning_bids_spy.call_count <= most_passes


def test_bidding_terminates_when_one_block_resolves_all_left_rows(table):
    row_specs = [
        (False, ["a", "b"]),
        (False, ["a", "b"]),
        (True, ["a", "b"]),
        *[(True, [None, "b"])] * 3,
    ]
    rows = [
        {
            "id": row_id,
            "group": "site",
            "is_right": is_right,
            "rank": 1,
            "identities": match_keys,
            "payload": {"id": row_id},
        }
        for row_id, (is_right, match_keys) in enumerate(row_specs)
    ]
    assert collect_tuples(
        match_large_groups(table(MATCH_ROWS_SCHEMA, *rows), 5),
        "left.id",
        "right.id",
        "level",
    ) == reference_greedy_matches(rows)


def test_matches_oversized_group_of_duplicates_alongside_small_groups(
    table, max_group_rows
):
    rows = make_conflicting_rows(seed=3, groups=40, rows_per_group=10, spellings=3)
    for row in rows[:200]:
        row.update(group="copies", identities=["same"] * 4)
    max_group_rows(20)
    matches = match_in_order(table(MATCH_ROWS_SCHEMA, *rows), len(rows), 200)
    assert collect_tuples(
        matches, "left.id", "right.id", "level"
    ) == reference_greedy_matches(rows)


def test_chunked_title_history_matches_reference(table, max_group_rows):
    rng = random.Random(4)
    titles_by_site = {
        str(cardinality): [f"t{rng.randrange(cardinality)}" for _ in range(60)]
        for cardinality in (3, 7, 8, 40)
    }
    rows = [
        {"step": step, "brand_key": site, "title": title}
        for site in titles_by_site
        for step, title in enumerate(titles_by_site[site])
    ]
    max_group_rows(16)
    history_df = track_recent_titles(
        table("step bigint, brand_key string, title string", *rows), split=True
    )
    assert collect_tuples(history_df) == sorted(
        (site, build_title_history(titles), titles[-1])
        for site, titles in titles_by_site.items()
    )


@pytest.mark.parametrize("name", ["banner_dedupe", "banner_capture_job"])
def test_split_group_deduplication_matches_reference(
    spark, awkward_dir, max_group_rows, name
):
    max_group_rows(3)
    assert_same_rows(
        collect_dicts(getattr(banners, name)(spark, awkward_dir)),
        EXPECTED[name](Tables(awkward_dir)),
    )


def test_split_group_ranking_matches_reference(spark, small_dir, max_group_rows):
    max_group_rows(3)
    expected = run_sql(reviews_sql.PRODUCT_ISSUE_RATES, small_dir)
    assert_same_rows(
        collect_dicts(reviews.product_issue_rates(spark, small_dir)), expected
    )
