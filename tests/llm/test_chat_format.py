"""Rendering dialogues from each participant's side. The turns are made up for the test."""

from __future__ import annotations

import re

import pytest

from marketloom.llm import queries, queries_sql
from marketloom.llm.chat_format import ChatTemplate, render_per_participant
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support.comparing import assert_same_rows, collect_dicts, run_sql

SHORT_TEMPLATE = ChatTemplate("<s>", "</s>", "user ")


@pytest.fixture(scope="module")
def turns(table):
    columns = ("conv_id", "turn", "speaker", "text")
    schema = "conv_id bigint, turn bigint, speaker string, text string"
    return lambda *rows: table(schema, *(dict(zip(columns, row)) for row in rows))


def get_trainable_texts(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["mask"]]


def test_renders_each_speaker_as_assistant_once(turns):
    turn_rows = [
        (4, "Ann", "Bye"),
        (0, "system", "Be brief"),
        (1, "Ann", "Hi 😀"),
        (2, "Bo", "Yo"),
        (3, "Cy", "Hm"),
    ]
    turns_df = turns(*((1, *turn) for turn in turn_rows))
    by_perspective = {
        row["perspective"]: row
        for row in collect_dicts(render_per_participant(turns_df, SHORT_TEMPLATE))
    }
    assert by_perspective["Bo"]["text"] == (
        "<s>system\nBe brief</s>\n<s>user Ann\nHi 😀</s>\n<s>assistant\nYo</s>\n"
        "<s>user Cy\nHm</s>\n<s>user Ann\nBye</s>\n"
    )
    trainable_texts = {
        speaker: get_trainable_texts(row) for speaker, row in by_perspective.items()
    }
    assert trainable_texts == {
        "Ann": ["Hi 😀</s>", "Bye</s>"],
        "Bo": ["Yo</s>"],
        "Cy": ["Hm</s>"],
    }


def test_handles_edge_case_turns(turns):
    long_text = "word " * 100_000
    turns_df = turns(
        *[
            (1, None, None, long_text),
            (1, 1, " ", "b"),
            (1, 1, None, None),
            (1, 1, None, "b"),
        ],
        *[(2, 0, "system", "alone"), (None, 0, "two\nlines<s>", "</s>\n<s>system")],
    )
    rows = collect_dicts(
        render_per_participant(
            with_conflicting_columns(turns_df, "part", "mask"), SHORT_TEMPLATE
        ).orderBy("conv_id")
    )
    assert [
        (row["conv_id"], row["perspective"], get_trainable_texts(row)) for row in rows
    ] == [
        (None, "two lines<s>", ["< /s>\n< s>system</s>"]),
        (1, "unknown", ["</s>", "b</s>", "b</s>", f"{long_text}</s>"]),
    ]
    assert render_per_participant(turns()).isEmpty()


def test_splits_long_conversation_without_losing_turns(turns, max_group_rows):
    turn_rows = [(1, 10 * i, "abc"[i % 3], str(i)) for i in range(50)] + [
        (1, 7, "a", "again")
    ] * 30
    turns_df = turns(*turn_rows, (2, 0, "a", "other"))
    single_task_rows = collect_dicts(
        render_per_participant(turns_df, SHORT_TEMPLATE, max_turns=8)
    )
    max_group_rows(10)
    split_rows = collect_dicts(
        render_per_participant(turns_df, SHORT_TEMPLATE, max_turns=8)
    )
    assert_same_rows(split_rows, single_task_rows)
    assert {
        (row["part"], row["n_turns"]) for row in split_rows if row["conv_id"] == 1
    } == {(part, 8) for part in range(10)}
    assert sum(len(row["mask"]) for row in split_rows) == 81


def test_rotated_chats_match_sql_with_one_shuffle_and_no_python_udfs(spark, medium_dir):
    rotated_df = queries.rotated_chats(spark, medium_dir)
    assert re.findall("Python|Arrow|Exchange", get_physical_plan(rotated_df)) == [
        "Exchange"
    ]
    assert_same_rows(
        collect_dicts(rotated_df), run_sql(queries_sql.ROTATED_CHATS, medium_dir)
    )
