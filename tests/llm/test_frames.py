"""Tests for the DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pytest

from marketloom.llm.frames import balanced_sample
from tests.support.comparing import collect_tuples


@pytest.fixture(scope="module")
def examples(spark):
    label_expr = "CASE WHEN id < 3 THEN 'rare' WHEN id % 2 = 0 THEN 'common' WHEN id % 3 = 0 THEN 'copied' END AS label"
    return spark.range(30_000).selectExpr(
        label_expr, "string(if(label = 'copied', id % 4, id)) AS text"
    )


def test_samples_distinct_texts_per_label_regardless_of_partitioning(examples):
    sample_df = balanced_sample(examples, 30)
    assert collect_tuples(sample_df.groupBy("label").count()) == [
        ("common", 10),
        ("copied", 2),
        ("rare", 3),
    ]
    assert collect_tuples(
        balanced_sample(examples.repartition(5), 30)
    ) == collect_tuples(sample_df)


def test_raises_when_label_count_exceeds_sample_size(examples):
    with pytest.raises(ValueError, match="all labels"):
        balanced_sample(examples, 2)
