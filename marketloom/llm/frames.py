"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.expressions import aliased_columns
from marketloom.operators.ranking import top_per_group
from marketloom.runtime import materialize, session_setting

# By default an Arrow batch can hold a task's entire input, and both the JVM and Python keep off-heap copies of it.
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2 * 1024 * 1024


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of downstream projections or filters."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` using small Arrow batches, for plans that send full texts to Python workers."""
    with session_setting(df.sparkSession, _ARROW_BATCH_CONFIG_KEY, _SMALL_BATCH_BYTES):
        return materialize(df)


def configure_small_batches(spark: SparkSession) -> None:
    """Configure an application's session to use small Arrow batches, unless a batch size is already set."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _SMALL_BATCH_BYTES)


def balanced_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``label``, ``text``) pairs with equal label quotas, ranked in ``place``.

    The texts with the smallest hashes are selected, so the sample does not depend on partitioning. One scan estimates
    the distinct text count per label, and a second prefilters to about twice the quota before shuffling and ranking.
    """
    examples = examples.select("label", "text").dropna()
    label_counts = materialize(
        examples.groupBy("label").agg(
            *aliased_columns(texts="approx_count_distinct(text)")
        )
    )
    if not (rows_per_label := max_rows // max(1, label_counts.count())):
        raise ValueError(f"A sample of {max_rows} rows cannot hold all labels")
    sample_key = "xxhash64(text, 'sample') / pow(2, 64) + 0.5"
    candidates = (
        examples.join(F.broadcast(label_counts), "label")
        .filter(f"({sample_key}) * texts <= {2 * rows_per_label + 20}")
        .distinct()
    )
    return top_per_group(candidates, ["label"], [sample_key, "text"], rows_per_label)
