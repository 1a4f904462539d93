"""Join and union helpers shared across business domains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import is_in
from marketloom.runtime import materialize

# Maximum number of lookup rows that ``join_skewed`` broadcasts.
MAX_BROADCAST_KEYS_SETTING = "spark.marketloom.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 10_000

_BUCKETS = 4096
_SLOTS = 1 << 22


@dataclass(frozen=True)
class BucketedKey:
    """Key ``columns`` hashed into a fixed number of buckets, used to prune scans of a large table.

    ``neighbourhood`` is an expression over the columns that is equal for keys that tend to arrive together, such as
    the leading digits of an increasing ID. It affects only how much data is scanned, not correctness.
    """

    columns: tuple[str, ...]
    neighbourhood: str

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add each row's ``bucket``."""
        return df.selectExpr(
            "*", f"int(pmod(xxhash64({self.neighbourhood}), {_BUCKETS})) AS bucket"
        )

    def narrow(self, bucketed: DataFrame, target_keys: DataFrame) -> DataFrame:
        """Prefilter ``bucketed`` to the materialized ``target_keys`` without a shuffle; a few false positives may remain.

        A filter on the target buckets lets a scan of stored buckets skip row groups. The target key hashes,
        reduced to a fixed range, are then broadcast for a semi join.
        """
        keys = self.with_bucket(target_keys.select(*self.columns))
        buckets = sorted(
            row.bucket for row in keys.select("bucket").distinct().collect()
        )
        hash_slot = f"int(pmod(xxhash64({', '.join(self.columns)}), {_SLOTS})) AS _slot"
        candidates = bucketed.filter(is_in("bucket", buckets)).selectExpr(
            "* EXCEPT (bucket)", hash_slot
        )
        return candidates.join(
            F.broadcast(keys.selectExpr(hash_slot).distinct()), "_slot", "left_semi"
        ).drop("_slot")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a derived lookup table with one row per key.

    The lookup is materialized first, so Spark knows its size and broadcasts it if it is small enough. Otherwise,
    both join inputs come directly from a shuffle, the only plan shape in which adaptive query execution splits
    a skewed key across tasks. Joining directly to an aggregate would leave that key in a single task.
    """
    return facts.join(materialize(lookup), list(keys), how)


def join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup with one row per ``key`` and that key's row count in ``count_column``.

    A fixed number of hot keys are broadcast, so their rows avoid the shuffle. Only the remaining rows are
    shuffled, and no remaining key can have more rows than the total divided by that number.
    """
    limit = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS)
        )
    )
    if lookup.count() <= limit:
        return df.join(F.broadcast(lookup), key, "left")
    hot_keys = materialize(lookup.orderBy(F.desc(count_column), key).limit(limit))
    joined_remainder = df.join(
        F.broadcast(hot_keys.select(key)), key, "left_anti"
    ).join(lookup, key, "left")
    return df.join(F.broadcast(hot_keys), key).unionByName(joined_remainder)


def flag_known_keys(
    incoming: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_known`` to the materialized ``incoming`` rows: whether their key exists in the much larger ``history``.

    The history is semi-joined to the incoming keys first, so for small batches it is scanned but not shuffled.
    """
    known_keys = (
        history.select(*keys)
        .join(incoming, list(keys), "left_semi")
        .distinct()
        .selectExpr("*", "true AS is_known")
    )
    return incoming.join(known_keys, list(keys), "left").fillna(False, ["is_known"])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
