"""Skew-aware lookup joins that avoid shuffling a hot key into a single task."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillroll.operators.bit_sets import MAX_USEFUL_MEMBERS, split_by_bit_set
from tillroll.session import shuffle_partitions

# Expected number of sampled rows for a key that holds one task's share of the input.
_SAMPLES_PER_TASK = 100
_MIN_TASKS = 100
_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, so nulls match as they do in `groupBy`.

    `how` is one of inner, left, left_semi and left_anti. The key columns come from `left`.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sparse: bool = False,
) -> DataFrame:
    """Apply `join_on` to possibly skewed `rows` and a `lookup` with one or a few rows per key.

    The lookup is measured first and broadcast if it fits `spark.sql.autoBroadcastJoinThreshold`,
    which avoids shuffling `rows`. A larger lookup falls back to `shuffled_join`.

    Both inputs may be read more than once, so pass scans or materialised results.
    """
    if fits_broadcast(lookup):
        return join_on(rows, F.broadcast(lookup), keys, how)
    return shuffled_join(rows, lookup, keys, how, sparse)


def shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    sparse: bool = False,
) -> DataFrame:
    """Use a broadcast join for the hot and null keys of `rows`, and a shuffle join for the rest.

    Only the lookup rows for those keys are broadcast. Set `sparse` if the lookup matches few rows:
    a bit set of its keys then keeps most unmatched rows out of the shuffle, at the cost of an
    extra scan.
    """
    join_cold = (
        _sparse_join if sparse and lookup.count() <= MAX_USEFUL_MEMBERS else _merge_join
    )
    is_hot = build_hot_key_predicate(rows, keys)
    if is_hot is None:
        return join_cold(rows, lookup, keys, how)
    hot_joined = join_on(
        rows.filter(is_hot), F.broadcast(lookup.filter(is_hot)), keys, how
    )
    return join_cold(rows.filter(~is_hot), lookup, keys, how).unionByName(hot_joined)


def _merge_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Force a sort-merge join so the planner cannot broadcast a lookup whose size it underestimates.
    return join_on(rows, lookup.hint("merge"), keys, how)


def _sparse_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    candidates, unmatched = split_by_bit_set(rows, lookup, _key_hash(rows, keys))
    joined = _merge_join(candidates, lookup, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within the session's broadcast threshold.

    The size is computed from the rows, because the planner's estimate is based on compressed file
    sizes and is unreliable after an aggregation.
    """
    threshold = _broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    return (df.agg(F.sum(_row_bytes(df.schema))).first()[0] or 0) <= threshold


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _row_bytes(schema: StructType) -> Column:
    lengths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    return sum(lengths, F.lit(_BYTES_PER_FIELD * len(schema)).cast("long"))


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys of `rows`, or None if there are none.

    A key is hot if it fills a shuffle partition or 1% of `rows`. A sampled null key is always hot.
    Frequencies are estimated by aggregating a sample, and at most about one hash per partition is
    collected to the driver. Misclassifying a key affects performance but not correctness.
    """
    sample_size = _SAMPLES_PER_TASK * max(
        _MIN_TASKS, shuffle_partitions(rows.sparkSession)
    )
    key_hash = _key_hash(rows, keys)
    sample_counts = (
        rows.select(key_hash.alias("hash"))
        .sample(min(1.0, sample_size / max(1, rows.count())), seed=0)
        .groupBy("hash")
        .count()
    )
    is_null = F.col("hash") == F.xxhash64(F.lit(None))
    hot_hashes = sample_counts.filter(
        (F.col("count") >= _SAMPLES_PER_TASK) | is_null
    ).collect()
    return key_hash.isin([row.hash for row in hot_hashes]) if hot_hashes else None


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash `keys` after casting to their types in `rows`, so a lookup's key types may differ."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))
