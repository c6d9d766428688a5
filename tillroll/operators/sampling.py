"""Exact-size stratified sampling that is independent of input partitioning.

Uses systematic sampling in random order: each stratum's rows are ordered by a seeded content hash,
and evenly spaced positions are selected from a random start. Duplicate rows occupy adjacent
positions, so each copy can be selected even though they share a hash.

No full sort is needed. A histogram of the hashes identifies the few buckets that contain a selected
position, and only their rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import content_hash
from tillroll.operators.joins import lookup_join
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize

# Minimum number of buckets per sampled row, which limits the fraction of buckets shuffled.
_BUCKETS_PER_DRAW = 20


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample min(`size`, n) of each stratum's n rows with equal probability, without replacement.

    Adds `stratum_size` (n) and `weight`, the number of rows that each sampled row represents.
    """
    # Use at least as many buckets as shuffle partitions so that each bucket fits in a task.
    # Buckets are contiguous hash ranges, so their number does not affect the sample.
    bucket_bits = max(
        _BUCKETS_PER_DRAW * size, shuffle_partitions(df.sparkSession)
    ).bit_length()
    bucket = F.shiftright("_hash", 64 - bucket_bits)
    hashed = df.withColumn("_hash", content_hash(df.columns, seed)).withColumn(
        "_bucket", bucket
    )

    n = F.col("stratum_size")
    sample_size = F.least(n, F.lit(size))
    start = F.pmod(content_hash(strata, seed), n)

    def count_samples(prefix_length: Column) -> Column:
        return F.call_function("div", prefix_length * sample_size + start, n)

    sample_count = count_samples(F.col("_before") + F.col("_rows")) - count_samples(
        F.col("_before")
    )
    stratum_window = Window.partitionBy(*strata)
    selected_buckets = materialize(
        hashed.groupBy(*strata, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumn("stratum_size", F.sum("_rows").over(stratum_window))
        .withColumn(
            "_before",
            F.sum("_rows").over(stratum_window.orderBy("_bucket")) - F.col("_rows"),
        )
        .filter(sample_count > 0)
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*strata, "_bucket").orderBy("_hash", *df.columns)
    return (
        lookup_join(hashed, selected_buckets, [*strata, "_bucket"], "inner")
        .groupBy(*hashed.columns, "stratum_size", "_before")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_rows").over(bucket_window) - F.col("_rows"),
        )
        .withColumn(
            "_copy", F.explode(F.array_repeat(F.lit(True), sample_count.cast("int")))
        )
        .select(*df.columns, "stratum_size", (n / sample_size).alias("weight"))
    )
