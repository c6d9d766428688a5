"""Exact medians and other order statistics, for any row count and cardinality.

Spark's built-in `median` collects every distinct value of a group in one task. This module selects
values by rank instead. The first pass builds a logarithmic histogram to find the bucket containing
the target rank. While that bucket has more than one distinct value, another pass splits it into
linear sub-buckets and keeps the one containing the rank. Every pass aggregates before the shuffle,
so only histograms of bounded size are shuffled.

Low-cardinality values such as ratings take one pass; prices or amounts usually take two.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Context, Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import nan_to_null, named
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

Number = int | float | Decimal
# Maps a group's value count n to the 1-based target rank.
RankFunction = Callable[[Column], Column]

# Buckets are 1.6% wide, so fewer than 200,000 of them cover every double.
_BUCKETS_PER_LOG_UNIT = 64
# Sub-buckets per refinement. A histogram kept on the executors can be finer than a collected one.
_COLLECTED_SLICES = 2**14
_GROUP_SLICES = 2**20
_MEDIAN_RANKS = {
    "_lower": lambda n: F.ceil(n / 2),
    "_upper": lambda n: F.floor(n / 2) + 1,
}


def exact_median(df: DataFrame, column: str) -> float | Decimal | None:
    """Return the median of `column`, ignoring null and NaN, or `None` if there are no values.

    For an even count, the two middle values are averaged. Decimal columns yield an exact `Decimal`.
    """
    values = df.filter(nan_to_null(df, column).isNotNull()).select(
        named(column).alias("_value")
    )
    histogram = _build_histogram(values, _log_bucket()).collect()
    count = sum(bucket["_count"] for bucket in histogram)
    if count == 0:
        return None
    ranks = ((count + 1) // 2, count // 2 + 1)
    values_by_rank = _select_values_at_ranks(values, histogram, 0, set(ranks))
    return _midpoint(*(values_by_rank[rank] for rank in ranks))


def exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | Decimal | None]:
    """Return each column's `exact_median`, sharing table scans if all columns have the same type."""
    if len(columns) == 1 or len({df.schema[name].dataType for name in columns}) > 1:
        return {name: exact_median(df, name) for name in columns}
    values = df.unpivot([], list(map(named, columns)), "column", "amount")
    stats = order_statistics(values, ["column"], "amount", _MEDIAN_RANKS).select(
        "column", *_MEDIAN_RANKS
    )
    return dict.fromkeys(columns) | {
        name: _midpoint(*middle) for name, *middle in stats.collect()
    }


def group_medians(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Return the keys and exact median (double column `name`) of each group that has values."""
    lower, upper = (F.col(statistic).cast("double") for statistic in _MEDIAN_RANKS)
    stats = order_statistics(df, keys, column, _MEDIAN_RANKS)
    return stats.select(*keys, (lower / 2 + upper / 2).alias(name))


def order_statistics(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Return one row per group that has values, with its keys and the value at each of `ranks`.

    Null and NaN values are ignored, and a null key forms its own group. There is no limit on the
    size or number of groups.
    """
    values = df.filter(nan_to_null(df, column).isNotNull()).select(
        *keys, named(column).alias("_value")
    )
    target_ranks = [
        F.struct(
            F.lit(name).alias("_statistic"),
            rank(F.col("_total")).cast("long").alias("_rank"),
        )
        for name, rank in ranks.items()
    ]
    histogram = (
        _build_histogram(values, _log_bucket(), keys)
        .withColumn("_total", F.sum("_count").over(Window.partitionBy(*keys)))
        .select("*", F.inline(F.array(*target_ranks)))
    )
    buckets = materialize(_find_rank_buckets(histogram, keys))

    is_unresolved = F.col("_low") < F.col("_high")
    while not buckets.filter(is_unresolved).isEmpty():
        candidates = lookup_join(
            values, buckets.filter(is_unresolved), keys, "inner"
        ).filter(F.col("_value").between(F.col("_low"), F.col("_high")))
        sub_bucket = _linear_bucket(F.col("_low"), F.col("_high"), _GROUP_SLICES)
        histogram = _build_histogram(
            candidates, sub_bucket, [*keys, "_statistic", "_rank"]
        )
        buckets = materialize(
            buckets.filter(~is_unresolved).unionByName(
                _find_rank_buckets(histogram, keys)
            )
        )

    return buckets.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_statistic") == name, F.col("_low"))).alias(name)
            for name in ranks
        )
    )


def _log_bucket() -> list[Column]:
    value = F.col("_value").cast("double")
    return [F.signum(value), F.rint(F.log(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)]


def _linear_bucket(low: Column, high: Column, num_buckets: int) -> list[Column]:
    # The bounds never span zero, so these differences cannot overflow.
    fraction = (F.col("_value") - low).cast("double") / (high - low).cast("double")
    return [F.floor(fraction * num_buckets)]


def _build_histogram(
    values: DataFrame, bucket: list[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the count, min and max per bucket. Buckets are disjoint, so they sort by `_low`."""
    histogram = values.groupBy(*keys, *bucket).agg(
        F.count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    return histogram.select(*keys, "_count", "_low", "_high")


def _find_rank_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing each statistic, with its rank relative to the bucket's start."""
    window = Window.partitionBy(*keys, "_statistic").orderBy("_low")
    rank_offset = F.sum("_count").over(window) - F.col("_count")
    return (
        histogram.withColumn("_rank", F.col("_rank") - rank_offset)
        .filter(F.col("_rank").between(1, F.col("_count")))
        .select(*keys, "_statistic", "_rank", "_low", "_high")
    )


def _select_values_at_ranks(
    values: DataFrame, histogram: list[Row], rank_offset: int, ranks: set[int]
) -> dict[int, Number]:
    """Return the values at `ranks`, given a histogram preceded by `rank_offset` smaller values."""
    values_by_rank = {}
    for count, low, high in sorted(histogram, key=lambda bucket: bucket["_low"]):
        bucket_ranks = {
            rank for rank in ranks if rank_offset < rank <= rank_offset + count
        }
        if bucket_ranks and low == high:
            values_by_rank |= dict.fromkeys(bucket_ranks, low)
        elif bucket_ranks:
            candidates = values.filter(F.col("_value").between(low, high))
            sub_bucket = _linear_bucket(F.lit(low), F.lit(high), _COLLECTED_SLICES)
            values_by_rank |= _select_values_at_ranks(
                values,
                _build_histogram(candidates, sub_bucket).collect(),
                rank_offset,
                bucket_ranks,
            )
        rank_offset += count
    return values_by_rank


def _midpoint(lower: Number, upper: Number) -> float | Decimal:
    if isinstance(lower, Decimal):
        context = Context(prec=2 * 38)
        return context.divide(context.add(lower, upper), 2)
    return lower / 2 + upper / 2
