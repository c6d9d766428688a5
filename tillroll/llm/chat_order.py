"""Sort chat turns into the depth-first order of their prefix trees.

Sorting conversations lexicographically by their turns gives that order. It is computed on turn
hashes, so the text is shuffled once, directly to its final partition. Range partitioning avoids
skew by spreading very common prefixes and oversized conversations across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import join_decisions, text_or_empty
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize, stage

_TURN_ORDER = ("turn", "role", "text")


def sort_depth_first(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn's `conv_id`, `part`, `last_part`, `role` and `text`, in sorted partitions.

    A part is up to `turns_per_part` consecutive turns of a conversation. Its turns are contiguous
    and ordered, and parts that share a prefix are adjacent.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = _with_parts(turns, turns_per_part)
    part_key = F.xxhash64("conv_id", "part")
    return (
        join_decisions(
            turns, part_key, _rank_parts_depth_first(turns, part_key), "left"
        )
        .repartitionByRange("place", "conv_id", "part")
        .sortWithinPartitions("place", "conv_id", "part", *_TURN_ORDER)
        .select("conv_id", "part", "last_part", "role", "text")
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `last_part`. Only multipart conversations need their turns ranked."""
    conv_key = F.xxhash64("conv_id")
    turn_counts = turns.groupBy(conv_key.alias("key")).count()
    oversized_keys = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).drop("count")
    )
    single_part = turns.withColumns(
        dict.fromkeys(("part", "last_part"), F.lit(0).cast("long"))
    )
    if oversized_keys.isEmpty():
        return single_part

    def to_part_index(rank_column: str) -> Column:
        return F.call_function("div", F.col(rank_column), F.lit(turns_per_part))

    ranked = _with_ranks(join_decisions(turns, conv_key, oversized_keys, "left_semi"))
    multipart = ranked.select(
        *turns.columns, to_part_index("rank"), to_part_index("last_rank")
    )
    return join_decisions(single_part, conv_key, oversized_keys, "left_anti").union(
        multipart
    )


def _with_ranks(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based `rank` in its conversation, and the conversation's `last_rank`."""
    # Stage a unique id per row so that even duplicate rows can span several range partitions.
    with_ids = stage(
        turns.withColumn("copy", F.monotonically_increasing_id()), "long-chats"
    )
    position_columns = {
        "range": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    ordered = stage(
        with_ids.orderBy("conv_id", *_TURN_ORDER, "copy").withColumns(position_columns),
        "ranked",
    )

    partition_stats = ordered.groupBy("conv_id", "range").agg(
        F.count("*").alias("turns"), F.max("row").alias("last_row")
    )
    conv_window = Window.partitionBy("conv_id")
    partition_last_rank = F.sum("turns").over(conv_window.orderBy("range")) - 1
    offsets = partition_stats.select(
        "conv_id",
        "range",
        (partition_last_rank - F.col("last_row")).alias("offset"),
        (F.sum("turns").over(conv_window) - 1).alias("last_rank"),
    )
    with_offsets = lookup_join(
        ordered, materialize(offsets), ["conv_id", "range"], "inner"
    )
    return with_offsets.withColumn("rank", F.col("row") + F.col("offset"))


def _rank_parts_depth_first(turns: DataFrame, part_key: Column) -> DataFrame:
    """Return the `key` and depth-first position (`place`) of parts that share their first turn."""
    hashed_turn = F.struct("turn", F.xxhash64("role", "text").alias("hash"))
    paths = materialize(
        turns.groupBy(part_key.alias("key"))
        .agg(F.sort_array(F.collect_list(hashed_turn))["hash"].alias("path"))
        .withColumn("opening", F.col("path")[0])
    )
    shared_roots = materialize(
        paths.groupBy("opening").count().filter(F.col("count") > 1).drop("count")
    )
    ordered = lookup_join(paths, shared_roots, ["opening"], "left_semi").orderBy(
        "path", "key"
    )
    return materialize(
        ordered.select("key", F.monotonically_increasing_id().alias("place"))
    )
