"""Exact co-occurrence counts for frequent item pairs, with baskets of any size.

Pair generation is quadratic in basket size, and one basket may contain most items, so only baskets
known to be small are paired directly. Three techniques reduce the work for large baskets without
dropping any basket or qualifying pair:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Two items that share t baskets still
  share one after each item's t - 1 largest baskets are deferred. Candidate pairs are generated from
  the remaining memberships only, and the deferred baskets are checked afterwards.
* Basket pairs. An item in few large baskets is *light*. Two light items become a candidate only if
  they share two baskets, which is detected by grouping on pairs of each item's baskets.
* Tiling. The rest of a large basket is split into blocks that are paired block by block, so no
  task holds more than two of its blocks at a time.

Items that appear in many large baskets are still paired with every other item in those baskets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialize


def frequent_pairs(
    memberships: DataFrame,
    min_support: int,
    block_size: int = 64,
    light_threshold: int = 16,
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_support` baskets.

    `memberships` contains non-null (`basket`, `item`) rows and may have duplicates. Returns
    `item_a` < `item_b`, `shared_baskets`, each item's basket count as `baskets_a` and `baskets_b`,
    and the total basket count as `all_baskets`. A basket with more than `block_size` rows is large,
    and an item in at most `light_threshold` large baskets is light. Neither setting affects the
    result.
    """
    large_baskets, total_baskets = _measure_baskets(memberships, block_size)
    rare_items = (
        memberships.groupBy("item")
        .count()
        .filter(F.col("count") < min_support)
        .select("item")
    )
    memberships = lookup_join(
        memberships, materialize(rare_items), ["item"], "left_anti"
    )
    with_sizes = lookup_join(materialize(memberships), large_baskets, ["basket"])
    large_memberships = materialize(
        with_sizes.filter(F.col("size").isNotNull()).distinct()
    )
    small_baskets = materialize(
        with_sizes.filter(F.col("size").isNull())
        .groupBy("basket")
        .agg(F.collect_set("item").alias("firsts"))
        .select("firsts", F.lit(True).alias("counts"))
    )
    items = materialize(
        _frequent_items(small_baskets, large_memberships, min_support, light_threshold)
    )

    tiles = _build_tiles(
        _assign_candidate_groups(large_memberships, items, min_support), block_size
    )
    pairs = _count_pairs(small_baskets.unionByName(tiles, allowMissingColumns=True))
    for side in "ab":
        side_items = items.toDF(*(f"{name}_{side}" for name in items.columns))
        max_support = F.col("proposed") + F.size(f"aside_{side}")
        pairs = lookup_join(
            materialize(pairs), side_items, [f"item_{side}"], "inner"
        ).filter(~F.col(f"light_{side}") | (max_support >= min_support))
    return (
        _add_deferred_basket_counts(pairs, large_memberships, min_support)
        .filter(F.col("shared_baskets") >= min_support)
        .withColumn("all_baskets", F.lit(total_baskets).cast("long"))
    )


def _measure_baskets(memberships: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return the large baskets with their `size`, and the total basket count, in one pass."""
    sizes = memberships.groupBy("basket").agg(F.count("*").alias("size"))
    large_basket_key = F.when(F.col("size") > block_size, F.col("basket")).alias(
        "basket"
    )
    summary = materialize(
        sizes.groupBy(large_basket_key).agg(F.max("size"), F.count("*"))
    )
    summary = summary.toDF("basket", "size", "baskets")
    large_baskets = summary.filter(F.col("basket").isNotNull()).drop("baskets")
    return large_baskets, summary.select(F.sum("baskets")).first()[0] or 0


def _frequent_items(
    small_baskets: DataFrame,
    large_memberships: DataFrame,
    min_support: int,
    light_threshold: int,
) -> DataFrame:
    """Return each frequent item's basket count, `light` flag and deferred baskets (`aside`).

    All large baskets of a light item are deferred. Deferred baskets are sorted by descending size.
    """
    light_limit = max(light_threshold, min_support - 1) if min_support > 1 else 0
    occurrences = small_baskets.select(F.explode("firsts").alias("item")).union(
        large_memberships.select("item")
    )
    largest_baskets = (
        top_per_group(
            large_memberships, ["item"], [F.desc("size"), "basket"], light_limit + 1
        )
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "basket"))).basket.alias(
                "largest"
            )
        )
    )
    basket_ids = F.coalesce("largest", F.array())
    is_light = F.size(basket_ids) <= light_limit
    deferred = F.when(is_light, basket_ids).otherwise(
        F.slice(basket_ids, 1, min_support - 1)
    )
    return (
        occurrences.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
        .join(largest_baskets, "item", "left")
        .select("item", "baskets", is_light.alias("light"), deferred.alias("aside"))
    )


def _assign_candidate_groups(
    large_memberships: DataFrame, items: DataFrame, min_support: int
) -> DataFrame:
    """Assign items to candidate groups (`venue`): one large basket, or two for light items.

    `guest` flags the light items in single-basket groups.
    """
    eligible_items = items.filter(~F.col("light") | (F.size("aside") >= min_support))
    by_basket = lookup_join(
        large_memberships, eligible_items, ["item"], "inner"
    ).filter(~F.array_contains(F.slice("aside", 1, min_support - 1), F.col("basket")))
    by_basket_pair = (
        eligible_items.filter("light")
        .select("*", F.posexplode("aside").alias("place", "basket"))
        .filter(F.col("place") >= min_support - 2)
        .withColumn("other", F.explode(_slice_after_position("aside")))
    )
    return materialize(
        by_basket.select(F.array("basket").alias("venue"), "item", "light").union(
            by_basket_pair.select(F.array("basket", "other"), "item", F.lit(False))
        )
    ).withColumnRenamed("light", "guest")


def _build_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Return the items of each block pair in a group. `seconds` is null for a self-paired block.

    Light (`guest`) items get separate blocks, which are paired only with heavy (non-`guest`)
    blocks. `counts` is true if the tile represents a single basket that is not deferred for any of
    its items.
    """
    block = F.col("block")
    partner = F.col("partner")
    is_light = F.col("guest")
    heavy_blocks = F.col("host_blocks")
    light_blocks = F.col("guest_blocks")
    item_hash = F.xxhash64("item")
    block_counts = candidates.groupBy("venue").agg(
        F.ceil(F.count_if(~is_light) / block_size).alias("host_blocks"),
        F.ceil(F.count_if(is_light) / block_size).alias("guest_blocks"),
        F.count("*").alias("members"),
    )
    block_counts = materialize(
        block_counts.filter((heavy_blocks > 0) & (F.col("members") > 1))
    )
    block_id = F.when(
        is_light, heavy_blocks + F.pmod(item_hash, light_blocks)
    ).otherwise(F.pmod(item_hash, heavy_blocks))
    partner_count = F.when(is_light, heavy_blocks).otherwise(
        heavy_blocks + light_blocks
    )
    replicated = lookup_join(candidates, block_counts, ["venue"], "inner").select(
        "venue",
        "item",
        heavy_blocks,
        block_id.alias("block"),
        F.explode(F.sequence(F.lit(0), partner_count - 1)).alias("partner"),
    )
    low = F.least(block, partner).alias("low")
    high = F.greatest(block, partner).alias("high")
    tiles = replicated.groupBy("venue", heavy_blocks, low, high).agg(
        F.collect_list(F.when(block <= partner, F.col("item"))).alias("firsts"),
        F.collect_list(F.when(block > partner, F.col("item"))).alias("seconds"),
    )
    second_items = F.when(F.col("low") < F.col("high"), F.col("seconds"))
    adds_support = (F.size("venue") == 1) & (F.col("high") < heavy_blocks)
    return tiles.select(
        "firsts", second_items.alias("seconds"), adds_support.alias("counts")
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Return each candidate pair with `proposed`, the number of its tiles where `counts` is true."""
    return (
        tiles.select("*", F.posexplode("firsts").alias("place", "first"))
        .withColumn(
            "second", F.explode(F.coalesce("seconds", _slice_after_position("firsts")))
        )
        .groupBy(
            F.least("first", "second").alias("item_a"),
            F.greatest("first", "second").alias("item_b"),
        )
        .agg(F.count_if("counts").alias("proposed"))
    )


def _add_deferred_basket_counts(
    pairs: DataFrame, large_memberships: DataFrame, min_support: int
) -> DataFrame:
    """Add the deferred baskets that contain both items to each pair's count."""

    def build_probes(side: str, other_side: str) -> Column:
        # A light item needs no lookup, because its deferred list has all of its large baskets.
        baskets = F.array_except(f"aside_{other_side}", f"aside_{side}")
        return F.transform(
            F.filter(baskets, lambda _: ~F.col(f"light_{side}")),
            lambda basket: F.struct(
                basket.alias("basket"), F.col(f"item_{side}").alias("item")
            ),
        )

    known_support = F.col("proposed") + F.size(F.array_intersect("aside_a", "aside_b"))
    probes = F.concat(build_probes("a", "b"), build_probes("b", "a"))
    return (
        pairs.withColumns({"certain": known_support, "probes": probes})
        .filter(F.col("certain") + F.size("probes") >= min_support)
        .select("*", F.inline_outer("probes"))
        .join(large_memberships, ["basket", "item"], "left")
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg((F.max("certain") + F.count("size")).alias("shared_baskets"))
    )


def _slice_after_position(column: str) -> Column:
    return F.slice(column, F.col("place") + 2, F.size(column))
