"""Market basket analysis. An item counts once per order, regardless of line count or quantity."""

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_not_blank
from tillroll.operators.cooccurrence import frequent_pairs
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize, stage
from tillroll.sources.tables import small_table

_ITEMSET_SCHEMA = (
    "sub_categories string, set_size int, order_count bigint, support double"
)


def products_bought_together(lines: DataFrame, min_shared_orders: int = 3) -> DataFrame:
    """Return product pairs in at least `min_shared_orders` orders. A `lift` of 1 means independence."""
    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return frequent_pairs(
        _select_basket_items(lines, "product_id"), min_shared_orders
    ).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared_baskets").alias("shared_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (
            F.col("shared_baskets").cast("double")
            * F.col("all_baskets")
            / count_product
        ).alias("lift"),
    )


def frequent_subcategory_sets(
    lines: DataFrame, min_support: float = 0.001, min_orders: int = 5
) -> DataFrame:
    """Return the frequent sub-category itemsets that meet both `min_support` and `min_orders`."""
    baskets = stage(
        _build_baskets(_select_basket_items(lines, "sub_category"), min_support),
        "baskets",
    )
    total_orders = baskets.count()
    min_count = max(min_orders, math.ceil(Decimal(str(min_support)) * total_orders), 1)
    if min_count > total_orders:
        return small_table(lines.sparkSession, [], _ITEMSET_SCHEMA)

    # FP-growth rounds minSupport * total_orders up, so subtract 0.5 to keep the threshold exact.
    fp_growth = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / total_orders)
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.array_sort("items"), "|").alias("sub_categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / total_orders).alias("support"),
    )


def _select_basket_items(lines: DataFrame, item_column: str) -> DataFrame:
    valid_lines = lines.filter(is_not_blank("order_id") & is_not_blank(item_column))
    return valid_lines.select(
        F.col("order_id").alias("basket"), F.col(item_column).alias("item")
    )


def _build_baskets(basket_items: DataFrame, min_support: float) -> DataFrame:
    """Return one row of `items` per basket, pruning items on too few lines to be frequent.

    At most (average lines per basket) / `min_support` items remain, apart from the safety margin
    below, so basket size is bounded regardless of table size.
    """
    # The approximate basket count can be off by a few percent, so halve it as a safety margin.
    min_line_count = basket_items.select(
        F.approx_count_distinct("basket") / 2 * min_support
    ).scalar()
    line_counts = basket_items.groupBy("item").count()
    candidate_items = materialize(line_counts.filter(F.col("count") >= min_line_count))
    return (
        lookup_join(basket_items, candidate_items, ["item"])
        .groupBy("basket")
        .agg(
            F.collect_set(F.when(F.col("count").isNotNull(), F.col("item"))).alias(
                "items"
            )
        )
        .select("items")
    )
