"""Product analytics: regional rankings, revenue concentration and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_not_blank
from tillroll.functions.money import sum_money, safe_divide, round_to_cents, sum_units
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_on, lookup_join
from tillroll.operators.ranking import cumulative_share, top_per_group
from tillroll.sales.reports import PRODUCT_KEYS
from tillroll.sources.scratch import materialize


def top_products_per_region(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue per region, with their share of regional revenue."""
    products = lines.groupBy("region", *PRODUCT_KEYS).agg(
        F.sum("sales").alias("sales"),
        sum_money("sales").alias("total_sales"),
        sum_units("quantity").alias("total_quantity"),
    )
    top_k = top_per_group(
        products, ["region"], [F.desc("total_sales"), *PRODUCT_KEYS], k
    )
    # Rescan two columns: a window sum would put all of a region's products in one task.
    region_totals = lines.groupBy("region").agg(F.sum("sales").alias("whole"))
    return join_on(top_k, region_totals, ["region"], "inner").select(
        "region",
        "position",
        *PRODUCT_KEYS,
        "total_sales",
        "total_quantity",
        safe_divide(F.col("sales"), F.col("whole")).alias("region_share"),
    )


def product_revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, with their cumulative revenue share."""
    revenues = (
        lines.filter(is_not_blank("product_id"))
        .groupBy("product_id")
        .agg(F.sum("sales").alias("total_sales"))
        .filter(F.col("total_sales") > 0)
    )
    return cumulative_share(revenues, "total_sales", "product_id")


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group ids that refer to the same product across name and id changes.

    Groups are the connected components of ids linked by a shared name. Each id is returned with
    its group's minimum id, size and revenue.
    """
    id_name_pairs = materialize(
        lines.filter(is_not_blank("product_id"))
        .groupBy("product_id", "product_name")
        .agg(F.sum("sales").alias("sales"))
    )
    components = connected_components(_build_edges(id_name_pairs)).withColumnRenamed(
        "node", "product_id"
    )
    members = lookup_join(id_name_pairs, components, ["product_id"])
    products = members.groupBy("product_id", "component").agg(
        F.sum("sales").alias("sales")
    )

    # Most ids are singletons and can skip the second aggregation and join.
    singletons = products.filter(F.col("component").isNull()).select(
        "product_id",
        F.col("product_id").alias("group_id"),
        F.lit(1).cast("long").alias("group_size"),
        round_to_cents("sales").alias("group_sales"),
    )
    groups = materialize(
        products.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("product_id").alias("group_id"),
            F.count("*").alias("group_size"),
            sum_money("sales").alias("group_sales"),
        )
    )
    linked = lookup_join(components, groups, ["component"], "inner").drop("component")
    return singletons.unionByName(linked)


def _build_edges(id_name_pairs: DataFrame) -> DataFrame:
    """Link each id to the minimum id with the same name, avoiding an edge for every pair."""
    shared_names = materialize(
        id_name_pairs.filter(is_not_blank("product_name"))
        .groupBy("product_name")
        .agg(F.min("product_id").alias("target"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    return (
        lookup_join(id_name_pairs, shared_names, ["product_name"], "inner")
        .filter(F.col("product_id") != F.col("target"))
        .select(F.col("product_id").alias("source"), "target")
    )
