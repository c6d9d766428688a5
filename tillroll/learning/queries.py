"""Train and apply each model with its default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning import clusters, forecast, loss_risk, ratings
from tillroll.sources.tables import order_lines, product_listings


def learn_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and imputed ratings for every listing, and log the holdout error."""
    result = ratings.learn_missing_ratings(product_listings(spark, data_dir))
    result.report()
    return result.predictions.select(
        "src_order", "held_out", "predicted_rating", "filled_rating"
    )


def learn_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss probability of each line from 2018 on, and log the error on those lines."""
    result = loss_risk.learn_loss_risk(order_lines(spark, data_dir))
    result.report()
    id_columns = ("row_id", "order_id", "product_id")
    return result.predictions.select(*id_columns, "is_loss", "loss_probability")


def forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, baseline and actual revenue per category for each month of 2018."""
    return forecast.forecast_monthly_sales(order_lines(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all customers into five segments by order count, spend and recency."""
    return clusters.customer_clusters(order_lines(spark, data_dir))
