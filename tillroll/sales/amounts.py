"""Median imputation, outlier detection and stratified sampling for order line amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.missing import fill_median
from tillroll.operators.quantiles import order_statistics
from tillroll.operators.sampling import stratified_sample

AMOUNTS = ("sales", "profit")


def fill_median_amounts(lines: DataFrame) -> DataFrame:
    """Impute missing sales and profit with their exact medians, flagging each imputed value."""
    flagged = lines.withColumns(
        {f"{name}_missing": F.col(name).isNull() for name in AMOUNTS}
    )
    return fill_median(flagged, *AMOUNTS)


def sales_outliers(lines: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return lines with sales more than `iqr_multiplier` IQRs below their group's Q1 or above its Q3.

    Lines are grouped by sub-category, since price ranges vary too much for a single threshold. The
    quartiles are exact: the ceil(n/4)-th and ceil(3n/4)-th smallest sales values.
    """
    keys = ["category", "sub_category"]
    ranks = {"q1": lambda n: F.ceil(n / 4), "q3": lambda n: F.ceil(3 * n / 4)}
    quartiles = order_statistics(lines, keys, "sales", ranks)
    sales = F.col("sales")
    q1 = F.col("q1")
    q3 = F.col("q3")
    scaled_iqr = iqr_multiplier * (q3 - q1)
    side = F.when(sales > q3 + scaled_iqr, "high").when(sales < q1 - scaled_iqr, "low")
    return (
        lookup_join(
            lines.select("row_id", "order_id", *keys, "sales"), quartiles, keys, "inner"
        )
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )


def stratified_line_sample(
    lines: DataFrame, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of up to `size` lines per region and category, with weights."""
    strata = ["region", "category"]
    output_columns = ["row_id", "order_id", "order_date", "customer_name", *AMOUNTS]
    sample = stratified_sample(
        lines.select(*strata, *output_columns), strata, size, seed
    )
    return sample.withColumnRenamed("stratum_size", "stratum_lines")
