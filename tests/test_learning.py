"""Model tests covering holdout accuracy, data leakage and degenerate inputs."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    make_order_line,
    make_listing,
    sample_data_dir,
)
from tillroll.learning import queries
from tillroll.learning.clusters import MEASURES, customer_clusters
from tillroll.learning.forecast import forecast_monthly_sales
from tillroll.learning.loss_risk import learn_loss_risk
from tillroll.learning.ratings import learn_missing_ratings
from tillroll.sources.tables import order_lines, product_listings


class TestRatings:
    def test_outperforms_median_baseline_on_holdout(self, spark, data_dirs):
        scored = learn_missing_ratings(product_listings(spark, data_dirs["sample"]))
        rated_pdf = scored.predictions.where("rating BETWEEN 1 AND 5").toPandas()
        holdout_pdf = rated_pdf[rated_pdf.held_out]
        train_pdf = rated_pdf[~rated_pdf.held_out]
        mae = (holdout_pdf.rating - holdout_pdf.predicted_rating).abs().mean()
        median_mae = (holdout_pdf.rating - train_pdf.rating.median()).abs().mean()
        assert mae < 0.8 * median_mae
        assert list(scored.report().values()) == pytest.approx(
            [len(holdout_pdf), mae, median_mae]
        )

    def test_edge_cases_get_valid_predictions_without_leakage(self, spark, data_dirs):
        listings_df = product_listings(spark, data_dirs["odd"])
        rows = learn_missing_ratings(listings_df).predictions.collect()
        assert len(rows) == listings_df.count()
        for row in rows:
            is_missing = row["rating"] is None or math.isnan(row["rating"])
            assert 1 <= row["predicted_rating"] <= 5
            assert (
                row["filled_rating"]
                == row["predicted_rating" if is_missing else "rating"]
            )

        perturbed = F.when(F.col("listed_on") >= date(2018, 7, 1), 1.0).otherwise(
            F.col("rating")
        )
        rescored_df = learn_missing_ratings(
            listings_df.withColumn("rating", perturbed)
        ).predictions
        expected = [(row["src_order"], row["predicted_rating"]) for row in rows]
        assert_rows(rescored_df.select("src_order", "predicted_rating"), expected)

    @pytest.mark.parametrize(("known", "predicted"), [(0.0, None), (3.5, 3.5)])
    def test_handles_zero_or_one_training_row(self, spark, known, predicted):
        rows = [
            make_listing(1, rating=known),
            make_listing(2, rating=None, title="New", category=None),
        ]
        result_df = learn_missing_ratings(
            make_df(spark, "product_listings", rows)
        ).predictions
        assert_rows(result_df.select("predicted_rating"), [(predicted,)] * 2)


class TestLossRisk:
    def test_outperforms_constant_baseline_on_holdout(self, spark, data_dirs):
        scored = learn_loss_risk(order_lines(spark, data_dirs["sample"]))
        labeled_df = scored.predictions.where("is_loss IS NOT NULL")
        mse = F.avg((F.col("is_loss").cast("int") - F.col("loss_probability")) ** 2)
        metrics = scored.report()
        assert metrics["model_mse"] == pytest.approx(labeled_df.select(mse).first()[0])
        assert metrics["model_mse"] < 0.3 * metrics["constant_mse"]

    def test_edge_cases_get_valid_probabilities_without_leakage(self, spark, data_dirs):
        lines_df = order_lines(spark, data_dirs["odd"])
        perturbed = F.when(F.col("order_date") >= "2018", -1).otherwise(F.col("profit"))
        original_probs, perturbed_probs = (
            sorted(
                row["loss_probability"]
                for row in learn_loss_risk(df).predictions.collect()
            )
            for df in (lines_df, lines_df.withColumn("profit", perturbed))
        )
        assert len(original_probs) == lines_df.where("order_date LIKE '2018-%'").count()
        assert 0 <= original_probs[0] and original_probs[-1] <= 1
        assert original_probs == pytest.approx(perturbed_probs, abs=1e-9)

    @pytest.mark.parametrize(
        ("profit", "probability"), [(None, None), (-1, 1.0), (1, 0.0)]
    )
    def test_handles_empty_or_single_class_training_set(
        self, spark, profit, probability
    ):
        df = make_df(
            spark,
            "order_lines",
            [make_order_line(profit=profit), make_order_line(order_date="2018-01-01")],
        )
        assert_rows(
            learn_loss_risk(df).predictions.select("loss_probability"), [(probability,)]
        )


class TestForecast:
    @pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 0.8), ("sf0.1", 0.4)])
    def test_outperforms_prior_year_average(self, spark, scale, bound):
        forecast_pdf = queries.forecast_monthly_sales(
            spark, sample_data_dir(scale)
        ).toPandas()
        assert forecast_pdf.forecast_sales.ge(0).all()
        forecast_error, baseline_error = (
            (forecast_pdf[column] - forecast_pdf.actual_sales).abs().sum()
            for column in ("forecast_sales", "baseline_sales")
        )
        assert forecast_error < bound * baseline_error

    def test_extrapolates_seasonality_and_trend_without_leakage(self, spark):
        rows = [
            make_order_line(
                order_date=f"{year}-{month:02d}-01", category=category, sales=sales
            )
            for category, sales in ((None, 10), ("Refunds", -1))
            for year in (2015, 2016, 2017)
            for month in range(1, 13)
            for _ in range((year - 2014) * month)
        ]
        rows += [
            make_order_line(order_date="2018-02-01", category=name, sales=777)
            for name in (None, "New")
        ]
        result_df = forecast_monthly_sales(make_df(spark, "order_lines", rows)).orderBy(
            "order_month"
        )
        trend_pdf = result_df.where("category IS NULL").toPandas()
        assert list(trend_pdf.forecast_sales) == pytest.approx(
            [40 * month for month in range(1, 13)]
        )
        assert list(trend_pdf.actual_sales) == [0, 777, *[0] * 10]
        assert set(trend_pdf.baseline_sales) == {195}
        others_df = result_df.where("category IS NOT NULL").select(
            "category", "forecast_sales"
        )
        assert_rows(others_df, [("Refunds", 0.0)] * 12)

    def test_uses_all_prior_years(self, spark):
        def forecast_january(
            lines_per_month: dict[int, int], first_month: str = ""
        ) -> float:
            days = [
                f"{year}-{month:02d}-01"
                for year, count in lines_per_month.items()
                for month in [*range(1, 13)] * count
            ]
            rows = [
                make_order_line(order_date=day, sales=1)
                for day in days
                if day >= first_month
            ]
            return (
                forecast_monthly_sales(make_df(spark, "order_lines", rows))
                .first()
                .forecast_sales
            )

        flat_history = {2015: 4, 2016: 4, 2017: 4}
        assert forecast_january(flat_history) == pytest.approx(4)
        assert forecast_january(flat_history | {2014: 2}) > 4.2
        assert forecast_january(flat_history, first_month="2015-09") == pytest.approx(4)
        assert forecast_january({2012: 4, 2013: 4, 2014: 4}) == pytest.approx(4)


class TestClusters:
    def test_clusters_are_compact_and_converged(self, spark, data_dir):
        result_df = queries.customer_clusters(spark, data_dir)
        expected = connect_duckdb(data_dir).sql(r"""
            SELECT customer_id,
                count(DISTINCT order_id) FILTER (trim(order_id, ' ') <> ''),
                sum(sales)::DOUBLE,
                max(max(day)) OVER () - max(day)
            FROM (SELECT *, try_cast(left(order_date, 10) AS DATE) AS day FROM order_lines)
            WHERE regexp_matches(order_date, '^[1-9]\d{3}-\d\d-\d\d') AND day IS NOT NULL
                AND sales > 0 AND trim(customer_id, ' ') <> ''
            GROUP BY customer_id
        """)
        features_df = result_df.drop("cluster").withColumnRenamed(
            "total_spend", "unrounded"
        )
        assert_rows(features_df, expected.fetchall())

        customers_pdf = result_df.toPandas()
        points = np.log1p(customers_pdf[list(MEASURES)].to_numpy(float))
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        labels = customers_pdf.cluster.to_numpy()
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()

    @pytest.mark.parametrize(
        "spends", [[7], [1, 2, 3], [1, 1.0001, 1.0002, 900, 9_000_000]]
    )
    def test_up_to_k_distinct_points_get_separate_clusters(self, spark, spends):
        skewed_spends = [*spends, *[spends[0]] * 200]
        rows = [
            make_order_line(customer_id=f"C{i}", sales=spend)
            for i, spend in enumerate(skewed_spends)
        ]
        result_df = customer_clusters(make_df(spark, "order_lines", rows))
        expected = [(float(spend), cluster) for cluster, spend in enumerate(spends)]
        assert_rows(result_df.select("total_spend", "cluster").distinct(), expected)
