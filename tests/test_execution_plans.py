"""Physical plan checks for performance properties that query results do not reveal."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.support import sample_data_dir
from tillroll.queries import all_queries


def get_explain_output(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def plan_of(spark):
    return lambda name: get_explain_output(
        all_queries()[name](spark, sample_data_dir("sf0.001"))
    )


@pytest.fixture
def earlier_plans(spark, monkeypatch) -> list[str]:
    """Capture plans of DataFrames checkpointed, collected or written while a query is built."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        return lambda df, *args: plans.append(get_explain_output(df)) or action(
            df, *args
        )

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's physical operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("region_totals", "EqualTo(region,West)", "region sales"),
        ("category_totals", "EqualTo(category,Technology)", "category sales profit"),
        (
            "period_totals",
            "GreaterThanOrEqual(order_date,2017-01-01)",
            "order_date sales",
        ),
        ("high_value_totals", "GreaterThan(sales,1000.0000)", "sales"),
        ("approx_fill_median", "IsNull(profit)", "row_id order_id product_id profit"),
        (
            "head",
            "GreaterThan(initial_price,1000)",
            "src_order product_id title rating ratings_count initial_price category",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    plan = plan_of(name)
    assert pushed in re.search(r"PushedFilters: .*", plan)[0]
    assert (
        re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
        == columns.split()
    )


@pytest.mark.parametrize(
    "name",
    [
        "schema_profile",
        "columns_with_nulls",
        "dimension_cardinalities",
        "completeness_audit",
        "validity_audit",
        "cleaning_funnel",
        "premium_threshold_sweep",
        "label_conflicts",
        "sales_cleaning_impact",
        "customer_cohorts",
    ],
)
def test_table_is_scanned_once(plan_of, name):
    assert get_plan_operators(plan_of(name)).count("Scan") == 1


@pytest.mark.parametrize(
    "name", ["preview_listings", "top_products", "top_customers", "duplicate_lines"]
)
def test_top_k_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_dedup_uses_partial_aggregation_and_single_shuffle(plan_of):
    plan = plan_of("dedup_keep_first")
    assert "partial_min(" in plan and get_plan_operators(plan).count("Exchange") == 1


def test_drop_redelivered_lines_skips_map_side_aggregation(plan_of):
    operators = get_plan_operators(plan_of("drop_redelivered_lines"))
    assert operators[:2] == ["Scan", "Exchange"] and operators.count("Exchange") == 1


@pytest.mark.parametrize("name", ["top_products_per_region", "top_brands_per_category"])
def test_top_k_per_group_applies_limit_before_shuffle(plan_of, name):
    assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(plan_of(name)))


@pytest.mark.parametrize(
    "name",
    [
        "customer_summary",
        "product_revenue_concentration",
        "fill_median_amounts",
        "sales_outliers",
        "products_bought_together",
        "sales_cube",
    ],
)
def test_plans_avoid_unscalable_operators(plan_of, earlier_plans, like_a_cluster, name):
    plan = plan_of(name) + "".join(earlier_plans)
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|percentile\(", plan
    )
    assert not re.search(r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan)
