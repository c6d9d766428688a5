"""Test sales report values and row ordering on datasets small enough to verify by hand."""

from collections import Counter

import pytest

from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    make_order_line,
    collect_rows,
    settings,
)
from tillroll.sales import baskets, customers, quality, queries, reports, trends

FIELDS = """
    row_id order_id order_date customer_id region product_id category sub_category
    sales quantity discount profit
""".split()
LINES = [
    (
        1,
        "O1",
        "2017-01-01",
        "C1",
        "West",
        "P1",
        "Technology",
        "Phones",
        1000,
        2,
        0,
        200,
    ),
    (
        2,
        "O1",
        "2017-01-01",
        "C1",
        "West",
        "P1",
        "Technology",
        "Phones",
        500,
        1,
        0.2,
        50,
    ),
    (
        3,
        "O2",
        "2017-12-31",
        "C2",
        "West",
        "P2",
        "Technology",
        "Copiers",
        1000.01,
        3,
        0.1,
        None,
    ),
    (
        4,
        "O3",
        "2018-01-01",
        "C2",
        "East",
        "P3",
        "Furniture",
        "Tables",
        1.005,
        1,
        0.5,
        -40,
    ),
    (5, "", "2016-12-31", None, "South", "P3", "Furniture", "Tables", 0, 0, 0, -5),
    (6, "O5", "2018-06-15", "C3", "West", "P4", "Furniture", "Chairs", 600, 4, 0.1, 60),
    (7, "O6", "2017-06-15", "C3", "East", "P4", "Furniture", "Chairs", 700, 5, 0, 70),
    (None, "O4", None, "", None, "", "Furniture", "Chairs", None, -1, None, 10),
]

ROLLUP_REPORTS = {
    reports.record_count: [(8,)],
    reports.region_totals: [(4, 3100.01)],
    reports.category_totals: [(3, 2500.01, 125.0)],
    reports.category_summary: [
        ("Technology", 3, 6, 2500.01, 250.0, 10.0),
        ("Furniture", 5, 9, 1301.01, 95.0, 15.0),
    ],
    reports.region_margin: [
        ("West", 4, 3100.01, 310.0, 10.0),
        ("East", 2, 701.01, 30.0, 4.28),
        ("South", 1, 0.0, -5.0, None),
        (None, 1, None, 10.0, None),
    ],
    reports.subcategory_summary: [
        ("Furniture", "Chairs", 1300.0, 140.0, 8),
        ("Furniture", "Tables", 1.01, -45.0, 1),
        ("Technology", "Phones", 1500.0, 250.0, 3),
        ("Technology", "Copiers", 1000.01, None, 3),
    ],
    reports.top_subcategories: [
        ("Phones", "Technology", 250.0),
        ("Chairs", "Furniture", 140.0),
        ("Tables", "Furniture", -45.0),
        ("Copiers", "Technology", None),
    ],
    reports.bottom_subcategories: [
        ("Copiers", "Technology", None),
        ("Tables", "Furniture", -45.0),
        ("Chairs", "Furniture", 140.0),
        ("Phones", "Technology", 250.0),
    ],
}
LINE_REPORTS = {
    reports.dimension_cardinalities: [(2, 4, 3, 4, 5)],
    reports.period_totals: [(4, 3200.01)],
    reports.high_value_totals: [(1, 1000.01)],
    quality.duplicate_lines: [("O1", "P1", 2, 3)],
    quality.completeness_audit: [(1, 1, 1, 2, 1, 1, 1)],
    quality.validity_audit: [(1, 2)],
}


@pytest.fixture
def lines(spark):
    return make_df(
        spark,
        "order_lines",
        [make_order_line(**dict(zip(FIELDS, values))) for values in LINES],
    )


@pytest.mark.parametrize("report", ROLLUP_REPORTS)
def test_report_matches_on_order_lines_and_rollup(lines, report):
    assert collect_rows(report(lines)) == ROLLUP_REPORTS[report]
    assert collect_rows(report(reports.rollup(lines))) == ROLLUP_REPORTS[report]
    assert report(reports.rollup(lines)).dtypes == report(lines).dtypes


@pytest.mark.parametrize("report", LINE_REPORTS)
def test_line_report_returns_expected_rows(lines, report):
    assert collect_rows(report(lines)) == LINE_REPORTS[report]


@pytest.mark.parametrize(
    ("report", "first_column"),
    [
        (reports.high_value_lines, [3, 1]),
        (reports.top_products, ["P1", "P4", "P2", "P3", ""]),
        (reports.top_customers, ["C1", "C3", "C2", None, ""]),
        (
            reports.monthly_trend,
            [None, "2016-12", "2017-01", "2017-06", "2017-12", "2018-01", "2018-06"],
        ),
    ],
)
def test_report_sort_order(lines, report, first_column):
    assert [row[0] for row in report(lines).collect()] == first_column


@pytest.mark.parametrize(
    "report",
    [
        reports.period_totals,
        reports.monthly_trend,
        reports.region_margin,
        quality.completeness_audit,
    ],
)
def test_results_unchanged_with_date_type_or_ansi_disabled(spark, lines, report):
    expected = collect_rows(report(lines))
    typed_df = lines.withColumn("order_date", lines["order_date"].cast("date"))
    assert collect_rows(report(typed_df)) == expected
    with settings(spark, {"spark.sql.ansi.enabled": False}):
        assert collect_rows(report(lines)) == expected


def test_reports_apply_filter_parameters(lines):
    assert collect_rows(reports.region_totals(lines, "East")) == [(2, 701.01)]
    assert collect_rows(reports.category_totals(lines, "technology")) == [
        (0, None, None)
    ]
    assert collect_rows(reports.period_totals(lines, "2018-01-01", "2018-06-15")) == [
        (2, 601.01)
    ]
    assert collect_rows(reports.high_value_totals(lines, 1.005)) == [(5, 3800.01)]
    east_furniture_df = reports.high_value_lines(lines, "East", "Furniture", above=1)
    assert [row["row_id"] for row in east_furniture_df.collect()] == [7, 4]


def test_rankings_break_rounded_total_ties_by_key(spark):
    totals = {"b": "5.004", None: "4.996", "a": "5.001", "c": "5.0"}
    tied_rows = [
        make_order_line(product_id=key, customer_id=key, sales=total)
        for key, total in totals.items()
    ]
    for ranking in (reports.top_products, reports.top_customers):
        top_df = ranking(make_df(spark, "order_lines", tied_rows), k=3)
        assert [row[0] for row in top_df.collect()] == [None, "a", "b"]


def test_growth_compares_calendar_months_not_adjacent_rows(spark):
    sales_by_month = {
        "2016-03": 50,
        "2016-12": 0,
        "2017-01": 80,
        "2017-03": 100,
        "2017-04": 90,
    }
    rows = [
        make_order_line(order_date=f"{month}-01", sales=sales)
        for month, sales in sales_by_month.items()
    ]
    growth_df = trends.monthly_growth(make_df(spark, "order_lines", rows)).filter(
        "order_month > '2017'"
    )
    assert_rows(
        growth_df.drop("category", "total_sales"),
        [
            ("2017-01", 80.0, None, None),
            ("2017-03", 180.0, None, 1.0),
            ("2017-04", 270.0, -0.1, None),
        ],
    )


def test_recency_uses_latest_order_date_including_anonymous_orders(spark):
    anonymous_line = make_order_line(
        customer_id=" ", order_date="2017-01-31", sales=999
    )
    rows = [make_order_line(order_date="2017-01-01"), anonymous_line]
    summary_df = customers.customer_summary(make_df(spark, "order_lines", rows))
    assert_rows(
        summary_df.select("customer_id", "recency_days", "spend_rank"), [("C1", 30, 1)]
    )


def test_itemset_at_min_support_is_frequent(spark):
    orders = [["a", "b"]] * 7 + [["a", "c"]] * 6 + [[f"rare {i}"] for i in range(87)]
    rows = [
        make_order_line(order_id=f"O{i}", sub_category=item)
        for i, items in enumerate(orders)
        for item in items
    ]
    itemsets_df = baskets.frequent_subcategory_sets(
        make_df(spark, "order_lines", rows), min_support=0.07
    )
    assert_rows(
        itemsets_df, [("a", 1, 13, 0.13), ("b", 1, 7, 0.07), ("a|b", 2, 7, 0.07)]
    )


def test_sample_rows_are_subset_of_source_table(spark, data_dir):
    sample_df = queries.sample_rows(spark, data_dir)
    source_relation = connect_duckdb(data_dir).sql(
        f"SELECT {', '.join(sample_df.columns)} FROM order_lines"
    )
    sample_counts = Counter(collect_rows(sample_df))
    assert sample_counts.total() == 5 and sample_counts <= Counter(
        source_relation.fetchall()
    )


def test_stratified_sample_is_representative_of_each_stratum(spark, data_dir):
    sample_df = queries.stratified_line_sample(spark, data_dir)
    columns = ", ".join(sample_df.columns[:-2])
    source_rows = (
        connect_duckdb(data_dir).sql(f"SELECT {columns} FROM order_lines").fetchall()
    )
    sampled_rows = collect_rows(sample_df)
    assert Counter(row[:-2] for row in sampled_rows) <= Counter(source_rows)

    def empirical_cdf(rows, amount):
        return sum(row[6] is not None and row[6] <= amount for row in rows) / len(rows)

    for stratum, n in Counter(row[:2] for row in source_rows).items():
        sample, population = (
            [row for row in rows if row[:2] == stratum]
            for rows in (sampled_rows, source_rows)
        )
        assert [row[-2:] for row in sample] == [(n, n / min(n, 100))] * min(n, 100)
        assert all(
            abs(empirical_cdf(sample, x) - empirical_cdf(population, x)) < 0.3
            for x in (10, 50, 100, 300, 1000)
        )
