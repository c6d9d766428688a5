"""Tests that check queries on small inputs against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows, append_parquet, make_order_line, make_listing
from tillroll.queries import all_queries

EARLY = datetime(2017, 3, 16, 8)
LATE = datetime(2017, 3, 17)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *rows: dict):
        append_parquet(
            tmp_path,
            "product_listings" if "src_order" in rows[0] else "order_lines",
            rows,
        )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def test_sales_cube(run):
    cube_df = run(
        "sales_cube",
        make_order_line(),
        make_order_line(region=None, order_date="soon", sales=5, profit=None),
    )
    assert cube_df.count() == 14
    assert_rows(
        cube_df.filter("all_categories AND region IS NULL AND order_year IS NULL"),
        [
            (None, None, None, True, True, True, 2, 105.0, 10.0, 1),
            (None, None, None, True, True, False, 1, 5.0, None, 1),
            (None, None, None, False, True, True, 1, 5.0, None, 1),
            (None, None, None, False, True, False, 1, 5.0, None, 1),
        ],
    )


def test_sales_cleaning_impact(run):
    lines = (
        make_order_line(),
        make_order_line(loaded_at=LATE),
        make_order_line(quantity=None),
        make_order_line(sales=-30),
        make_order_line(order_id=""),
    )
    assert_rows(
        run("sales_cleaning_impact", *lines), [("West", 5, 2, 1, 2, 370.0, 200.0, 20.0)]
    )


def test_drop_redelivered_lines(run):
    lines = (
        make_order_line(segment=None, loaded_at=LATE),
        make_order_line(segment=None),
        make_order_line(segment="", loaded_at=LATE),
    )
    deduplicated_df = run("drop_redelivered_lines", *lines).select(
        "segment", "loaded_at", "copies"
    )
    assert_rows(deduplicated_df, [(None, EARLY, 2), ("", LATE, 1)])


def test_label_conflicts(run):
    lines = (
        make_order_line(customer_name=name)
        for name in ("b", "b", "B", "B", "c", " ", None)
    )
    assert_rows(run("label_conflicts", *lines), [("customer_name", "C1", 3, "B", 2, 3)])


def test_discount_profitability(run):
    lines = (
        make_order_line(discount=0.2),
        make_order_line(discount=0.2, profit=-60),
        make_order_line(discount=None, sales=0),
    )
    assert_rows(
        run("discount_profitability", *lines).drop("category"),
        [(Decimal("0.2000"), 2, 1, 200.0, -50.0, -0.25), (None, 1, 0, 0.0, 10.0, None)],
    )


def test_discount_margin_fit(run):
    lines = (
        make_order_line(profit=20),
        make_order_line(discount=0.5, profit=-30),
        make_order_line(discount=2),
        make_order_line(category=None),
    )
    assert_rows(
        run("discount_margin_fit", *lines),
        [
            ("Technology", "Phones", 2, -1.0, 0.2, 0.2),
            (None, "Phones", 1, None, None, None),
        ],
    )


def test_loss_making_products(run):
    loss_product_lines = [
        make_order_line(profit=-40, discount=0.5),
        make_order_line(),
        make_order_line(product_id="P2", profit=-10),
    ]
    profitable_lines = [
        make_order_line(product_id="P3"),
        *(make_order_line(sub_category=name) for name in "ABCD"),
    ]
    sixth_subcategory_lines = [
        make_order_line(sub_category="E", profit=-1),
        make_order_line(sub_category="E", product_id="P2", profit=11),
    ]
    assert_rows(
        run(
            "loss_making_products",
            *loss_product_lines,
            *profitable_lines,
            *sixth_subcategory_lines
        ).drop("category"),
        [
            ("Phones", "P1", 2, 200.0, -30.0, 0.25, 0.75),
            ("Phones", "P2", 1, 100.0, -10.0, 0.0, 0.25),
        ],
    )


def test_order_totals(run):
    refund = make_order_line(
        order_date="2017-03-01T09:00", product_id=" ", quantity=-3, sales="-0.005"
    )
    totals_df = run(
        "order_totals",
        make_order_line(),
        make_order_line(order_date="2017-02-30"),
        refund,
        make_order_line(order_id=" "),
    )
    assert_rows(totals_df, [("O1", date(2017, 3, 1), 3, 1, -1, 200.0, 30.0)])


def test_customer_cohorts(run):
    purchases = [
        ("A", "2016-12-31"),
        ("B", "2016-12-01"),
        ("A", "2017-02-01"),
        ("A", "2017-02-09"),
    ]
    lines = (
        make_order_line(customer_id=customer_id, order_date=order_date)
        for customer_id, order_date in [*purchases, ("", "2016-01-01")]
    )
    expected = [("2016-12", 0, 2, 2, 1.0, 200.0), ("2016-12", 2, 1, 2, 0.5, 200.0)]
    assert_rows(run("customer_cohorts", *lines), expected)


def test_top_products_per_region(run):
    lines = [
        make_order_line(product_id=product_id, sales=10) for product_id in "kjihgfedcba"
    ] + [make_order_line(sales=90)]
    top_products_df = run(
        "top_products_per_region", *lines, make_order_line(region=None, sales=0)
    )
    tied_rows = [
        ("West", rank, product_id, 0.05)
        for rank, product_id in enumerate("abcdefghi", 2)
    ]
    assert_rows(
        top_products_df.select("region", "position", "product_id", "region_share"),
        [("West", 1, "P1", 0.45), *tied_rows, (None, 1, "P1", None)],
    )


def test_sales_outliers(run):
    # Q1 and Q3 (the 3rd and 9th of 12 values) are 10 and 20, so the outlier bounds are -20 and 50.
    amounts = [
        "-20.0001",
        -20,
        10,
        11,
        12,
        13,
        14,
        15,
        20,
        50,
        "50.0001",
        "50.0001",
        None,
    ]
    outliers_df = run(
        "sales_outliers", *(make_order_line(sales=amount) for amount in amounts)
    )
    assert_rows(
        outliers_df.select("sales", "q1", "q3", "side"),
        [
            (Decimal("-20.0001"), 10, 20, "low"),
            *[(Decimal("50.0001"), 10, 20, "high")] * 2,
        ],
    )


def test_stream_quality_audit(run):
    invalid_line = make_order_line(
        row_id=None, order_id="", order_date=" ", sales=0, quantity=None, loaded_at=LATE
    )
    assert_rows(
        run(
            "stream_quality_audit",
            make_order_line(profit=None),
            invalid_line,
            invalid_line,
        ),
        [
            (EARLY.date(), 1, 0, 0, 0, 0, 0, 0, 1, 0, 0),
            (LATE.date(), 2, 2, 2, 0, 0, 0, 0, 0, 2, 0),
        ],
    )


def test_shape(run):
    assert_rows(run("shape", make_listing(1), make_listing(2, title=None)), [(2, 9)])


def test_duplicate_conflicts(run):
    conflicting_rows = (
        make_listing(4, rating=None),
        make_listing(3, rating=float("nan")),
        make_listing(5, initial_price=7),
    )
    null_id_rows = (row | {"product_id": None} for row in conflicting_rows)
    conflicts_df = run("duplicate_conflicts", make_listing(1), *null_id_rows)
    assert_rows(conflicts_df, [(None, 3, 3, 2, 7, 2000, 4.5, 4.5)])


def test_premium_threshold_sweep(run):
    listings = make_listing(1, rating=3.5), make_listing(
        2, product_id=1, initial_price=3000
    )
    sweep_df = run(
        "premium_threshold_sweep",
        *listings,
        make_listing(3, rating=None, initial_price=1000)
    )
    assert_rows(
        sweep_df.filter("min_rating = 4 OR price_above = 500"),
        [
            (Decimal("3.5"), 500, 3, 2, 1500.0),
            (Decimal("4.0"), 500, 2, 2, 2000.0),
            (Decimal("4.0"), 1000, 1, 1, 3000.0),
            (Decimal("4.0"), 2000, 1, 1, 3000.0),
            (Decimal("4.0"), 5000, 0, 0, None),
            (Decimal("4.5"), 500, 1, 1, 3000.0),
        ],
    )


def test_premium_category_summary(run):
    unrated_listing = make_listing(
        2, rating=None, ratings_count=None, initial_price=3001, title="alder"
    )
    summary_df = run(
        "premium_category_summary",
        make_listing(1),
        unrated_listing,
        make_listing(3, rating=3.5),
    )
    assert_rows(summary_df, [("bags", 2, 2, 4.25, 10, 2000, 2500.5, 3001)])


def test_top_brands_per_category(run):
    listings = [make_listing(n, title=title) for n, title in enumerate("ZZEDCBA")]
    top_brands_df = run(
        "top_brands_per_category",
        *listings,
        make_listing(9, title="Y", ratings_count=99)
    )
    assert_rows(top_brands_df.select("position", "title"), enumerate("ZYABC", 1))
