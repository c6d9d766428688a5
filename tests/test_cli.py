"""End-to-end tests for every CLI command."""

import pytest

from tests.support import (
    assert_rows,
    make_change,
    append_parquet,
    make_order_line,
    make_listing,
    update,
)
from tillroll.cli import main
from tillroll.plans import catalog_updates, sales_updates


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, tmp_path, out, capsys):
    """Run a CLI command with {placeholders} replaced by paths, and return stdout without spaces."""
    data_dir = tmp_path / "data"
    staging_row = {name: str(value) for name, value in make_order_line().items()} | {
        "line_no": 1
    }
    paths = {
        "data": data_dir,
        "out": out,
        "csv": data_dir / "listings.csv",
        "listings": append_parquet(
            data_dir, "product_listings", [make_listing(1), make_listing(2, rating=3.0)]
        ),
        "updates": append_parquet(data_dir, "product_updates", [update(3)]),
        "lines": append_parquet(
            data_dir,
            "order_lines",
            [make_order_line(), make_order_line(row_id=2, region="East", sales=0)],
        ),
        "changes": append_parquet(
            data_dir, "order_line_changes", [make_change(1, "upsert", 2, sales=23)]
        ),
        "export": append_parquet(data_dir, "order_line_staging", [staging_row]),
    }
    paths["csv"].write_text(
        "product_id,title,rating,ratings_count,initial_price,category\n1,Alder,3.5,2,700,bags\n"
    )

    def run_command(command: str) -> str:
        main([arg.format(**paths) for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("query record_count {data}", "|total_records|\n+-------------+\n|2|"),
        (
            "explore-catalog-files {csv} {out} --single-line",
            "|2|rating|double|1|0|1|6|",
        ),
        ("audit-catalog-files {csv} {out} --missing bags", "|category|token|bags|1|1|"),
        ("catalog-history {updates} {out} --start-from {listings}", "|3|1|Alder|"),
        ("upsert-catalog {updates} {out} --start-from {listings}", "|inserted|1|"),
        (
            "load-sales-table {export} {out} --table from_cli",
            "1linesloaded,0quarantined",
        ),
        (
            "sales-report-pack shop {out} --source {lines} --lines-above 50",
            "|high_value_lines|1|",
        ),
        (
            "stream-order-lines {lines} {out} --report monthly-trend",
            "|2017-03|100.0|20.0|1|",
        ),
        ("stream-clean-products {updates} {out} --listings {listings}", "|3|3|Alder|"),
        (
            "stream-category-changes {changes} {out} --lines {lines}",
            "|Technology|2|2|123.0|",
        ),
    ],
)
def test_command_prints_result(run, command, printed):
    assert printed in run(command)


def test_query_writes_result_to_target(spark, run, out):
    run("query region_totals {data} --target {out}")
    assert_rows(spark.read.parquet(out), [(1, 100.0)])


def test_clean_catalog_files(spark, run, out):
    run(
        "clean-catalog-files {csv} {out} --min-rating 3.5 --price-above 500 --seed 1 --crlf"
    )
    ((text,),) = spark.read.text(out, wholetext=True).collect()
    assert "total_amount\r\n1,Alder,3.5,2,700,bags,700," in text


def test_clean_products(spark, run, out):
    run("clean-products {listings} {out} --min-rating 3")
    assert_rows(spark.read.parquet(out).select("product_id"), [(1,), (2,)])


def test_append_new_products(spark, run, out):
    run("append-new-products {updates} {out} --start-from {listings}")
    catalog = catalog_updates.premium_table(spark, out).read()
    assert_rows(catalog.select("product_id", "added"), [(1, False), (3, True)])


def test_split_sales_tables(spark, run, out):
    run("split-sales-tables {lines} {out}")
    tables = ("customers", "products", "lines")
    assert [spark.read.parquet(f"{out}/{table}").count() for table in tables] == [
        1,
        1,
        2,
    ]


def test_quarantine_bad_lines(spark, run, out):
    run("quarantine-bad-lines {lines} {out}")
    statuses = spark.read.parquet(out).select("row_id", "status")
    assert_rows(statuses, [(1, "passed"), (2, "quarantined")])


def test_merged_sales_table_is_readable_by_other_commands(spark, run, out):
    run("merge-sales-changes {changes} {out} --start-from {lines}")
    lines = sales_updates.sales_table(spark, out).read()
    assert_rows(lines.select("row_id", "sales"), [(1, 100), (2, 23)])

    run("export-csv {out}/lines {out}-csv --order-by row_id")
    exported = spark.read.csv(f"{out}-csv", header=True)
    assert_rows(
        exported.select("row_id", "sales"), [("1", "100.0000"), ("2", "23.0000")]
    )


def test_rewrite_stores_sales_table_in_single_parquet_directory(spark, run, tmp_path):
    run("merge-sales-changes {changes} {out} --start-from {lines} --rewrite")
    files = sales_updates.sales_table(spark, str(tmp_path / "out")).read().inputFiles()
    (table_dir,) = {file.rpartition("/")[0] for file in files}
    latest = spark.read.parquet(table_dir)
    assert_rows(latest.select("row_id", "sales"), [(1, 100), (2, 23)])


def test_refresh_monthly_trend(spark, run, out):
    run("refresh-monthly-trend {changes} {out} --lines {lines}")
    assert_rows(
        sales_updates.trend_table(spark, out).read(),
        [("2017-03", 123.0, 20.0, 1, True)],
    )


def test_rejects_output_path_overlapping_input(run):
    with pytest.raises(ValueError, match="overlaps"):
        run("quarantine-bad-lines {lines} {lines}")


def test_help_describes_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "region_margin: Revenue, profit and margin per region."
        in capsys.readouterr().out
    )
