"""Tests for the order line batch jobs: side outputs, idempotency and failure recovery."""

from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_change,
    append_parquet,
    make_df,
    make_order_line,
    settings,
)
from tillroll.plans import report_pack, sales_loading, sales_updates
from tillroll.plans.report_pack import ReportParameters, sales_report_pack
from tillroll.plans.sales_splitting import split_sales_tables
from tillroll.queries import all_sql
from tillroll.sales import reports
from tillroll.schemas import TABLE_SCHEMAS, SchemaError
from tillroll.sources.tables import (
    order_lines,
    publish_table,
    table_path,
    table_scan,
    temporary_view,
)
from tillroll.sources.versioned import VersionedTable


def make_export_row(line_no: int, **overrides) -> dict:
    return (
        {name: str(value) for name, value in make_order_line().items()}
        | overrides
        | {"line_no": line_no}
    )


class TestLoading:
    def test_load_quarantines_malformed_rows_and_is_idempotent(self, spark, tmp_path):
        # The malformed numeric values are synthetic.
        rows = [
            make_export_row(1, sales=" 1.23456e1 ", quantity=" ", order_date="pending"),
            make_export_row(2, sales="$12", quantity="2.5"),
            make_export_row(3, discount="10"),
        ]
        export_df = make_df(spark, "order_line_staging", rows)
        for _ in range(2):
            result = sales_loading.load_sales_table(export_df, "loaded", str(tmp_path))
            loaded_df = table_scan(spark, "loaded").select(
                "sales", "quantity", "order_date"
            )
            assert_rows(loaded_df, [(Decimal("12.3456"), None, "pending")])
            assert_rows(
                result.quarantine.select("line_no", "sales", "offending_columns"),
                [(2, "$12", "sales,quantity"), (3, "100", "discount")],
            )

    def test_load_requires_all_sales_columns(self, spark, tmp_path):
        export_df = make_df(spark, "order_line_staging", []).drop("profit")
        with pytest.raises(SchemaError, match="profit"):
            sales_loading.load_sales_table(export_df, "never_made", str(tmp_path))

    def test_audit_splits_lines_and_rerun_overwrites_both_outputs(
        self, spark, tmp_path
    ):
        rows = [
            make_order_line(quantity=None, order_id=" "),
            make_order_line(row_id=None, sales=0),
            make_order_line(sales=-1),
        ]
        lines_df = make_df(spark, "order_lines", rows)
        audit = sales_loading.quarantine_bad_lines(lines_df, str(tmp_path))
        assert_rows(audit.passing, lines_df.collect()[:1])
        reasons = ["null_row_ids,zero_or_negative_sales", "zero_or_negative_sales"]
        invalid_rows = lines_df.collect()[1:]
        assert_rows(
            audit.quarantine,
            [(*row, reason) for row, reason in zip(invalid_rows, reasons)],
        )
        assert list(audit.failures.values()) == [1, 0, 0, 0, 0, 0, 0, 2, 0]

        valid_df = make_df(spark, "order_lines", [make_order_line(), make_order_line()])
        audit = sales_loading.quarantine_bad_lines(valid_df, str(tmp_path))
        assert (audit.passing.count(), audit.quarantine.count()) == (2, 0)
        assert set(audit.failures.values()) == {0}


class TestChanges:
    def test_stale_changes_do_not_overwrite_newer_changes(self, spark, tmp_path):
        def merge(*changes):
            changes_df = make_df(spark, "order_line_changes", changes)
            merged_df = sales_updates.merge_sales_changes(changes_df, str(tmp_path))
            return merged_df.select("row_id", "region")

        lines = [make_order_line(row_id=row_id) for row_id in (1, 1, 2, 3, 3, None)]
        sales_updates.store_sales(make_df(spark, "order_lines", lines), str(tmp_path))
        first_batch = [
            make_change(10, "upsert", 1, region=None),
            make_change(11, "delete", 2),
            make_change(12, "upsert", 4, region="New"),
            make_change(13, "delete", 99),
            *[make_change(14, "delete", None)] * 2,
        ]
        expected = [(1, None), (3, "West"), (3, "West"), (None, "West"), (4, "New")]
        assert_rows(merge(*first_batch), expected)

        stale_batch = [
            make_change(i, "upsert", row_id, region="Old")
            for i, row_id in enumerate((1, 2, 99))
        ]
        assert_rows(merge(*first_batch, *stale_batch), expected)
        sales_updates.sales_table(spark, str(tmp_path)).rewrite()
        assert_rows(merge(*stale_batch), expected)
        reinserted_df = merge(
            make_change(20, "upsert", 2, region="Back"), make_change(21, "hold", 3)
        )
        assert_rows(reinserted_df, [*expected, (2, "Back")])
        rejects_df = sales_updates.rejects_table(spark, str(tmp_path)).read()
        reasons_df = rejects_df.select("change_id", "reason")
        assert_rows(reasons_df, [(14, "null_row_id"), (21, "unknown_op")])

    def test_refresh_replaces_only_affected_months(self, spark, tmp_path):
        order_dates = [
            "2017-01-05",
            "2017-02-05",
            "2017-03-31T23:00",
            "2017-04-05",
            "junk",
        ]
        rows = [
            make_order_line(row_id=i, order_id=f"O{i}", order_date=order_date)
            for i, order_date in enumerate(order_dates)
        ]
        lines_df = make_df(spark, "order_lines", rows)
        date_change = make_change(
            1, "upsert", 1, order_id="O9", order_date="2017-03-01", sales=1
        )
        changes_df = make_df(spark, "order_line_changes", [date_change])

        sales_updates.store_monthly_trend(lines_df, str(tmp_path))
        for _ in range(2):
            assert_rows(
                sales_updates.refresh_monthly_trend(changes_df, str(tmp_path)),
                [
                    ("2017-01", 100.0, 10.0, 1, False),
                    ("2017-03", 101.0, 20.0, 2, True),
                    ("2017-04", 100.0, 10.0, 1, False),
                    (None, 100.0, 10.0, 1, False),
                ],
            )
        patches_df = spark.read.parquet(*map(str, tmp_path.glob("months/*-patch")))
        assert_rows(patches_df.select("order_month"), [("2017-02",), ("2017-03",)])

    def test_refresh_reads_only_affected_months(self, spark, like_a_cluster, tmp_path):
        order_dates = [f"{2000 + n // 12}-{n % 12 + 1:02d}-15" for n in range(40)] + [
            "undated"
        ]
        rows = [
            make_order_line(row_id=i, order_date=order_dates[i // 50])
            for i in range(50 * len(order_dates))
        ]
        with settings(spark, {"spark.sql.shuffle.partitions": 40}):
            sales_updates.store_monthly_trend(
                make_df(spark, "order_lines", rows), str(tmp_path)
            )
        deletes = [make_change(1, "delete", 1020), make_change(2, "delete", 2020)]

        spy = mock.Mock(wraps=reports.monthly_totals)
        with mock.patch.object(sales_updates, "monthly_totals", spy):
            changes_df = make_df(spark, "order_line_changes", deletes)
            trend_df = sales_updates.refresh_monthly_trend(changes_df, str(tmp_path))
        affected_df = trend_df.filter("affected").select("order_month", "total_sales")
        assert_rows(affected_df, [("2001-09", 4900.0), (None, 4900.0)])
        assert (
            spark.read.parquet(*spy.call_args.args[0].inputFiles()).count()
            < len(rows) / 6
        )

    def test_repeated_date_changes_remove_line_from_intermediate_month(
        self, spark, tmp_path
    ):
        def refresh(change_id: int, order_date: str):
            date_change = make_change(change_id, "upsert", 1, order_date=order_date)
            changes_df = make_df(spark, "order_line_changes", [date_change])
            trend_df = sales_updates.refresh_monthly_trend(changes_df, str(tmp_path))
            return [row["order_month"] for row in trend_df.collect()]

        lines_df = make_df(
            spark, "order_lines", [make_order_line(order_date="2017-01-01")]
        )
        sales_updates.store_monthly_trend(lines_df, str(tmp_path))
        assert refresh(1, "2017-02-01") == ["2017-02"]
        assert refresh(3, "2017-03-01") == ["2017-03"]
        assert refresh(2, "2017-04-01") == ["2017-03"]

    def test_incremental_refresh_matches_full_recompute_after_failure(
        self, spark, data_dirs, tmp_path
    ):
        input_dir = data_dirs["odd"]
        output_dir = str(tmp_path)
        lines_df = order_lines(spark, input_dir)
        files = Path(table_path(input_dir, "order_line_changes")).iterdir()
        batches = [spark.read.parquet(str(file)) for file in files]
        original_upsert = VersionedTable.upsert

        def upsert_then_fail(table, rows):
            original_upsert(table, rows)
            raise InterruptedError

        sales_updates.store_monthly_trend(lines_df, output_dir)
        with mock.patch.object(VersionedTable, "upsert", upsert_then_fail):
            with pytest.raises(InterruptedError):
                sales_updates.refresh_monthly_trend(batches[0], output_dir)
        for batch_df in batches:
            trend_df = sales_updates.refresh_monthly_trend(batch_df, output_dir)
        expected_sql = (
            f"SELECT * EXCLUDE (affected) FROM ({all_sql()['refresh_monthly_trend']})"
        )
        assert_matches_sql(trend_df.drop("affected"), expected_sql, input_dir)


class TestReportPack:
    @pytest.fixture
    def table(self, spark, tmp_path):
        regions = ["West", "East", "West"]
        rows = [
            make_order_line(row_id=i, region=region, sales=600)
            for i, region in enumerate(regions)
        ]
        return temporary_view(spark, append_parquet(tmp_path, "order_lines", rows))

    @staticmethod
    def files(output_dir: Path) -> dict[str, set[str]]:
        return {
            report_dir.name: {part.name for part in report_dir.glob("part-*")}
            for report_dir in output_dir.glob("[a-z]*")
        }

    @staticmethod
    def run_until_stopped(spark, table: str, output_dir: Path) -> None:
        """Simulate a failure after a report is written but before it is marked complete."""
        original_write_table = report_pack.write_table

        def write_then_fail(df, path):
            original_write_table(
                df.limit(0) if path.endswith("monthly_trend") else df, path
            )
            if path.endswith("monthly_trend"):
                raise InterruptedError

        with mock.patch.object(report_pack, "write_table", write_then_fail):
            with pytest.raises(InterruptedError):
                sales_report_pack(spark, table, str(output_dir))

    def test_restart_writes_only_incomplete_reports(self, spark, table, tmp_path):
        output_dir = tmp_path / "reports"
        self.run_until_stopped(spark, table, output_dir)
        files_before = self.files(output_dir)
        summary = sales_report_pack(spark, table, str(output_dir)).collect()
        files_after = self.files(output_dir)

        assert [
            name for name in files_after if files_after[name] != files_before[name]
        ] == ["monthly_trend"]
        assert [row["report_no"] for row in summary] == list(range(1, 20))
        for name in ("monthly_trend", "region_margin", "high_value_lines"):
            expected = getattr(reports, name)(spark.table(table)).collect()
            assert_rows(spark.read.parquet(str(output_dir / name)), expected)

        assert sales_report_pack(spark, table, str(output_dir)).collect() == summary
        assert all(
            parts.isdisjoint(files_after[name])
            for name, parts in self.files(output_dir).items()
        )

    def test_changed_parameters_trigger_full_rerun(self, spark, table, tmp_path):
        output_dir = tmp_path / "reports"
        self.run_until_stopped(spark, table, output_dir)
        sales_report_pack(
            spark, table, str(output_dir), ReportParameters(region="East")
        )
        assert_rows(spark.read.parquet(str(output_dir / "region_totals")), [(1, 600.0)])

    @pytest.mark.parametrize("in_catalog", [False, True])
    def test_overwritten_source_file_triggers_full_rerun(
        self, spark, table, tmp_path, in_catalog
    ):
        output_dir = tmp_path / "reports"
        source_dir = tmp_path / "order_lines.parquet"
        if in_catalog:
            table = "replaced_in_place"
            publish_table(spark, table, str(source_dir), TABLE_SCHEMAS["order_lines"])
        self.run_until_stopped(spark, table, output_dir)
        files_before = self.files(output_dir)
        pq.write_table(
            make_arrow_table("order_lines", [make_order_line(sales=1000)]),
            next(source_dir.iterdir()),
        )

        summary = sales_report_pack(spark, table, str(output_dir)).collect()
        assert {row["sales_checksum"] for row in summary} == {None, 1000.0}
        assert all(
            parts.isdisjoint(files_before[name])
            for name, parts in self.files(output_dir).items()
        )


def test_split_tables_round_trip_with_keys_independent_of_partitioning(
    spark, data_dir, tmp_path
):
    lines_df = order_lines(spark, data_dir)
    first_run_rows = split_sales_tables(lines_df, str(tmp_path)).collect()
    rerun_df = split_sales_tables(lines_df.repartition(5), str(tmp_path))
    assert_rows(rerun_df, first_run_rows)
    assert_rows(rerun_df.drop("customer_key", "product_key"), lines_df.collect())
    customers_df = lines_df.select("customer_id", "customer_name", "segment").distinct()
    assert len({row.customer_key for row in first_run_rows}) == customers_df.count()
