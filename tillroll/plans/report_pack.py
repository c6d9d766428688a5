"""Job that runs all 19 standard reports and audits on a named sales table.

Each report is written as Parquet under its name. Empty marker files record progress::

    <output_dir>/_runs/<number>-<fingerprint>             run started
    <output_dir>/<report>/_done-<number>-<fingerprint>    report fully written
    <output_dir>/_runs/<number>-<fingerprint>-finished    all reports written

An interrupted run is resumed if the table's data and the parameters are unchanged.
Otherwise a new run starts and overwrites every report.
"""

import hashlib
import logging
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE, sum_money
from tillroll.sales import quality, reports
from tillroll.sources.filesystem import StoragePath
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import small_table, table_scan, write_table

log = logging.getLogger(__name__)

# Run reports concurrently so that a report's short final stages do not leave the cluster idle.
_CONCURRENT_REPORTS = 6
_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)

LazyDataFrame = Callable[[], DataFrame]


@dataclass(frozen=True)
class ReportParameters:
    """Filters, thresholds and row limits for the reports in `sales.reports`."""

    region: str = reports.DEFAULT_REGION
    category: str = reports.DEFAULT_CATEGORY
    start: str = reports.DEFAULT_START
    end: str = reports.DEFAULT_END
    totals_above: float = reports.HIGH_VALUE_TOTALS_ABOVE
    lines_above: float = reports.HIGH_VALUE_LINES_ABOVE
    sample_rows: int = 5
    ranked_rows: int = 10
    subcategories: int = 5


def sales_report_pack(
    spark: SparkSession,
    table: str,
    output_dir: str,
    params: ReportParameters | None = None,
) -> DataFrame:
    """Write the 19 reports for `table` to `output_dir` and summarise the output.

    Returns one row per report: its number, name, `row_count` and `sales_checksum` (the sum of
    its `total_sales` column, if it has one).
    """
    params = params or ReportParameters()
    spark.catalog.refreshTable(table)
    lines = table_scan(spark, table)
    output_root = StoragePath(spark, output_dir)
    run_id = _start_or_resume_run(output_root, _fingerprint(table, lines, params))

    def publish_report(name: str, build_report: LazyDataFrame) -> DataFrame:
        target = output_root / name
        done_marker = target / f"_done-{run_id}"
        if done_marker.exists():
            return spark.read.parquet(str(target))
        report = write_table(build_report(), str(target))
        done_marker.touch()
        log.info("wrote %s", name)
        return report

    with ThreadPoolExecutor(_CONCURRENT_REPORTS) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(publish_report), name, build_report
            )
            for name, build_report in _build_reports(lines, params).items()
        }
    published = {name: future.result() for name, future in futures.items()}
    (output_root / "_runs" / f"{run_id}-finished").touch()
    return _summarise_reports(spark, published)


def _build_reports(
    lines: DataFrame, params: ReportParameters
) -> dict[str, LazyDataFrame]:
    """Return report builders in output order. Eight share one scan and the two audits share another."""
    totals = _materialize_lazily(reports.rollup(lines))
    audit = _materialize_lazily(quality.full_audit(lines))
    high_value_args = (params.region, params.category, params.lines_above)
    return {
        "record_count": lambda: reports.record_count(totals()),
        "sample_rows": lambda: reports.sample_rows(lines, params.sample_rows),
        "dimension_cardinalities": lambda: reports.dimension_cardinalities(lines),
        "region_totals": lambda: reports.region_totals(totals(), params.region),
        "category_totals": lambda: reports.category_totals(totals(), params.category),
        "period_totals": lambda: reports.period_totals(lines, params.start, params.end),
        "high_value_totals": lambda: reports.high_value_totals(
            lines, params.totals_above
        ),
        "high_value_lines": lambda: reports.high_value_lines(lines, *high_value_args),
        "category_summary": lambda: reports.category_summary(totals()),
        "region_margin": lambda: reports.region_margin(totals()),
        "subcategory_summary": lambda: reports.subcategory_summary(totals()),
        "top_products": lambda: reports.top_products(lines, params.ranked_rows),
        "top_subcategories": lambda: reports.top_subcategories(
            totals(), params.subcategories
        ),
        "bottom_subcategories": lambda: reports.bottom_subcategories(
            totals(), params.subcategories
        ),
        "monthly_trend": lambda: reports.monthly_trend(lines),
        "top_customers": lambda: reports.top_customers(lines, params.ranked_rows),
        "duplicate_lines": lambda: quality.duplicate_lines(lines, params.ranked_rows),
        "completeness_audit": lambda: audit().select(*quality.completeness_checks()),
        "validity_audit": lambda: audit().select(*quality.validity_checks()),
    }


def _materialize_lazily(df: DataFrame) -> LazyDataFrame:
    """Return a thread-safe getter that materialises `df` once, and only if a report needs it."""
    lock = threading.Lock()
    compute_once = cache(lambda: materialize(df))

    def get_materialized() -> DataFrame:
        with lock:
            return compute_once()

    return get_materialized


def _fingerprint(table: str, lines: DataFrame, params: ReportParameters) -> str:
    """Hash the parameters and the path, size and modification time of each of the table's files.

    A view exposes no file metadata and can be redefined over the same files, so its rows are hashed.
    """
    spark, source_df = lines.sparkSession, lines
    if spark.catalog.getTable(table).tableType in ("MANAGED", "EXTERNAL"):
        with suppress(AnalysisException):
            source_df = spark.table(table).select(*_FILE_METADATA_COLUMNS).distinct()
    # xxhash64 skips nulls, so follow each value with a null indicator.
    hash_inputs = (
        expr for name in source_df.columns for expr in (F.col(name), F.isnull(name))
    )
    checksum = source_df.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)"))
    ).first()
    return hashlib.sha256(repr((table, params, *checksum)).encode()).hexdigest()[:16]


def _start_or_resume_run(output_root: StoragePath, fingerprint: str) -> str:
    """Return the latest run's id if it is unfinished and matches `fingerprint`, else start a new run."""
    runs_dir = output_root / "_runs"
    latest_marker = max(runs_dir.names(), default="0-none")
    if latest_marker.endswith(fingerprint):
        return latest_marker
    run_id = f"{int(latest_marker.partition('-')[0]) + 1:08d}-{fingerprint}"
    (runs_dir / run_id).touch()
    return run_id


def _summarise_reports(
    spark: SparkSession, published: dict[str, DataFrame]
) -> DataFrame:
    def select_sales(name: str) -> DataFrame:
        report = published[name]
        sales = F.col("total_sales") if "total_sales" in report.columns else F.lit(None)
        return report.select(
            F.lit(name).alias("report"), sales.cast(TOTAL_TYPE).alias("sales")
        )

    report_stats = (
        reduce(DataFrame.union, map(select_sales, published))
        .groupBy("report")
        .agg(
            F.count("*").alias("row_count"), sum_money("sales").alias("sales_checksum")
        )
    )
    return (
        small_table(spark, enumerate(published, 1), "report_no int, report string")
        .join(report_stats, "report", "left")
        .fillna(0, "row_count")
        .select("report_no", "report", "row_count", "sales_checksum")
        .orderBy("report_no")
    )
