"""The command line: one command per job. `python -m tillroll COMMAND --help` describes each."""

import argparse
import dataclasses
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog.cleaning import MIN_RATING, PRICE_THRESHOLD, SEED
from tillroll.plans import (
    catalog_cleaning,
    catalog_updates,
    sales_loading,
    sales_updates,
)
from tillroll.plans.catalog_history import (
    history_table,
    merge_into_history,
    store_history,
)
from tillroll.plans.csv_splitting import split_csv
from tillroll.plans.report_pack import ReportParameters, sales_report_pack
from tillroll.plans.sales_splitting import split_sales_tables
from tillroll.queries import all_queries
from tillroll.session import build_session
from tillroll.sources.clustered import ClusteredTable
from tillroll.sources.csv_input import ALL_MISSING_TOKENS, MISSING_TOKENS
from tillroll.sources.csv_output import CRLF, LF, csv_sink
from tillroll.sources.filesystem import StoragePath, require_disjoint_paths
from tillroll.sources.tables import write_table
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming import order_lines
from tillroll.streaming.category_changes import stream_category_changes
from tillroll.streaming.products import stream_clean_products
from tillroll.streaming.runtime import FILES_PER_BATCH, read_stream

Command = Callable[[SparkSession, Namespace], None]

_ORDER_LINE_STREAMS = {
    "high-value-lines": order_lines.stream_high_value_lines,
    "quality-audit": order_lines.stream_quality_audit,
    "duplicate-lines": order_lines.stream_duplicate_lines,
    "daily-region-margin": order_lines.stream_daily_region_margin,
    "top-products": order_lines.stream_top_products,
    "monthly-trend": order_lines.stream_monthly_trend,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"tillroll {args.command}"),
        args,
    )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    """A plain Parquet table, or one that a merging or streaming job maintains."""
    if (StoragePath(spark, path) / "files").exists():
        return ClusteredTable(spark, path).read()
    table = VersionedTable.open(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export any table, including the output of another command, as headed CSV files."""
    csv_sink(
        _read_table(spark, args.source),
        args.target,
        args.order_by,
        CRLF if args.crlf else LF,
    )


def _split_csv(spark: SparkSession, args: Namespace) -> None:
    """Cut one very large CSV file with quoted line breaks into pieces, to be read in parallel."""
    split_csv(spark, args.source, args.target)


def _explore_catalog_files(spark: SparkSession, args: Namespace) -> None:
    """Profile a folder of CSV files with an unknown schema, and keep the records typed."""
    exploration = catalog_cleaning.explore_catalog_files(
        spark,
        args.source,
        args.target,
        multiline=args.multiline,
        missing_tokens=args.missing,
    )
    exploration.profile.show(len(exploration.records.columns), truncate=False)


def _clean_catalog_files(spark: SparkSession, args: Namespace) -> None:
    """Clean a folder of raw product CSV files into the premium catalogue, as CSV."""
    catalog_cleaning.clean_catalog_files(
        spark,
        args.source,
        args.target,
        args.min_rating,
        args.price_above,
        args.seed,
        line_sep=CRLF if args.crlf else LF,
        multiline=args.multiline,
        missing_tokens=args.missing,
        ordered=args.ordered,
    )


def _audit_catalog_files(spark: SparkSession, args: Namespace) -> None:
    """Account for every value that is lost in reading a folder of raw product CSV files."""
    losses = catalog_cleaning.audit_catalog_files(
        spark, args.source, args.missing, args.multiline
    )
    write_table(losses, args.target).orderBy("fields", ascending=False).show(
        truncate=40
    )


def _clean_products(spark: SparkSession, args: Namespace) -> None:
    """Clean a Parquet table of listings into the premium catalogue."""
    catalog_cleaning.clean_product_table(
        spark, args.source, args.target, args.min_rating, args.price_above, args.seed
    )


def _append_new_products(spark: SparkSession, args: Namespace) -> None:
    """Add the new premium products of a delivery of updates to the stored premium catalogue."""
    if (
        args.start_from
        and not catalog_updates.premium_table(spark, args.target).exists()
    ):
        listings = _read_table(spark, args.start_from)
        catalog_updates.store_premium_catalog(
            listings, args.target, args.min_rating, args.price_above
        )
    catalog_updates.append_new_products(_read_table(spark, args.source), args.target)


def _upsert_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert each product's newest sighting into the stored current catalogue."""
    if (
        args.start_from
        and not catalog_updates.current_table(spark, args.target).exists()
    ):
        catalog_updates.store_current_catalog(
            _read_table(spark, args.start_from), args.target
        )
    products = catalog_updates.upsert_catalog(
        _read_table(spark, args.source), args.target
    )
    products.groupBy("change").count().show()


def _catalog_history(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of updates into the stored history of each product's versions."""
    if args.start_from and not history_table(spark, args.target).exists():
        store_history(_read_table(spark, args.start_from), args.target)
    merge_into_history(_read_table(spark, args.source), args.target).show()


def _split_sales_tables(spark: SparkSession, args: Namespace) -> None:
    """Split order lines into customer, product and line tables that join back without loss."""
    split_sales_tables(_read_table(spark, args.source), args.target)


def _load_sales_table(spark: SparkSession, args: Namespace) -> None:
    """Type an all-text Parquet export of order lines and publish it as a named table."""
    load = sales_loading.load_sales_table(
        _read_table(spark, args.source), args.table, args.target
    )
    print(f"{load.table.count()} lines loaded, {load.quarantine.count()} quarantined")


def _quarantine_bad_lines(spark: SparkSession, args: Namespace) -> None:
    """Split order lines into those that pass all nine checks and a quarantine."""
    sales_loading.quarantine_bad_lines(_read_table(spark, args.source), args.target)


def _merge_sales_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of changes into the stored sales table."""
    if args.start_from and not sales_updates.sales_table(spark, args.target).exists():
        sales_updates.store_sales(_read_table(spark, args.start_from), args.target)
    sales_updates.merge_sales_changes(_read_table(spark, args.source), args.target)
    if args.rewrite:
        sales_updates.sales_table(spark, args.target).rewrite()


def _refresh_monthly_trend(spark: SparkSession, args: Namespace) -> None:
    """Replace the months of the stored trend that the changes to the order lines affect."""
    if not sales_updates.trend_table(spark, args.target).exists():
        sales_updates.store_monthly_trend(_read_table(spark, args.lines), args.target)
    sales_updates.refresh_monthly_trend(_read_table(spark, args.source), args.target)


def _sales_report_pack(spark: SparkSession, args: Namespace) -> None:
    """Write all 19 reports and audits over a named sales table."""
    if args.source:
        _read_table(spark, args.source).createOrReplaceTempView(args.table)
    chosen = {
        name: getattr(args, name) for name in dataclasses.asdict(ReportParameters())
    }
    written = sales_report_pack(
        spark, args.table, args.target, ReportParameters(**chosen)
    )
    written.show(truncate=False)


def _stream_order_lines(spark: SparkSession, args: Namespace) -> None:
    """Keep a report current as files of order lines arrive in a folder."""
    lines = read_stream(spark, args.source, "order_lines", args.files_per_batch)
    _ORDER_LINE_STREAMS[args.report](lines, args.target, args.every).wait().show()


def _stream_clean_products(spark: SparkSession, args: Namespace) -> None:
    """Keep a premium catalogue current as files of product updates arrive in a folder."""
    updates = read_stream(spark, args.source, "product_updates", args.files_per_batch)
    listings = _read_table(spark, args.listings)
    job = stream_clean_products(
        updates, listings, args.target, args.every, args.min_rating, args.price_above
    )
    job.wait().show()


def _stream_category_changes(spark: SparkSession, args: Namespace) -> None:
    """Keep the category report current as files of changes arrive in a folder."""
    changes = read_stream(
        spark, args.source, "order_line_changes", args.files_per_batch
    )
    lines = _read_table(spark, args.lines)
    stream_category_changes(changes, lines, args.target, args.every).wait().show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one ready-made query over a data folder, and show or write its result."""
    result = all_queries()[args.name](spark, args.source)
    if args.target:
        write_table(result, args.target)
    else:
        result.show(args.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillroll", description="Clean catalogues and report on sales."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Command, *shared: ArgumentParser, **options) -> ArgumentParser:
        def checked(spark: SparkSession, args: Namespace) -> None:
            if args.source and args.target:
                require_disjoint_paths(spark, args.source, args.target)
            run(spark, args)

        name = run.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            name, help=summary, description=summary, parents=shared, **options
        )
        command.set_defaults(run=checked)
        return command

    def csv(missing: Sequence[str]) -> ArgumentParser:
        options = ArgumentParser(add_help=False)
        options.add_argument(
            "--single-line",
            dest="multiline",
            action="store_false",
            help="no field holds a line break; split large files",
        )
        options.add_argument(
            "--missing", nargs="*", default=missing, help="missing-value tokens"
        )
        return options

    paths = ArgumentParser(add_help=False)
    paths.add_argument("source", help="input file or folder")
    paths.add_argument("target", help="output folder")
    premium = ArgumentParser(add_help=False)
    premium.add_argument("--min-rating", type=float, default=MIN_RATING)
    premium.add_argument("--price-above", type=int, default=PRICE_THRESHOLD)
    seeded = ArgumentParser(add_help=False)
    seeded.add_argument(
        "--seed", type=int, default=SEED, help="seed of the random quantities"
    )
    stored = ArgumentParser(add_help=False)
    stored.add_argument(
        "--start-from", help="table to build the target from on the first run"
    )
    lines = ArgumentParser(add_help=False)
    lines.add_argument(
        "--lines", required=True, help="the order lines that the changes apply to"
    )
    paced = ArgumentParser(add_help=False)
    paced.add_argument(
        "--every", help="keep running, with a batch at this interval ('1 minute')"
    )
    paced.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    endings = ArgumentParser(add_help=False)
    endings.add_argument(
        "--crlf", action="store_true", help="end lines with CRLF instead of LF"
    )

    add(_export_csv, paths, endings).add_argument("--order-by", nargs="+", default=())
    add(_split_csv, paths)
    add(_explore_catalog_files, paths, csv(MISSING_TOKENS))
    add(_audit_catalog_files, paths, csv(ALL_MISSING_TOKENS))
    add(
        _clean_catalog_files, paths, premium, seeded, csv(MISSING_TOKENS), endings
    ).add_argument(
        "--ordered",
        action="store_true",
        help="sort the output into the order of the input",
    )
    add(_clean_products, paths, premium, seeded)
    add(_append_new_products, paths, stored, premium)
    add(_upsert_catalog, paths, stored)
    add(_catalog_history, paths, stored)
    add(_split_sales_tables, paths)
    add(_load_sales_table, paths).add_argument("--table", default="sales")
    add(_quarantine_bad_lines, paths)
    add(_merge_sales_changes, paths, stored).add_argument(
        "--rewrite",
        action="store_true",
        help="rewrite the table as one folder of even files",
    )
    add(_refresh_monthly_trend, paths, lines)

    pack = add(_sales_report_pack)
    pack.add_argument("table", help="name of the sales table")
    pack.add_argument("target", help="output folder")
    pack.add_argument(
        "--source", help="the table's Parquet files, if no catalog knows its name"
    )
    for field in dataclasses.fields(ReportParameters):
        option = f"--{field.name.replace('_', '-')}"
        pack.add_argument(
            option, type=field.type, default=field.default, help="(%(default)s)"
        )

    streams = add(_stream_order_lines, paths, paced)
    streams.add_argument("--report", required=True, choices=_ORDER_LINE_STREAMS)
    products = add(_stream_clean_products, paths, paced, premium)
    products.add_argument(
        "--listings", required=True, help="table that supplies the median rating"
    )
    add(_stream_category_changes, paths, paced, lines)

    queries = all_queries()
    listing = "\n".join(
        f"  {name}: {inspect.getdoc(run)}" for name, run in queries.items()
    )
    query = add(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument(
        "source", help="data folder with one <table>.parquet per input table"
    )
    query.add_argument("--target", help="write the result to this folder as Parquet")
    query.add_argument("--rows", type=int, default=20, help="rows to show otherwise")
    return parser
