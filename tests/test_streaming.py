"""Tests for the streaming jobs across micro-batches, including restarts and batch replays."""

import os
import shutil
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_rows,
    make_change,
    append_parquet,
    make_df,
    make_order_line,
    make_listing,
    update,
)
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming import order_lines
from tillroll.streaming.category_changes import stream_category_changes
from tillroll.streaming.products import stream_clean_products
from tillroll.streaming.runtime import read_stream

# (job, streaming source table, static input table or None)
JOBS = [
    (order_lines.stream_high_value_lines, "order_lines", None),
    (order_lines.stream_quality_audit, "order_lines", None),
    (order_lines.stream_duplicate_lines, "order_lines", None),
    (order_lines.stream_daily_region_margin, "order_lines", None),
    (order_lines.stream_top_products, "order_lines", None),
    (order_lines.stream_monthly_trend, "order_lines", None),
    (stream_clean_products, "product_updates", "product_listings"),
    (stream_category_changes, "order_line_changes", "order_lines"),
]


def remove_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a failure right after the sink commits."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_running_job_publishes_each_batch(spark, tmp_path):
    source_dir = tmp_path / "order_lines.parquet"
    source_dir.mkdir()
    stream_df = read_stream(spark, str(source_dir), "order_lines")
    job = order_lines.stream_top_products(
        stream_df, str(tmp_path / "out"), "100 milliseconds", k=1
    )
    try:
        assert job.result().collect() == []
        cases = [("a", 9, "a"), ("b", 5, "a"), ("a", -6, "b"), ("a", 3, "a")]
        for product_id, sales, expected_top_product in cases:
            append_parquet(
                tmp_path,
                "order_lines",
                [make_order_line(product_id=product_id, sales=sales)],
            )
            job.queries[0].processAllAvailable()
            assert_rows(
                job.result().select("position", "product_id"),
                [(1, expected_top_product)],
            )
    finally:
        job.stop()


def test_full_ranking_runs_only_when_top_k_candidates_are_exhausted(spark, tmp_path):
    full_rankings = []
    original_read = VersionedTable.read

    def spy_read(table, *args):
        full_rankings.extend([table] if table.keys else [])
        return original_read(table, *args)

    def get_top_product_after(**sales) -> str:
        rows = [
            make_order_line(product_id=product_id, sales=amount)
            for product_id, amount in sales.items()
        ]
        stream_df = read_stream(
            spark, append_parquet(tmp_path, "order_lines", rows), "order_lines"
        )
        job = order_lines.stream_top_products(
            stream_df, str(tmp_path / "out"), k=1, reserve=1
        )
        return job.wait().first().product_id

    assert get_top_product_after(a=9, b=8, c=7, d=6) == "a"
    with mock.patch.object(VersionedTable, "read", spy_read):
        assert (
            get_top_product_after(a=-5),
            get_top_product_after(d=4),
            full_rankings,
        ) == ("b", "d", [])
        assert get_top_product_after(b=-3, d=-4) == "c" and len(full_rankings) == 1


def test_late_and_undated_lines_are_quarantined(spark, tmp_path):
    rows = [
        make_order_line(
            row_id=1, order_date="2017-03-01", loaded_at=datetime(2017, 3, 8, 23, 59)
        ),
        make_order_line(
            row_id=2, order_date="2017-03-01", loaded_at=datetime(2017, 3, 9)
        ),
        make_order_line(row_id=3, order_date="pending"),
    ]
    stream_df = read_stream(
        spark, append_parquet(tmp_path, "order_lines", rows), "order_lines"
    )
    daily_df = order_lines.stream_daily_region_margin(
        stream_df, str(tmp_path / "out")
    ).wait()
    assert_rows(
        daily_df.select("order_line_count", "late_lines", "total_sales"),
        [(1, 1, 100.0)],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "set_aside" / "table"))
    assert_rows(quarantine_df.select("row_id", "reason"), [(2, "late"), (3, "undated")])


def test_restart_reuses_initial_cleaning_rules(spark, tmp_path):
    def run(update_id: int, median: float, **thresholds):
        source_dir = append_parquet(
            tmp_path, "product_updates", [update(update_id, rating=None)]
        )
        listings_df = make_df(
            spark, "product_listings", [make_listing(1, rating=median)]
        )
        stream_df = read_stream(spark, source_dir, "product_updates")
        return stream_clean_products(
            stream_df, listings_df, str(tmp_path / "out"), **thresholds
        ).wait()

    run(1, median=4.2)
    assert_rows(run(2, median=1.0).select("update_id", "rating"), [(1, 4.2), (2, 4.2)])
    with pytest.raises(ValueError, match="other thresholds"):
        run(3, median=4.2, min_rating=3.0)


def test_changes_apply_exactly_once_after_failure_between_commits(spark, tmp_path):
    rows = [
        make_order_line(row_id=1, category="Old"),
        make_order_line(row_id=2),
        make_order_line(row_id=3, sales=None),
    ]
    changes = [
        make_change(1, "upsert", 1, category="New", sales=7),
        make_change(2, "delete", 2),
    ]
    source_dir = append_parquet(tmp_path, "order_line_changes", changes)

    def run():
        stream_df = read_stream(spark, source_dir, "order_line_changes")
        lines_df = make_df(spark, "order_lines", rows)
        return stream_category_changes(
            stream_df, lines_df, str(tmp_path / "out")
        ).wait()

    original_replace = VersionedTable.replace

    def fail_after_initial_version(table, rows, version):
        if version > 0:
            raise InterruptedError
        original_replace(table, rows, version)

    with mock.patch.object(VersionedTable, "replace", fail_after_initial_version):
        with pytest.raises(StreamingQueryException):
            run()
    assert_rows(run(), [("New", 1, 1, 7.0, 10.0), ("Technology", 1, 1, None, 10.0)])


def test_rejects_existing_table_without_checkpoint(spark, tmp_path):
    output_dir = tmp_path / "out"
    stream_df = read_stream(
        spark,
        append_parquet(tmp_path, "order_lines", [make_order_line()]),
        "order_lines",
    )
    order_lines.stream_quality_audit(stream_df, str(output_dir)).wait()
    shutil.copytree(output_dir / "table", tmp_path / "orphan" / "table")
    with pytest.raises(RuntimeError, match="checkpoint"):
        order_lines.stream_quality_audit(stream_df, str(tmp_path / "orphan"))


def test_starting_job_preserves_session_config(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    stream_df = read_stream(
        spark,
        append_parquet(tmp_path, "order_lines", [make_order_line()]),
        "order_lines",
    )
    job = order_lines.stream_duplicate_lines(stream_df, str(tmp_path / "out"))
    job.wait()
    assert spark.conf.getAll == original_conf
    assert (
        "rocksdbSstFileSize"
        in job.queries[0].lastProgress["stateOperators"][0]["customMetrics"]
    )
