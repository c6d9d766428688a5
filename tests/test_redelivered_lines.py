"""Tests for partitioning, skew and streaming when deduplicating redelivered order lines."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    append_parquet,
    make_df,
    make_order_line,
    count_shuffled_rows,
)
from tillroll.queries import all_sql
from tillroll.sales.quality import drop_redelivered_lines
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.tables import order_lines


@pytest.mark.parametrize("n_lines", [500, 5000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_lines):
    lines_df = make_df(
        spark, "order_lines", (make_order_line(profit=n) for n in range(n_lines))
    )
    deduped_df = drop_redelivered_lines(lines_df, lines_per_task=100)
    sizes = [
        row["count"]
        for row in deduped_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == n_lines and max(sizes) < 150


def test_heavily_duplicated_line_is_aggregated_before_shuffle(spark, tmp_path):
    null_row = dict.fromkeys(make_order_line()) | {"loaded_at": datetime(2017, 1, 1)}
    rows = [
        make_order_line(segment=None, loaded_at=datetime(2017, 3, 28 - n % 28))
        for n in range(3000)
    ]
    rows += [
        make_order_line(segment=""),
        null_row,
        null_row,
        *(make_order_line(row_id=n // 2) for n in range(200)),
    ]
    append_parquet(tmp_path, "order_lines", rows)
    deduped_df = drop_redelivered_lines(
        order_lines(spark, str(tmp_path)), lines_per_task=500
    )
    assert count_shuffled_rows(deduped_df) < 300
    assert_matches_sql(deduped_df, all_sql()["drop_redelivered_lines"], str(tmp_path))


def test_accepts_streaming_input_without_counting_rows(spark, tmp_path):
    path = append_parquet(tmp_path, "order_lines", [make_order_line()])
    stream_df = spark.readStream.schema(TABLE_SCHEMAS["order_lines"]).parquet(path)
    assert drop_redelivered_lines(stream_df).isStreaming
