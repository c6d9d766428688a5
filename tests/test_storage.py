"""Tests for versioned tables, named tables and the shared scratch directory."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, make_order_line, count_shuffled_rows
from tillroll.schemas import SALES_SCHEMA, SchemaError
from tillroll.sources import scratch
from tillroll.sources.clustered import ClusteredTable
from tillroll.sources.filesystem import StoragePath
from tillroll.sources.tables import publish_table, small_table, table_scan
from tillroll.sources.versioned import DELETED, VersionedTable


class TestVersionedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: small_table(spark, pairs, "key string, value int")

    def test_upsert_replaces_all_rows_with_matching_keys(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        original = [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), ("c", 5)]
        table.replace(rows(*original))
        table.upsert(rows(("a", 10), (None, 40), ("d", 60)))
        table.upsert(
            rows(("c", None), ("d", 61)).withColumn(DELETED, F.col("value").isNull())
        )

        assert table.version() == 2
        assert_rows(
            table.read(), [("a", 10), ("b", 3), ("b", 3), (None, 40), ("d", 61)]
        )
        assert_rows(table.read(as_of=0), original)

    def test_failure_before_commit_preserves_previous_version(
        self, spark, tmp_path, rows
    ):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        table.replace(rows(("a", 1)))
        with mock.patch.object(
            StoragePath, "touch", side_effect=OSError
        ), pytest.raises(OSError):
            table.upsert(rows(("a", 2), ("b", 2)))

        reopened = VersionedTable(spark, str(tmp_path), ["key"])
        assert_rows(reopened.read(), [("a", 1)])
        reopened.upsert(rows(("a", 3)))
        assert_rows(reopened.read(), [("a", 3)])
        assert len(reopened.obsolete_paths()) == 1

    def test_compaction_removes_only_versions_written_by_same_instance(
        self, spark, tmp_path, rows
    ):
        VersionedTable(spark, str(tmp_path), ["key"]).replace(
            rows(("kept", 0), ("gone", 0))
        )
        table = VersionedTable(spark, str(tmp_path), ["key"], max_patches=1)
        table.upsert(rows(("gone", None)).withColumn(DELETED, F.lit(True)))
        for value in range(1, 6):
            table.upsert(rows(("busy", value)))

        expected = [("kept", 0, False), ("busy", 5, False), ("gone", None, True)]
        assert_rows(table.read(with_deleted=True), expected)
        assert {int(version_dir.name[:10]) for version_dir in tmp_path.glob("0*")} == {
            0,
            4,
            5,
            6,
        }
        with pytest.raises(FileNotFoundError):
            table.read(as_of=2)

    def test_small_patches_do_not_rewrite_large_table(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), ["key"], max_patches=2)
        table.replace(spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
        for value in range(1, 8):
            table.upsert(rows(("0", value), (str(value), value)))

        assert len(list(tmp_path.glob("*-snapshot"))) == 1
        assert table.read().count() == 20_000
        for version in (6, 7):
            expected = [("0", version), *((str(i + 1), i + 1) for i in range(version))]
            assert_rows(table.read(version).filter("value > 0"), expected)

    def test_read_does_not_shuffle_unchanged_rows(
        self, spark, tmp_path, rows, like_a_cluster
    ):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        table.replace(spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
        table.upsert(rows(*((str(n), 1) for n in range(0, 20_000, 200))))

        assert count_shuffled_rows(table.read()) < 1000
        assert_rows(table.read().groupBy("value").count(), [(0, 19_900), (1, 100)])

    def test_upsert_rejects_mismatched_column_types(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        table.replace(rows(("a", 1)))
        with pytest.raises(SchemaError, match="double"):
            table.upsert(rows(("a", 2)).withColumn("value", F.lit(2.5)))
        table.upsert(rows(("a", 3)).select("value", "key"))
        assert_rows(VersionedTable.open(spark, str(tmp_path)).read(), [("a", 3)])

    def test_versions_must_strictly_increase(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        with pytest.raises(FileNotFoundError):
            table.read()
        table.replace(rows(), version=3)
        with pytest.raises(ValueError, match="version 3"):
            table.upsert(rows(), version=3)


@pytest.mark.usefixtures("like_a_cluster")
class TestClusteredTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: small_table(spark, pairs, "key bigint, value int")

    @pytest.fixture
    def table(self, spark, tmp_path):
        return ClusteredTable(spark, str(tmp_path / "a [table]"), "key")

    def test_skips_unaffected_files_and_reads_without_shuffle(self, table, rows):
        table.replace(rows(*((key, 0) for key in range(8000))))
        files_before = set(table.read().inputFiles())
        changed_df = table.upsert(rows((5, 1), (7990, 1), (9000, 1)))

        merged_df = table.read()
        assert (
            len(files_before) == 8
            and len(files_before - set(merged_df.inputFiles())) == 2
        )
        assert (
            "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_rows(merged_df.groupBy("value").count(), [(0, 7998), (1, 3)])
        previous_df = table.read(0, among=changed_df.select("key"))
        assert len(previous_df.inputFiles()) == 2
        assert_rows(previous_df, [(5, 0), (7990, 0)])

    def test_handles_null_duplicate_and_max_bigint_keys(self, table, rows):
        max_bigint = 2**63 - 1
        table.replace(rows())
        assert_rows(table.read(), [])
        table.upsert(rows((max_bigint, 0)))
        table.replace(
            table.read().union(rows((None, 0), (0, 0), (0, 1), (1, 1), (1, 1)))
        )
        table.upsert(rows((None, 2), (0, 2), (max_bigint - 1, 2)))
        table.upsert(rows((max_bigint, None)).withColumn(DELETED, F.lit(True)))
        table.upsert(rows())
        assert_rows(
            table.read(), [(None, 2), (0, 2), (1, 1), (1, 1), (max_bigint - 1, 2)]
        )

    def test_failed_commit_preserves_table_and_reports_orphan_files(self, table, rows):
        table.replace(rows((1, 1)))
        with mock.patch.object(
            StoragePath, "touch", side_effect=OSError
        ), pytest.raises(OSError):
            table.upsert(rows((1, 2)))
        orphan_files = [
            Path(path) for path in table.obsolete_paths() if "/rows-" in path
        ]
        assert orphan_files
        for path in orphan_files:
            path.unlink()
        assert_rows(table.read(), [(1, 1)])


class TestNamedTables:
    def test_scan_casts_compatible_types(self, spark):
        overrides = {
            "sales": F.lit(1.005),
            "profit": F.lit(float("nan")),
            "quantity": F.lit(2),
        }
        lines_df = make_df(spark, "order_lines", [make_order_line()]).withColumns(
            overrides
        )
        lines_df.withColumn(
            "order_date", F.lit(date(2017, 1, 2))
        ).createOrReplaceTempView("loose")
        scanned_df = table_scan(spark, "loose")
        assert scanned_df.schema.simpleString() == SALES_SCHEMA.simpleString()
        converted_df = scanned_df.select("order_date", *overrides)
        assert_rows(converted_df, [("2017-01-02", Decimal("1.005"), None, 2)])

    def test_scan_rejects_missing_columns_and_incompatible_types(self, spark):
        lines_df = make_df(spark, "order_lines", [make_order_line()])
        lines_df.drop("segment").createOrReplaceTempView("narrow")
        lines_df.withColumn("sales", F.lit("12")).createOrReplaceTempView("untyped")
        with pytest.raises(SchemaError, match=r"missing columns \['segment'\]"):
            table_scan(spark, "narrow")
        with pytest.raises(SchemaError, match="sales is string"):
            table_scan(spark, "untyped")

    def test_publish_does_not_drop_managed_table(self, spark, tmp_path):
        spark.range(3).write.saveAsTable("managed")
        with pytest.raises(ValueError, match="not an external table"):
            publish_table(spark, "managed", str(tmp_path), SALES_SCHEMA)
        assert spark.table("managed").count() == 3


class TestSharedFolder:
    @staticmethod
    def session(master: str, checkpoint_dir: str | None) -> mock.Mock:
        session = mock.Mock()
        session.sparkContext.master = master
        session.sparkContext.getCheckpointDir.return_value = None
        session.conf.get.return_value = checkpoint_dir
        return session

    def test_uses_configured_checkpoint_dir(self):
        session = self.session("yarn", "hdfs:///shared")
        scratch.shared_folder(session)
        session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(self.session(master, None))

    def test_local_session_falls_back_to_temp_dir(self):
        session = self.session("local[4]", None)
        scratch.shared_folder(session)
        assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
