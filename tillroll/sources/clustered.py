"""A Parquet table clustered by key range, so reads are plain scans and upserts can skip files.

    <path>/rows-<attempt>/    data files from one write, range-partitioned by the clustering columns
    <path>/files/             manifest: a `VersionedTable` of active files and their min/max values

An upsert rewrites only the files whose range contains a changed key, and takes effect when the new
manifest is committed, so writes are atomic. Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sources.filesystem import StoragePath
from tillroll.sources.scratch import materialize
from tillroll.sources.versioned import (
    DELETED,
    VersionedTable,
    with_deleted_flag,
    require_same_columns,
)


class ClusteredTable:
    """A copy-on-write table at `path`, upserted by a numeric `key` with null-safe matching.

    Rows are sorted by the numeric `lead` columns, if any, and then by the key.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str = "", lead: Sequence[str] = ()
    ):
        self.spark, self.key = spark, key
        self._clustering = [*lead, key]
        self._root = StoragePath(spark, path)
        self._files = VersionedTable(spark, f"{self._root}/files")

    def version(self) -> int | None:
        return self._files.version()

    def exists(self) -> bool:
        return self._files.exists()

    def read(
        self,
        as_of: int | None = None,
        *,
        among: DataFrame | None = None,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read version `as_of` (default: latest). `with_deleted` includes `DELETED` tombstones.

        `among` is a materialized, single-column DataFrame of distinct values of a clustering
        column. Only matching rows are returned, and files that cannot contain them are skipped.
        """
        manifest = self._files.read(as_of).toArrow()
        if among is None:
            df = self._scan(manifest, np.ones(len(manifest), bool))
        else:
            df = self._scan(manifest, _candidate_file_mask(manifest, among))
            df = lookup_join(df, among, among.columns, "left_semi")
        return df if with_deleted else df.filter(~F.col(DELETED)).drop(DELETED)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`, committing as `version` (default: the next version)."""
        self._files.replace(self._write(with_deleted_flag(df)), version)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, replacing all existing rows with matching keys.

        Returns the materialized `df` so that callers can avoid recomputing it.
        """
        manifest = self._files.read().toArrow()
        df = materialize(df)
        keys_df = materialize(df.select(self.key).distinct())
        rewrite_mask = _candidate_file_mask(manifest, keys_df)
        existing_df = self._scan(manifest, rewrite_mask)
        require_same_columns(existing_df, df)
        unchanged_df = lookup_join(
            existing_df, keys_df, [self.key], "left_anti", sparse=True
        )
        new_files_df = self._write(unchanged_df.unionByName(with_deleted_flag(df)))
        retained_files_df = self.spark.createDataFrame(
            manifest.filter(~rewrite_mask).drop_null(), new_files_df.schema
        )
        self._files.replace(new_files_df.union(retained_files_df.coalesce(1)), version)
        return df

    def rewrite(self) -> None:
        """Compact the table into one folder of evenly sized files to undo upsert fragmentation."""
        self.replace(self.read(with_deleted=True))

    def obsolete_paths(self) -> list[str]:
        """Return the unreferenced paths, which should only be deleted between writes."""
        active_files = {
            (row["folder"], row["file"]) for row in self._files.read().toLocalIterator()
        }
        return self._files.obsolete_paths() + [
            f"{self._root}/{folder}/{file}"
            for folder in self._root.names()
            if folder.startswith("rows-")
            for file in (self._root / folder).names()
            if file.startswith("part-")
            and active_files.isdisjoint([(folder, file), (folder, None)])
        ]

    def _write(self, df: DataFrame) -> DataFrame:
        """Write a new folder and return its manifest. A null `file` marks the latest folder."""
        folder = f"rows-{uuid.uuid4().hex}"
        # Salt with the row hash so that a skewed key's distinct rows can span several files.
        partition_cols = [*self._clustering, F.xxhash64(*df.columns)]
        clustered_df = df.repartitionByRange(*partition_cols).sortWithinPartitions(
            *self._clustering
        )
        clustered_df.write.parquet(f"{self._root}/{folder}")
        min_max_exprs = (
            agg_func(_clustering_value(name)).alias(f"{prefix}_{name}")
            for name in self._clustering
            for prefix, agg_func in (("lowest", F.min), ("highest", F.max))
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(f"{self._root.as_pattern()}/{folder}")
            .groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(*min_max_exprs)
            .unionByName(
                self.spark.range(1, numPartitions=1).drop("id"),
                allowMissingColumns=True,
            )
            .withColumn("folder", F.lit(folder))
        )

    def _scan(self, manifest: pa.Table, file_mask: np.ndarray) -> DataFrame:
        root = self._root.as_pattern()
        latest_folder = manifest.filter(manifest["file"].is_null())["folder"][0]
        selected_files = manifest.filter(file_mask).drop_null().to_pylist()
        paths = [f"{root}/{row['folder']}/{row['file']}" for row in selected_files]
        if not paths:
            return self.spark.read.parquet(f"{root}/{latest_folder}").limit(0)
        return self.spark.read.parquet(*paths)


def _clustering_value(col_name: str) -> Column:
    """Cast the column to double, mapping null to -inf. Precision loss can only widen a range."""
    return F.coalesce(F.col(col_name).cast("double"), F.lit(-math.inf))


def _candidate_file_mask(manifest: pa.Table, values_df: DataFrame) -> np.ndarray:
    """Return a mask of the files whose min/max range contains a value from `values_df`.

    Values are bucketed first, so at most one row per range boundary is collected to the driver.
    """
    (col_name,) = values_df.columns
    lower_bounds = manifest[f"lowest_{col_name}"].fill_null(0).to_numpy()
    upper_bounds = np.nextafter(
        manifest[f"highest_{col_name}"].fill_null(0).to_numpy(), math.inf
    )
    boundaries = np.unique([-math.inf, *lower_bounds, *upper_bounds, math.inf])
    bucketizer = Bucketizer(
        splits=boundaries.tolist(), inputCol=col_name, outputCol="stretch"
    )
    bucketed_df = bucketizer.transform(
        values_df.select(_clustering_value(col_name).alias(col_name))
    )
    bucket_starts = np.sort(
        boundaries[
            [int(n) for (n,) in bucketed_df.select("stretch").distinct().collect()]
        ]
    )
    return np.searchsorted(bucket_starts, lower_bounds) < np.searchsorted(
        bucket_starts, upper_bounds
    )
