"""A keyed Parquet table with atomic updates whose cost scales with the number of changed rows.

Each write goes to a new folder and is then committed by an empty marker file of the same name::

    <path>/0000000000-9c1f...-snapshot/    full snapshot of the table
    <path>/0000000001-52ab...-patch/       upserted rows, superseding earlier rows by key
    <path>/0000000017-e07d...-folded/      all patches since the snapshot, compacted into one
    <path>/_commits/                       one marker per committed folder
    <path>/_keys/                          one marker per key column

Readers see only committed folders, so an interrupted write leaves the previous version intact.
Concurrent writers are not supported. This merge-on-read layout suits small tables and frequent
streaming writes. Prefer `ClusteredTable` for large, read-heavy tables.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dedup import dedup_keep_last
from tillroll.operators.joins import lookup_join
from tillroll.schemas import SchemaError
from tillroll.sources.filesystem import StoragePath

# Tombstone flag: writing a row with this column set to true deletes its key from the table.
DELETED = "_deleted"

_SNAPSHOT = "snapshot"
_FOLDED = "folded"
_PATCH = "patch"
# Compaction rewrites the whole table only once patches reach this fraction of the snapshot's size.
_REWRITE_THRESHOLD = 0.25


def with_deleted_flag(df: DataFrame) -> DataFrame:
    """Add the `DELETED` column, set to false, if `df` does not already have it."""
    return df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))


def require_same_columns(existing_df: DataFrame, incoming_df: DataFrame) -> None:
    """Raise on a schema mismatch, which would commit silently and leave the table unreadable."""
    expected, actual = (
        set(df.drop(DELETED).dtypes) for df in (existing_df, incoming_df)
    )
    if expected != actual:
        raise SchemaError(
            f"the table has {expected - actual}, but the rows {actual - expected}"
        )


class _Commit(NamedTuple):
    version: int
    attempt: str
    kind: str

    @classmethod
    def from_name(cls, name: str) -> "_Commit":
        version, attempt, kind = name.split("-")
        return cls(int(version), attempt, kind)

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.attempt}-{self.kind}"


class VersionedTable:
    """A merge-on-read table at `path`, upserted by `keys` with null-safe matching.

    Patches are compacted whenever their count would exceed `max_patches`, to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_patches: int = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.max_patches = max_patches
        self._root = StoragePath(spark, path)
        self._markers = self._root / "_commits"
        self._written: list[_Commit] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open the table at `path`, loading its key columns from the stored metadata."""
        return cls(spark, path, (StoragePath(spark, path) / "_keys").names())

    def version(self) -> int | None:
        """Return the latest committed version, or `None` if there are no commits."""
        chain = self._chain()
        return chain[-1].version if chain else None

    def exists(self) -> bool:
        return self.version() is not None

    def read(
        self, as_of: int | None = None, *, with_deleted: bool = False
    ) -> DataFrame:
        """Read the table at version `as_of` (default: latest).

        `with_deleted` includes tombstone rows and the `DELETED` column that flags them.
        """
        chain = self._chain(as_of)
        if (
            not chain
            or chain[0].kind != _SNAPSHOT
            or as_of not in (None, chain[-1].version)
        ):
            raise FileNotFoundError(f"no such table or version at {self._root}")
        df = self._overlay(*self._layers(chain))
        return df if with_deleted else df.filter(~F.col(DELETED)).drop(DELETED)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`, committing as `version` (default: the next version)."""
        self._commit(self._write(df, _SNAPSHOT, version))

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, replacing all existing rows with matching keys. Keys in `df` must be unique.

        Returns `df` read back from storage so that callers can avoid recomputing it.
        """
        chain = self._chain()
        if chain:
            require_same_columns(self.spark.read.parquet(self._folder(chain[0])), df)
        new_commit = self._write(df, _PATCH if chain else _SNAPSHOT, version)
        needs_compaction = len(chain) > self.max_patches
        self._commit(
            self._compact([*chain, new_commit]) if needs_compaction else new_commit
        )
        return self.spark.read.schema(df.schema).parquet(self._folder(new_commit))

    def obsolete_paths(self) -> list[str]:
        """Return the unreferenced markers and folders, which should only be deleted between writes.

        Each instance automatically cleans up only the superseded versions that it wrote itself.
        """
        active_names = {commit.name for commit in self._chain()} | {"_commits", "_keys"}
        return [
            f"{folder}/{name}"
            for folder in (self._markers, self._root)
            for name in folder.names()
            if name not in active_names
        ]

    def _folder(self, commit: _Commit) -> str:
        return f"{self._root.as_pattern()}/{commit.name}"

    def _chain(self, as_of: int | None = None) -> list[_Commit]:
        """Return the snapshot and patch commits needed to reconstruct version `as_of`."""
        chain = []
        for commit in map(_Commit.from_name, self._markers.names()):
            if as_of is None or commit.version <= as_of:
                base_commits = {_SNAPSHOT: [], _FOLDED: chain[:1], _PATCH: chain}[
                    commit.kind
                ]
                chain = [*base_commits, commit]
        return chain

    def _layers(self, chain: list[_Commit]) -> list[DataFrame]:
        """Read the snapshot and the union of any patches, with each patch's version in `_layer`."""
        snapshot_df = self.spark.read.parquet(self._folder(chain[0]))
        reader = self.spark.read.schema(snapshot_df.schema)
        patch_dfs = [
            reader.parquet(self._folder(commit)).withColumn(
                "_layer", F.lit(commit.version)
            )
            for commit in chain[1:]
        ]
        return (
            [snapshot_df, reduce(DataFrame.unionByName, patch_dfs)]
            if patch_dfs
            else [snapshot_df]
        )

    def _overlay(
        self, snapshot_df: DataFrame, patches_df: DataFrame | None = None
    ) -> DataFrame:
        if patches_df is None:
            return snapshot_df
        patch_keys_df = patches_df.select(*self.keys)
        unchanged_df = lookup_join(
            snapshot_df, patch_keys_df, self.keys, "left_anti", sparse=True
        )
        return unchanged_df.unionByName(self._latest(patches_df))

    def _latest(self, patches_df: DataFrame) -> DataFrame:
        return dedup_keep_last(patches_df, self.keys, ["_layer"]).drop("_layer")

    def _compact(self, chain: list[_Commit]) -> _Commit:
        snapshot_df, patches_df = self._layers(chain)
        snapshot_bytes, *patch_bytes = (
            (self._root / commit.name).size() for commit in chain
        )
        if sum(patch_bytes) < _REWRITE_THRESHOLD * snapshot_bytes:
            return self._write(self._latest(patches_df), _FOLDED, chain[-1].version)
        return self._write(
            self._overlay(snapshot_df, patches_df), _SNAPSHOT, chain[-1].version
        )

    def _write(self, df: DataFrame, kind: str, version: int | None) -> _Commit:
        latest_version = self.version()
        next_version = 0 if latest_version is None else latest_version + 1
        if version is not None and version < next_version:
            raise ValueError(
                f"{self._root} is at version {latest_version}; cannot write version {version}"
            )
        commit = _Commit(
            next_version if version is None else version, uuid.uuid4().hex, kind
        )
        with_deleted_flag(df).write.parquet(f"{self._root}/{commit.name}")
        self._written.append(commit)
        return commit

    def _commit(self, commit: _Commit) -> None:
        previous_chain = self._chain()
        if not previous_chain:
            for key in self.keys:
                (self._root / "_keys" / key).touch()
        (self._markers / commit.name).touch()
        if commit.kind == _PATCH:
            return
        # Retain the previous version for in-flight readers and micro-batch replays.
        for expired in [
            c
            for c in self._written
            if c not in previous_chain and c.version < commit.version
        ]:
            (self._markers / expired.name).remove()
            (self._root / expired.name).remove()
            self._written.remove(expired)
