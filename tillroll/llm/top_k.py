"""Exact top-k search by inner product, implemented as a Voronoi-partitioned kNN join.

Based on Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Rows and queries are assigned to their nearest pivots, and queries in neighbouring cells are
grouped. Cell summaries provide bounds for pruning, so each group receives only its candidate rows.
Clustered vectors therefore need little replication. Uniformly distributed vectors cannot be pruned
and are processed as a block nested loop join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import voronoi
from tillroll.llm.documents import hash_sample
from tillroll.llm.workers import prepare_workers
from tillroll.operators.ranking import top_per_group
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize, stage
from tillroll.sources.tables import small_table

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_SAMPLE_PER_PIVOT = 32
# Together with the pivot count, this caps the size of the broadcast routing table.
_MAX_GROUPS = 1024
_SCORES_PER_STEP = 1 << 21


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each `embedding` component x to floor(`scale` * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    n_pivots: int = 256,
    queries_per_tile: int = 16_384,
    rows_per_tile: int = 32_768,
) -> DataFrame:
    """Return up to `k` top-scoring rows per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken
    by lowest id, and rows with the same id as the query are excluded. Pivots are chosen from a
    sample of 32 rows per pivot. Tile sizes bound the memory used per task. Neither the pivots nor
    the tile sizes affect the result.

    Records with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate rows are separate candidates, duplicate queries are deduplicated, and distinct queries
    that share an id are ranked separately. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = rows.sparkSession
    prepare_workers(spark)
    queries = _filter_valid_vectors(queries).distinct()
    rows = _filter_valid_vectors(rows)
    shape_aggs = F.count("*"), F.max(F.size("vector"))
    n_queries, query_dim = queries.agg(*shape_aggs).first()
    n_rows, row_dim = rows.agg(*shape_aggs).first()
    if not n_queries or not n_rows:
        return small_table(spark, [], _RESULT_SCHEMA)

    dim = max(query_dim, row_dim, 1)
    sample_df = hash_sample(rows, n_pivots * _SAMPLE_PER_PIVOT).union(rows.limit(1))
    pivots = voronoi.choose_pivots(
        voronoi.as_matrix(sample_df.toArrow()["vector"], dim), n_pivots
    )
    queries = stage(_assign_cells(queries, pivots), "queries")
    rows = stage(_assign_cells(rows, pivots), "rows")

    # Split even a small join into roughly one tile per shuffle partition.
    min_tiles_per_axis = math.isqrt(shuffle_partitions(spark))
    n_groups = min(
        max(min_tiles_per_axis, math.ceil(n_queries / queries_per_tile)), _MAX_GROUPS
    )
    group_size = math.ceil(n_queries / n_groups)
    queries = _assign_query_groups(queries, len(pivots), group_size)
    candidates_df = route_rows(rows, queries, _summarise_cells(rows, pivots, k), k)

    # Queries are replicated to every slice of their group's rows, so pruning rows also reduces
    # query replication.
    slices_per_group = np.ceil(
        _count_by(candidates_df, "group", n_groups) / rows_per_tile
    ).clip(min_tiles_per_axis)
    n_slices = F.lit(slices_per_group.astype(np.int32))[F.col("group").cast("int")]
    n_blocks = F.lit(math.ceil(group_size / queries_per_tile))
    tile_keys = "group", "block", "slice"
    query_tiles = _replicate_to_tiles(
        queries, "block", n_blocks, "slice", n_slices
    ).groupBy(*tile_keys)
    candidate_tiles = _replicate_to_tiles(
        candidates_df, "slice", n_slices, "block", n_blocks
    ).groupBy(*tile_keys)
    tile_top_k_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda tile_queries, tile_rows: _compute_tile_top_k(
            tile_queries, tile_rows, dim, k
        ),
        "query bigint, query_id bigint, vec_id bigint, score bigint",
    )
    top_k_df = top_per_group(tile_top_k_df, ["query"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def route_rows(
    rows: DataFrame, queries: DataFrame, cells: voronoi.CellSummaries, k: int
) -> DataFrame:
    """Replicate each row to every `group` in which it is a top-k candidate for some query."""

    def compute_distance_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = voronoi.as_matrix(batch["vector"], cells.pivots.shape[1])
            distances = cells.least_distances(batch["vec_id"].to_numpy(), vectors, k)
            groups, inverse_indices = np.unique(
                batch["group"].to_numpy(), return_inverse=True
            )
            min_distances = np.full((len(groups), len(cells.pivots)), np.inf)
            np.minimum.at(min_distances, inverse_indices, distances)
            group_indices, cell_ids = np.nonzero(min_distances < np.inf)
            routes = {
                "group": groups[group_indices],
                "cell": cell_ids,
                "least": min_distances[group_indices, cell_ids],
            }
            yield pa.record_batch(routes)

    routes_df = materialize(
        queries.mapInArrow(
            compute_distance_bounds, "group bigint, cell bigint, least double"
        )
        .groupBy("group", "cell")
        .agg(F.min("least").alias("least"))
    )
    return rows.join(F.broadcast(routes_df), "cell").filter(
        F.col("distance") >= F.col("least")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's `cell`, pivot `distance`, norm (`length`) and unique row id (`number`)."""

    @F.arrow_udf("cell bigint, distance double, length double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        matrix = voronoi.as_matrix(vectors, pivots.shape[1])
        cells = voronoi.nearest_pivots(matrix, pivots)
        fields = (
            cells,
            voronoi.row_norms(matrix - pivots[cells]),
            voronoi.row_norms(matrix),
        )
        return pa.StructArray.from_arrays(fields, ["cell", "distance", "length"])

    return df.withColumn("place", assign_cell("vector")).select(
        "vec_id", "vector", "place.*", F.monotonically_increasing_id().alias("number")
    )


def _summarise_cells(
    rows: DataFrame, pivots: np.ndarray, k: int
) -> voronoi.CellSummaries:
    radii, max_norms = np.zeros((2, len(pivots)))
    for cell, *maxima in (
        rows.groupBy("cell").agg(F.max("distance"), F.max("length")).collect()
    ):
        radii[cell], max_norms[cell] = maxima
    nearest_rows = top_per_group(
        rows, ["cell"], ["distance", "vec_id"], k + 1
    ).toArrow()
    vectors = voronoi.as_matrix(nearest_rows["vector"], pivots.shape[1])
    sample_scorer = voronoi.Scorer(nearest_rows["vec_id"].to_numpy(), vectors)
    return voronoi.CellSummaries(pivots, radii, max_norms, sample_scorer)


def _assign_query_groups(
    queries: DataFrame, n_cells: int, group_size: int
) -> DataFrame:
    """Bucket queries into roughly equal groups in cell order, so that skewed cells are split."""
    cell_sizes = _count_by(queries, "cell", n_cells)
    cell = F.col("cell").cast("int")
    position = F.lit(np.cumsum(cell_sizes) - cell_sizes)[cell] + F.pmod(
        F.xxhash64("number"), F.lit(cell_sizes)[cell]
    )
    return queries.withColumn("group", F.floor(position / group_size))


def _count_by(df: DataFrame, column: str, n_values: int) -> np.ndarray:
    """Count the rows for each value of `column`, a zero-based cell or group id."""
    counts = dict(df.groupBy(column).count().collect())
    return np.array([counts.get(value, 0) for value in range(n_values)])


def _replicate_to_tiles(
    df: DataFrame,
    bucket_col: str,
    n_buckets: Column,
    replica_col: str,
    n_replicas: Column,
) -> DataFrame:
    """Hash-partition vectors along one axis of a group's tiles and replicate along the other."""
    return df.select(
        *(F.col(name).alias(name) for name in ("group", "number", "vec_id", "vector")),
        F.pmod(F.xxhash64("number"), n_buckets).cast("int").alias(bucket_col),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
    )


def _compute_tile_top_k(
    queries: pa.Table, rows: pa.Table, dim: int, k: int
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(rows):
        # Sort by id so that argmax, which returns the first maximum, breaks ties by lowest id.
        rows = rows.sort_by("vec_id")
        scorer = voronoi.Scorer(
            rows["vec_id"].to_numpy(), voronoi.as_matrix(rows["vector"], dim)
        )
        for batch in queries.to_batches(max(1, _SCORES_PER_STEP // len(rows))):
            query_keys = batch["number"].to_numpy()
            query_ids = batch["vec_id"].to_numpy()
            scores = scorer(query_ids, voronoi.as_matrix(batch["vector"], dim))
            for _ in range(min(k, len(rows))):
                best_indices = np.arange(len(batch)), scores.argmax(axis=1)
                matches = np.stack(
                    [
                        query_keys,
                        query_ids,
                        scorer.ids[best_indices[1]],
                        scores[best_indices],
                    ]
                )
                results.append(matches[:, scores[best_indices] != voronoi.NO_SCORE])
                scores[best_indices] = voronoi.NO_SCORE
    return pa.table(
        list(np.hstack(results)), names=["query", "query_id", "vec_id", "score"]
    )
