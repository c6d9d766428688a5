"""Connected components by randomised contraction.

Follows Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
pass merges every node into the nearby node with the lowest random priority, which removes a
constant fraction of the nodes. A chain of length n therefore takes O(log n) passes rather than n.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import build_hot_key_predicate, lookup_join
from tillroll.sources.scratch import materialize


def connected_components(edges: DataFrame, edges_per_step: int = 200_000) -> DataFrame:
    """Find the connected components of an undirected graph of non-null (`source`, `target`) edges.

    Returns one row per `node` with its `component`, which is an arbitrary node of that component.
    Each task processes edges in chunks of about `edges_per_step`. Contraction stops once the
    remaining edges fit in a single chunk.
    """
    pass_mappings = []
    edges = materialize(edges.select("source", "target"))
    while edges.count() > edges_per_step:
        local_labels = _find_local_components(
            _partition_by_node(edges), edges_per_step, seed=len(pass_mappings)
        )
        min_component = F.min_by("component", F.struct("priority", "component")).alias(
            "component"
        )
        pass_mappings.append(
            materialize(local_labels.groupBy("node").agg(min_component))
        )
        edges = materialize(_contract_edges(edges, pass_mappings[-1]))

    # Resolve labels in reverse order so that each join is only as large as that pass's mapping.
    labels = materialize(
        _find_local_components(edges.coalesce(1), edges_per_step, 0).drop("priority")
    )
    for mapping in reversed(pass_mappings):
        labels = materialize(_relabel(mapping, "component", labels))
    return labels


def _partition_by_node(edges: DataFrame) -> DataFrame:
    """Co-locate each node's edges. A hot node's edges are partitioned by neighbour to avoid skew."""
    reversed_edges = edges.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    symmetric_edges = edges.unionByName(reversed_edges)
    partition_key = F.col("source")
    is_hot = build_hot_key_predicate(symmetric_edges, ["source"])
    if is_hot is not None:
        partition_key = F.when(is_hot, F.col("target")).otherwise(partition_key)
    partitioned = symmetric_edges.withColumn("home", partition_key).hint(
        "rebalance", F.col("home")
    )
    return partitioned.sortWithinPartitions("home").drop("home")


def _find_local_components(
    edges: DataFrame, edges_per_step: int, seed: int
) -> DataFrame:
    """Map each node to the lowest-priority node reachable within each chunk of edges."""

    # Nested so that they are pickled by value and executors do not need this package installed.
    def label_components(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat([chunk["source"], chunk["target"]], ignore_index=True)
        priorities = np.concatenate(
            [chunk["source_priority"], chunk["target_priority"]]
        )
        nodes = pd.DataFrame(
            {"node": endpoints, "priority": priorities}
        ).drop_duplicates("node")
        nodes = nodes.sort_values(["priority", "node"], ignore_index=True)
        source, target = np.split(pd.Index(nodes["node"]).get_indexer(endpoints), 2)
        parent = np.arange(len(nodes))
        while (parent[source] != parent[target]).any():
            roots = parent[source], parent[target]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        root_nodes = nodes.take(parent).reset_index(drop=True)
        return nodes.assign(
            priority=root_nodes["priority"], component=root_nodes["node"]
        )

    def label_in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_step:
                yield label_components(pd.concat(buffer))
                buffer = []
        if buffer:
            yield label_components(pd.concat(buffer))

    node_type = edges.schema["source"].dataType.simpleString()
    return (
        edges.withColumn("source_priority", F.xxhash64(F.lit(seed), "source"))
        .withColumn("target_priority", F.xxhash64(F.lit(seed), "target"))
        .mapInPandas(
            label_in_chunks, f"node {node_type}, priority bigint, component {node_type}"
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "source", mapping), "target", mapping)
    return (
        relabelled.where(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving nodes not in `mapping` unchanged."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged_into")
    )
    joined = lookup_join(df, lookup, [column])
    return joined.withColumn(column, F.coalesce("_merged_into", column)).drop(
        "_merged_into"
    )
