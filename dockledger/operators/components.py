"""Connected components of the station proximity graph.

Label propagation would need one Spark job per hop, up to the diameter of the graph. Instead, edges
are range-partitioned by location into blocks of bounded size, and a task runs union-find on each
block. Results are exact for paths of any length.

Edges are undirected, with ``node`` and ``neighbour`` columns and a ``locality`` sort key.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.operators.joins import join_back
from dockledger.operators.proximity import assign_spatial_blocks
from dockledger.session import materialize

EDGES_PER_BLOCK = 100_000


def _compute_components(edges: DataFrame, links_per_block: int) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge.

    Each block contracts its local components to their minimum node, the root. Nodes shared by
    several blocks connect those roots, and this much smaller graph is solved recursively.
    """

    def union_find(block: pd.DataFrame) -> pd.DataFrame:
        parent = {node: node for node in (*block.node, *block.neighbour)}

        def find_root(node: str) -> str:
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for edge in zip(block.node, block.neighbour):
            min_root, max_root = sorted(map(find_root, edge))
            parent[max_root] = min_root
        roots = {"node": list(parent), "root": [find_root(node) for node in parent]}
        return pd.DataFrame(roots | {"locality": block.locality.min()})

    edges, num_blocks = assign_spatial_blocks(
        edges, links_per_block, tie_breakers=["node", "neighbour"]
    )
    schema = "node string, root string, locality double"
    roots = edges.groupBy("block").applyInPandas(union_find, schema)
    if num_blocks == 1:
        return roots.select("node", F.col("root").alias("component"))

    roots = materialize(roots)
    min_roots = roots.groupBy("node").agg(F.min("root").alias("least_root"))
    root_edges = (
        roots.join(min_roots, "node")
        .where("root != least_root")
        .groupBy(F.col("root").alias("node"), F.col("least_root").alias("neighbour"))
        .agg(F.min("locality").alias("locality"))
    )
    root_components = _compute_components(
        root_edges, links_per_block
    ).withColumnRenamed("node", "least_root")
    return join_back(
        min_roots, root_components, ["least_root"], "left", spread_by="node"
    ).select("node", F.coalesce("component", "least_root").alias("component"))


def with_components(
    stations: DataFrame, edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add each station's ``component``: the minimum station id in its connected component."""
    components = _compute_components(edges, links_per_block).withColumnRenamed(
        "node", "station_id"
    )
    station_components = stations.join(components, "station_id", "left")
    return materialize(
        station_components.withColumn(
            "component", F.coalesce("component", "station_id")
        )
    )
