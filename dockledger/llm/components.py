"""Connected components of a graph with integer node ids, using randomised contraction."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.operators.joins import join_lookup
from dockledger.session import materialize

# At 16 bytes per edge, a single task can process this many edges in a few megabytes.
EDGES_PER_TASK = 250_000


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def _compute_local_components(links: pa.Table) -> pa.Table:
    endpoints = compute_spanning_edges(
        links["left"].to_numpy(), links["right"].to_numpy()
    )
    return pa.table(list(endpoints), ["node", "component"])


def _select_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to its neighbour with the lowest seeded hash, if lower than the node's own."""

    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_hash_node = F.when(
        hash_node("left") < hash_node("right"), F.col("left")
    ).otherwise(F.col("right"))
    return (
        links.select(
            F.explode(F.array("left", "right")).alias("node"),
            min_hash_node.alias("first"),
        )
        .groupBy("node")
        .agg(F.min_by("first", hash_node("first")).alias("component"))
        .where("node != component")
    )


def relabel(
    df: DataFrame, column: str, labels_df: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each ``node`` in a column with its ``component``, leaving unmatched nodes as is."""
    labelled_df = join_lookup(
        df, labels_df.toDF(column, "label"), column, "left", spread_by
    )
    return labelled_df.withColumn(column, F.coalesce("label", column)).select(
        df.columns
    )


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of a (``left``, ``right``) edge list.

    The label is a representative node, which may have no row of its own. Each iteration contracts
    nodes into a pseudorandomly chosen neighbour, removing a constant fraction of them regardless
    of graph topology. This repeats until the remaining edges fit in a single task.
    """
    contractions = []
    for seed in count():
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        links = materialize(
            links.select(*endpoints).where(F.col("left") < F.col("right")).distinct()
        )
        if links.count() <= links_per_task:
            break
        contractions.append(materialize(_select_representatives(links, seed)))
        links = materialize(relabel(links, "left", contractions[-1], spread_by="right"))
        links = relabel(links, "right", contractions[-1], spread_by="left")

    components_df = links.groupBy(F.lit(True)).applyInArrow(
        _compute_local_components, "node long, component long"
    )
    labels_df = materialize(components_df)
    for merged_df in reversed(contractions):
        unmerged_df = labels_df.join(merged_df, "node", "left_anti")
        labels_df = materialize(
            relabel(merged_df, "component", labels_df, "node").unionByName(unmerged_df)
        )
    return labels_df
