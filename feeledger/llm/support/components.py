"""Connected components of a duplicate graph, computed by contracting blocks of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, xxhash64

from feeledger.llm.support.frames import floor_div, with_global_rank
from feeledger.operators.joins import lookup_join
from feeledger.sources.scratch import materialize

EDGE_SCHEMA = "a bigint, b bigint"
LINKS_PER_BLOCK = 500_000


def components(links: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, the smallest reachable node id.

    Edges are split into fixed-size blocks regardless of node degree, and each block is contracted
    to star graphs. When a node has different roots in different blocks, those roots are connected
    by new edges, and the resulting smaller graph is solved recursively.
    """
    sort_key = least(xxhash64("a"), xxhash64("b"))
    ranked_df, edge_count = with_global_rank(
        materialize(links.select("a", "b"), "links"), sort_key, "a", "b"
    )
    blocks = ranked_df.select(
        "a", "b", floor_div("rank", LINKS_PER_BLOCK).alias("block")
    ).groupBy("block")
    local_components_df = materialize(
        blocks.applyInArrow(_label_local_components, "node bigint, component bigint"),
        "stars",
    )
    if edge_count <= LINKS_PER_BLOCK:
        return local_components_df

    root_edges_df = local_components_df.select(
        "component", F.min("component").over(Window.partitionBy("node"))
    ).toDF("a", "b")
    root_components_df = components(
        root_edges_df.filter(col("a") != col("b")).distinct()
    )
    min_roots_df = local_components_df.groupBy("node").agg(
        F.min("component").alias("centre")
    )
    labelled_df = lookup_join(
        min_roots_df, root_components_df.toDF("centre", "component"), ["centre"]
    )
    return materialize(
        labelled_df.select("node", coalesce("component", "centre").alias("component")),
        "components",
    )


def build_spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Reduce the edges to a forest with the same connected components and fewer edges than nodes."""
    nodes, roots = _union_find(a, b)
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _label_local_components(links: pa.Table) -> pa.Table:
    nodes, roots = _union_find(links["a"].to_numpy(), links["b"].to_numpy())
    return pa.table({"node": nodes, "component": roots})


def _union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised union-find: attach each root to its smallest neighbour, then apply path compression."""
    nodes, endpoints = np.unique(
        np.concatenate([a, b]).astype(np.int64), return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]
