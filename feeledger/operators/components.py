"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from feeledger.operators.joins import Lookup
from feeledger.sources.scratch import materialize


def with_connected_component(
    df: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add a `component` label shared by rows whose `node_column` values are connected through `edges`.

    `edges` has the columns `a` and `b`. The label is one of the component's nodes. Each iteration
    merges every node into its lowest-hash neighbour, so even a long chain needs only a logarithmic
    number of iterations, each over a smaller graph than the last.
    """
    mappings: list[Lookup] = []
    edges = materialize(edges.filter(col("a") != col("b")), "links")
    while not edges.isEmpty():
        mappings.append(Lookup(materialize(_find_min_neighbours(edges), "merges")))
        edges = materialize(_contract_edges(edges, mappings[-1]), "links")

    if not mappings:
        return df.withColumn("component", col(node_column))
    component_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed = component_mapping.named("into", "onward").join(
            mapping.table, ["into"]
        )
        component_mapping = Lookup(
            materialize(
                composed.select("node", coalesce("onward", "into").alias("into")),
                "merges",
            )
        )
    labelled = component_mapping.named(node_column, "component").join(df, [node_column])
    return labelled.withColumn("component", coalesce("component", node_column))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(xxhash64(endpoint).alias("rank"), col(endpoint).alias("node"))

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(build_sort_key("a"), build_sort_key("b")).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("into"))
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = mapping.named(endpoint, f"new_{endpoint}").join(edges, [endpoint])
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
