"""Tests for the shared utilities, with block sizes small enough to force partitioned execution."""

import random
from itertools import pairwise

from feeledger.llm.support import components as graph
from feeledger.llm.support.frames import with_global_rank, workspace
from feeledger.sources.filesystem import Location
from feeledger.sources.scratch import materialize
from tests.llm.corpus import get_component_ids
from tests.support import collect_sorted


def test_connected_components_with_chains_hubs_and_duplicate_edges(
    spark, scalable_plans, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_BLOCK", 150)
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((9000, leaf) for leaf in range(1000, 1400)),
        (700, 701),
        (701, 700),
    ]
    components_df = graph.components(spark.createDataFrame(edges, graph.EDGE_SCHEMA))
    assert collect_sorted(components_df) == sorted(
        get_component_ids({node for edge in edges for node in edge}, edges).items()
    )


def test_global_ranks_are_contiguous_across_range_partitions(spark, as_if_large):
    ranked_df, count = with_global_rank(
        spark.range(500).selectExpr("id * 37 % 500 AS value"), "value"
    )
    assert count == 500
    assert collect_sorted(ranked_df) == [(value, value) for value in range(500)]


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with workspace(spark, "result") as save_result:
        intermediate_df = materialize(spark.range(3), "step")
        intermediate_file = intermediate_df.inputFiles()[0]
        result_df = save_result(intermediate_df)
    assert not Location(spark, intermediate_file).exists()
    assert result_df.count() == 3
