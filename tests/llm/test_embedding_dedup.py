from itertools import combinations

import numpy as np
import pytest

from feeledger.llm import embedding_dedup
from feeledger.llm.embedding_dedup import (
    group_near_duplicate_vectors,
    estimate_required_passes,
)
from tests.llm.corpus import get_component_ids, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the unit vector `vector`."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_dedup(rows):
    unit_vectors = {}
    for i, (vec_id, vector, label) in enumerate(rows):
        vector = np.array(vector or [], np.float32).astype(float)
        if (
            vec_id is not None
            and label is not None
            and np.isfinite(vector).all()
            and vector.any()
        ):
            unit_vectors[i] = (label, len(vector)), vector / np.linalg.norm(vector)
    candidate_pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if unit_vectors[a][0] == unit_vectors[b][0]
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if unit_vectors[a][1] @ unit_vectors[b][1] >= 0.93
    ]
    nodes = {i: (rows[i][0], i) for i in unit_vectors}
    component_ids = get_component_ids(
        nodes.values(), [(nodes[a], nodes[b]) for a, b in edges]
    )
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    for i, (vec_id, _, _) in enumerate(rows):
        component_id = component_ids[nodes[i]][0] if i in nodes else vec_id
        yield vec_id, degrees[i], component_id, component_id == vec_id


def test_matches_brute_force_on_dense_clusters_chains_and_edge_cases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 100)
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 25)
    rng = np.random.default_rng(3)
    bases = [make_vector_at_cosine(rng, np.eye(32)[0], 0) for _ in range(83)]
    vectors = [
        *bases,
        *(
            make_vector_at_cosine(rng, base, cosine)
            for base, cosine in zip(bases, [0.9301, 0.9299] * 40, strict=False)
        ),
    ]
    vectors += [
        make_vector_at_cosine(rng, bases[80], rng.uniform(0.95, 0.999))
        for _ in range(150)
    ] + [bases[81]] * 60
    for _ in range(20):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.95))
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    duplicate = bases[82].tolist()
    rows += [
        (900, duplicate, 2),
        (900, duplicate, 2),
        (901, duplicate, None),
        (902, duplicate, None),
        (None, duplicate, 1),
        (903, duplicate[:5], 1),
    ]
    for invalid_vector in (
        None,
        [],
        [0.0] * 32,
        [None, *duplicate[1:]],
        [float("nan"), *duplicate[1:]],
        [float("inf"), *duplicate[1:]],
    ):
        rows += [
            (1000 + len(rows), invalid_vector, 1),
            (1001 + len(rows), invalid_vector, 1),
        ]
    result_df = group_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), window=16
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(rows))


def test_finds_isolated_pairs_inside_dense_cluster(spark, scalable_plans):
    rng = np.random.default_rng(4)
    vectors = [make_vector_at_cosine(rng, np.eye(256)[0], 0.94) for _ in range(1300)]
    vectors += [make_vector_at_cosine(rng, vector, 0.935) for vector in vectors[:200]]
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    result_df = group_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), window=16
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(rows))


def test_handles_empty_input(spark):
    result_df = group_near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert result_df.isEmpty()


def test_required_passes_increase_with_vector_count():
    passes = [
        estimate_required_passes(count, 0.93, 128, 0.999)
        for count in (100, 10**4, 10**6, 10**9)
    ]
    assert passes[0] == 1 and passes == sorted(set(passes))


def test_rejects_out_of_range_cosine_threshold(spark):
    with pytest.raises(ValueError):
        group_near_duplicate_vectors(spark.createDataFrame([], SCHEMA), threshold=93)
