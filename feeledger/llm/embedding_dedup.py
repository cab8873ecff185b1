"""Near-duplicate embedding detection using sorted random projections (based on Charikar, STOC 2002).

Each pass sorts the vectors by their random hyperplane sign bits and compares them within a sliding
window. Runs that share a sign prefix but exceed the window are compared in full, in tiles. Verified
pairs from all passes are merged into connected components. A dense cluster of near duplicates has
more edges than the window can find, so neighbours are then counted exactly within each component.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from feeledger.llm.support.arrays import (
    unflatten_lists,
    flatten_lists,
    find_runs,
    to_contiguous_array,
)
from feeledger.llm.support.components import (
    EDGE_SCHEMA,
    components,
    build_spanning_edges,
)
from feeledger.llm.support.frames import (
    fingerprint,
    floor_div,
    with_global_rank,
    with_row_id,
    workspace,
)
from feeledger.llm.support.tiles import compare_in_tiles
from feeledger.operators.joins import lookup_join
from feeledger.sources.scratch import materialize

_SIGNS_PER_KEY = 64
# Vectors are shuffled once per pass. Batching the passes limits shuffle disk usage.
_PASSES_PER_SHUFFLE = 8
_STRIP_ROWS = 128
_COSINE_EPSILON = 1e-9
BLOCK_ROWS = 8192
TILE_ROWS = 1024


def group_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    window: int = 128,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Group rows (`vec_id`, `embedding`, `label`) with the same label and cosine similarity >= `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of direct neighbours), `component_id`
    (the smallest id in its component) and `kept` (whether the row has that id). Pairs below the
    threshold never match. The number of passes scales with the row count of the largest label, so an
    isolated pair at the threshold is found with probability `recall` regardless of data size or density.

    A row has no matches if its id, label or vector is null, or if the vector is zero or contains a
    null or non-finite value. Rows with a null id are kept and have a null component. Vectors of
    different dimensions never match. Duplicate rows match each other, and all rows sharing the
    smallest id are kept. Other columns are ignored. Empty input returns an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < window <= BLOCK_ROWS):
        raise ValueError(
            f"threshold and recall must lie between 0 and 1, and window between 1 and {BLOCK_ROWS}"
        )
    norm = sqrt(_dot(col("embedding"), col("embedding")))
    blocking_key = concat(
        size("embedding").cast("string"), lit(":"), col("label").cast("string")
    )
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("family")
        & (col("norm") > 0)
        & (col("norm") < math.inf)
    )
    rows = vectors.select(
        "vec_id", "embedding", blocking_key.alias("family"), norm.alias("norm")
    )
    rows = rows.withColumn(
        "identity", when(is_valid, fingerprint("family", "embedding"))
    )

    with workspace(vectors.sparkSession, "vector-groups") as persist_result:
        grouped = rows.filter(isnotnull("identity")).groupBy(
            "identity", "family", "embedding", "norm"
        )
        unique_vectors = with_row_id(
            grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies")),
            "member",
        )
        max_family_size = (
            unique_vectors.groupBy("family").count().agg(F.max("count")).first()[0] or 0
        )
        passes = range(
            estimate_required_passes(max_family_size, threshold, window, recall)
        )
        edges = vectors.sparkSession.createDataFrame([], EDGE_SCHEMA).limit(0)
        batches = [
            passes[start : start + _PASSES_PER_SHUFFLE]
            for start in passes[::_PASSES_PER_SHUFFLE]
        ]
        sort_key_batches = [
            _build_sort_keys(unique_vectors, batch, seed) for batch in batches
        ]
        for sort_keys in sort_key_batches:
            edges = materialize(
                edges.union(
                    _find_window_edges(unique_vectors, sort_keys, threshold, window)
                ).distinct(),
                "links",
            )
        assignments, bridge_edges = components(edges), edges.limit(0)
        for sort_keys in sort_key_batches:
            oversized_runs = _find_oversized_runs(
                sort_keys,
                assignments,
                _sign_prefix_length(max_family_size, window),
                window,
            )
            if not oversized_runs.isEmpty():
                bridge_edges = bridge_edges.union(
                    _find_run_edges(unique_vectors, oversized_runs, threshold)
                )
        if not bridge_edges.isEmpty():
            assignments = components(bridge_edges.union(assignments))
        members = unique_vectors.join(assignments.toDF("member", "group"), "member")
        neighbour_counts = materialize(
            _count_neighbours(materialize(members, "members"), threshold), "counts"
        )
        results = persist_result(
            unique_vectors.join(neighbour_counts, "member", "left")
            .filter(isnotnull("component_id") | (col("copies") > 1))
            .select(
                "identity",
                (col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
                coalesce("component_id", "first_id").alias("component_id"),
            )
        )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(rows.select("vec_id", "identity"), results, ["identity"]).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def estimate_required_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to reach `recall`, given that a pair is compared whenever its sign prefixes match."""
    if num_vectors <= window + 1:
        return 1
    collision_probability = (1 - math.acos(threshold) / math.pi) ** _sign_prefix_length(
        num_vectors, window
    )
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_probability))


def _sign_prefix_length(num_vectors: int, window: int) -> int:
    """Return the number of sign bits that splits uniformly distributed vectors into buckets of about `window`."""
    return math.ceil(math.log2(max(num_vectors / window, 2)))


def _build_sort_keys(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    """Pack each vector's hyperplane sign bits into one sort `key` per `pass`."""

    @arrow_udf("array<bigint>")
    def sort_keys(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        keys = np.empty((len(embeddings), len(passes)), np.int64)
        for length in np.unique(lengths):
            matrix = _normalize_rows(embeddings.filter(lengths == length))
            for key_index, pass_id in enumerate(passes):
                hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (length, _SIGNS_PER_KEY)
                )
                keys[lengths == length, key_index] = np.packbits(
                    matrix @ hyperplanes > 0, axis=1
                ).view(">i8")[:, 0]
        return unflatten_lists(keys.ravel(), np.arange(len(keys) + 1) * len(passes))

    keys = materialize(
        vectors.select(
            "member", "first_id", "family", sort_keys("embedding").alias("keys")
        ),
        "keys",
    )
    return keys.select(
        "member", "first_id", "family", posexplode("keys").alias("pass", "key")
    )


def _find_window_edges(
    vectors: DataFrame, sort_keys: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return spanning edges connecting all similar vectors at most `window` positions apart in any pass."""

    def compare_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        members, pairs = block["member"].to_numpy(), []
        family_codes = (
            to_contiguous_array(block["family"]).dictionary_encode().indices.to_numpy()
        )
        for start, end in zip(
            *find_runs(block["pass"].to_numpy(), family_codes), strict=True
        ):
            matrix = _normalize_rows(block["embedding"][start:end])
            for offset in range(0, end - start, _STRIP_ROWS):
                is_similar = (
                    matrix[offset : offset + _STRIP_ROWS]
                    @ matrix[offset : offset + _STRIP_ROWS + window].T
                    >= threshold
                )
                pairs.append(
                    start
                    + offset
                    + np.argwhere(np.tril(np.triu(is_similar, 1), window))
                )
        return build_spanning_edges(*members[np.concatenate(pairs).T])

    ranked, _ = with_global_rank(sort_keys, "pass", "family", "key", "first_id")
    member_ranks = ranked.groupBy("member").agg(
        collect_list(struct("pass", "rank")).alias("places")
    )
    # Replicate each block's first rows into the previous block so no window is truncated at a boundary.
    window_start = greatest(col("rank") - window, lit(0))
    block_ids = sequence(
        floor_div(window_start, BLOCK_ROWS), floor_div("rank", BLOCK_ROWS)
    )
    return (
        vectors.join(member_ranks, "member")
        .select("member", "family", "embedding", inline("places"))
        .withColumn("block", explode(block_ids))
        .groupBy("block")
        .applyInArrow(compare_neighbours, EDGE_SCHEMA)
    )


def _find_oversized_runs(
    sort_keys: DataFrame, assignments: DataFrame, prefix_length: int, window: int
) -> DataFrame:
    """Return the members of each sign-prefix run (`group`) that exceeds the window and spans multiple components.

    Members of the run's largest component are marked `settled`, as they need no further comparison with each other.
    """
    run_key = concat_ws(
        ":", "pass", shiftrightunsigned("key", _SIGNS_PER_KEY - prefix_length), "family"
    )
    labelled = lookup_join(
        sort_keys, assignments.toDF("member", "component"), ["member"]
    )
    members = labelled.select(
        run_key.alias("group"),
        "member",
        coalesce("component", "member").alias("component"),
    )
    unresolved_runs = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .filter((col("size") > window + 1) & (col("size") > col("largest.count")))
    )
    in_largest_component = (col("component") == col("largest.component")).alias(
        "settled"
    )
    oversized_runs = lookup_join(
        members, materialize(unresolved_runs, "runs"), ["group"], "inner"
    )
    return materialize(
        oversized_runs.select(*members.columns, in_largest_component), "crowded"
    )


def _find_run_edges(
    vectors: DataFrame, oversized_runs: DataFrame, threshold: float
) -> DataFrame:
    """Return spanning edges connecting all components that have similar vectors in the same run."""

    def find_tile_edges(left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
        left_components = left["component"].to_numpy()
        right_components = right["component"].to_numpy()
        rows, columns = np.nonzero(_similarity_mask(left, right, same, threshold))
        return build_spanning_edges(left_components[rows], right_components[columns])

    with workspace(vectors.sparkSession, "run-links") as persist_result:
        members = materialize(
            oversized_runs.join(vectors.select("member", "embedding"), "member"),
            "members",
        )
        return persist_result(
            compare_in_tiles(
                members, lit(1 / TILE_ROWS), find_tile_edges, EDGE_SCHEMA
            ).distinct()
        )


def _similarity_mask(
    left: pa.Table, right: pa.Table, same: bool, threshold: float
) -> np.ndarray:
    """Return a boolean mask of the pairs in a tile that meet the threshold, marking each pair once."""
    is_similar = np.zeros((len(left), len(right)), bool)
    if is_similar.size:
        is_similar = (
            _normalize_rows(left["embedding"]) @ _normalize_rows(right["embedding"]).T
            >= threshold
        )
    return np.triu(is_similar, 1) if same else is_similar


def _count_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Return each `member` with its `component_id` and `partners`, the count of similar rows excluding exact duplicates.

    By the triangle inequality, any two vectors within half the threshold angle of their component's
    centroid match. They are marked `settled` and not compared with each other, so a tight cluster
    takes linear time.
    """
    coordinates = posexplode("embedding").alias("axis", "value")
    centroids = (
        members.select("group", "norm", coordinates)
        .groupBy("group", "axis")
        .agg(F.sum(col("value") / col("norm")).alias("value"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    centroid = col("centre")
    min_cosine = math.cos(math.acos(threshold) / 2) + _COSINE_EPSILON
    is_near_centroid = _dot(col("embedding"), centroid) > min_cosine * col(
        "norm"
    ) * sqrt(_dot(centroid, centroid))
    members = materialize(
        lookup_join(members, materialize(centroids, "centres"), ["group"]).select(
            "group",
            "member",
            "first_id",
            "copies",
            "embedding",
            is_near_centroid.alias("settled"),
        ),
        "members",
    )

    def count_tile_neighbours(left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
        is_similar = _similarity_mask(left, right, same, threshold)
        neighbour_counts = np.concatenate(
            [
                is_similar @ right["copies"].to_numpy(),
                left["copies"].to_numpy() @ is_similar,
            ]
        )
        return pa.table(
            {
                "member": pa.concat_tables([left, right])["member"],
                "partners": neighbour_counts,
            }
        )

    tile_counts = compare_in_tiles(
        members,
        lit(1 / TILE_ROWS),
        count_tile_neighbours,
        "member bigint, partners bigint",
    )
    component_stats = members.groupBy("group").agg(
        F.min("first_id").alias("component_id"),
        F.sum(when(col("settled"), col("copies"))).alias("central"),
    )
    implied_count = when(col("settled"), col("central") - col("copies")).otherwise(0)
    return (
        lookup_join(members.drop("embedding"), component_stats, ["group"])
        .join(
            tile_counts.groupBy("member").agg(F.sum("partners").alias("compared")),
            "member",
            "left",
        )
        .select(
            "member",
            "component_id",
            (implied_count + zeroifnull("compared")).alias("partners"),
        )
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _normalize_rows(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
