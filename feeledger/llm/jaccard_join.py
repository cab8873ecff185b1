"""Exact Jaccard join on word shingles, using prefix filtering on token combinations (based on Wang et al., SIGMOD 2016).

Shingles are sorted by ascending document frequency across the corpus. A standard prefix filter indexes
each document's first few shingles, which pairs unrelated documents when even those are common. Here
only rare shingles are indexed individually. More frequent ones are indexed in pairs or triples, and the
prefix is extended so that similar documents are still guaranteed to share a signature.

Shingles are compared by 64-bit hashes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    min_by,
    octet_length,
    when,
)

from feeledger.llm.support.arrays import (
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
    to_contiguous_array,
)
from feeledger.llm.support.census import KeyStats, map_with_global_stats
from feeledger.llm.support.components import (
    EDGE_SCHEMA,
    components,
    build_spanning_edges,
)
from feeledger.llm.support.frames import text_or_empty, with_row_id, workspace
from feeledger.llm.support.tiles import compare_in_tiles
from feeledger.llm.support.words import encode_words, hash_ngrams
from feeledger.operators.joins import lookup_join, salted_join
from feeledger.sources.scratch import materialize

TILE_SETS = 1000
_TILE_SHINGLES = 400_000
_MATRIX_CELLS = 1 << 21
_SETS_PER_BATCH = 256
_BYTES_PER_WORD = 6
_SHINGLE_SET_SCHEMA = "doc_id bigint, size bigint, identity binary, rarity bigint, shingles array<bigint>, arities array<tinyint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and threshold settings for the Jaccard join.

    Documents match if the Jaccard similarity of their `words`-word shingle sets is at least `threshold`.
    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `words` words has one
    shingle. Shingles whose document frequency exceeds the first of `class_limits` are indexed in pairs,
    and those above the second in triples. The limits affect performance but never the result.
    """

    words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (16, 1024)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def reached(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return self.ratio.denominator * overlap >= self.ratio.numerator * (
            size_sum - overlap
        )


def group_near_duplicate_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles` and `component_id`, the smallest id in its component.

    No edge that could merge two components is missed, but documents already connected through a
    third are not compared, so a cluster of exact or near duplicates takes linear time.

    Null or blank text has no shingles and no matches. Rows that share an id form a single node with
    the union of their edges. A row with a null id has no matches and a null component. Other columns
    are ignored. Empty input returns an empty result.
    """
    with workspace(docs.sparkSession, "near-duplicates") as persist_result:
        all_sets = _build_shingle_sets(docs, similarity)
        sets, duplicate_edges = _deduplicate_sets(all_sets)
        members = materialize(
            _match_group_centres(
                _build_candidate_groups(sets, similarity), sets, similarity
            ),
            "members",
        )

        def find_tile_edges(left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
            pairs = _verify_pairs(left, right, same, similarity)
            return build_spanning_edges(pairs["a"].to_numpy(), pairs["b"].to_numpy())

        centre_edges = members.filter("settled").select(
            col("doc_id").alias("a"), col("centre_id").alias("b")
        )
        tile_edges = compare_in_tiles(
            _join_shingle_sets(_filter_unresolved_members(members), sets),
            _tile_share(),
            find_tile_edges,
            EDGE_SCHEMA,
        )
        assignments = components(
            duplicate_edges.union(centre_edges)
            .union(tile_edges)
            .filter(col("a") != col("b"))
        )
        return persist_result(
            all_sets.join(
                assignments.toDF("doc_id", "component"), "doc_id", "left"
            ).select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return matching document pairs as ids `a` < `b` with their `jaccard` similarity.

    Documents with identical shingle sets are represented by their smallest id, and the others are
    paired only with that id. Every match between distinct sets is returned, so output is quadratic in
    the size of a near-duplicate cluster. Edge cases are handled as in `group_near_duplicate_documents`.
    """
    with workspace(docs.sparkSession, "similar-pairs") as persist_result:
        sets, duplicate_edges = _deduplicate_sets(_build_shingle_sets(docs, similarity))
        members = _join_shingle_sets(
            _build_candidate_groups(sets, similarity).withColumn("settled", lit(False)),
            sets,
        )
        verify = partial(_verify_pairs, similarity=similarity)
        pairs = compare_in_tiles(
            members, _tile_share(), verify, f"{EDGE_SCHEMA}, jaccard double"
        )
        return persist_result(
            pairs.union(duplicate_edges.withColumn("jaccard", lit(1.0)))
            .filter(col("a") != col("b"))
            .distinct()
        )


def compute_signatures(
    shingles: Sequence[int],
    arities: Sequence[int],
    size: int,
    similarity: SimilarityConfig,
) -> dict[int, int]:
    """Map each of a set's signatures to the maximum size of a matching set that shares no earlier signature.

    `size` is the full set size, while `shingles` holds only those that also occur in other documents,
    rarest first. `arities` gives the number of shingles per signature for each shingle's frequency
    class. Combinations are formed within hash buckets (lanes), which keeps the signature count linear.
    A pair of sets is matched using the bucket count of the smaller set.
    """
    ratio = similarity.ratio
    min_overlap = math.ceil(ratio * size)
    signatures = {}
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        num_buckets = _lane_count(2**level, ratio, len(similarity.class_limits))
        buckets = defaultdict(list)
        # A set that shares none of the signatures so far is missing at least this many shingles.
        min_missing = size - len(shingles)
        for shingle, arity in zip(shingles, arities, strict=True):
            if min_missing > size - min_overlap:
                break
            arity, bucket = (
                (arity, buckets[arity, shingle % num_buckets])
                if num_buckets
                else (1, [])
            )
            max_match_size = (size - min_missing) * (
                ratio.numerator + ratio.denominator
            ) // ratio.numerator - size
            for combination in combinations(bucket, arity - 1):
                signature = sum(combination, shingle) % 2**63
                signatures[signature] = max(
                    max_match_size, signatures.get(signature, 0)
                )
            bucket.append(shingle)
            min_missing += len(bucket) >= arity
    return signatures


def _lane_count(size: int, ratio: Fraction, num_classes: int) -> int:
    """Return the hash bucket count: about one per allowed missing shingle, capped so the extended prefix fits in the set."""
    unused_per_bucket = max(1, num_classes * (num_classes + 1) // 2)
    return min(
        math.floor((1 - ratio) * size),
        (math.ceil(ratio * size) - 1) // unused_per_bucket,
    )


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the texts."""
    words = encode_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(n - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    hashes, offsets = hash_ngrams(padded, lengths_to_offsets(word_counts + padding), n)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    run_starts, _ = find_runs(hashes, offsets_to_row_indices(offsets))
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


def _build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set `size`, plus `identity` and `shingles` for sets with enough shared shingles to match."""

    def count_doc_frequencies(block: pa.Table) -> tuple[np.ndarray, KeyStats]:
        keys, counts = np.unique(
            _hash_shingles(to_contiguous_array(block["text"]), similarity.words)[0],
            return_counts=True,
        )
        return keys, {"documents": counts}

    def build_sorted_sets(block: pa.Table, global_stats: KeyStats) -> pa.Table:
        hashes, offsets = _hash_shingles(
            to_contiguous_array(block["text"]), similarity.words
        )
        doc_frequency = global_stats["documents"][
            np.unique(hashes, return_inverse=True)[1]
        ]
        sizes = np.diff(offsets)
        shared_counts = np.diff(lengths_to_offsets(doc_frequency > 1)[offsets])
        is_eligible = (
            (sizes > 0)
            & similarity.reached(shared_counts, sizes + shared_counts)
            & block["doc_id"].is_valid().to_numpy()
        )
        fingerprints = [None] * len(block)
        rarity_scores = [None] * len(block)
        shared_indices = [np.zeros(0, np.int64)]
        for row in np.flatnonzero(is_eligible):
            start, end = offsets[row : row + 2]
            fingerprints[row] = xxhash.xxh3_128_digest(hashes[start:end])
            rarity_scores[row] = int(
                np.mean(1 / doc_frequency[start:end]) * 2**30
            ) << 32 | int.from_bytes(fingerprints[row][:4])
            shared_indices.append(
                start
                + np.argsort(doc_frequency[start:end], kind="stable")[
                    -shared_counts[row] :
                ]
            )
        shared_indices = np.concatenate(shared_indices)
        shared_offsets = lengths_to_offsets(shared_counts * is_eligible)
        arities = 1 + np.searchsorted(
            similarity.class_limits, doc_frequency[shared_indices]
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "identity": pa.array(fingerprints, pa.binary()),
                "rarity": pa.array(rarity_scores, pa.int64()),
                "shingles": unflatten_lists(
                    hashes[shared_indices].view(np.int64), shared_offsets
                ),
                "arities": unflatten_lists(arities.astype(np.int8), shared_offsets),
            }
        )

    sets = map_with_global_stats(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text")),
        size=octet_length("text") + _BYTES_PER_WORD,
        bytes_per_key=_BYTES_PER_WORD,
        merges={"documents": np.add},
        tally=count_doc_frequencies,
        finish=build_sorted_sets,
        schema=_SHINGLE_SET_SCHEMA,
    )
    return with_row_id(sets, "member")


def _deduplicate_sets(every: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct eligible set, with its smallest document id, and the edges to its duplicates."""
    eligible_sets = every.filter(isnotnull("identity"))
    representatives = eligible_sets.groupBy("identity").agg(
        F.min("member").alias("member"), F.min("doc_id").alias("a")
    )
    representatives = materialize(representatives, "firsts")
    representative_ids = representatives.select("member", col("a").alias("doc_id"))
    sets = lookup_join(
        eligible_sets.drop("doc_id", "identity"),
        representative_ids,
        ["member"],
        "inner",
    )
    duplicate_edges = lookup_join(
        eligible_sets.select("identity", col("doc_id").alias("b")),
        representatives.drop("member"),
        ["identity"],
    )
    return materialize(sets, "sets"), duplicate_edges.select("a", "b")


def _build_candidate_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build candidate groups such that every matching pair of sets shares at least one group.

    Sets that share a signature join the `group` of the one with the lowest `rarity`, so each set is
    fetched once per group regardless of how many signatures it shares. `largest` is an upper bound
    on the size of its matches.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _SETS_PER_BATCH):
                chunk = batch.slice(offset, _SETS_PER_BATCH)
                columns = [
                    chunk[name].to_numpy(zero_copy_only=False)
                    for name in ("shingles", "arities", "size")
                ]
                rows = (
                    [value.tolist() for value in row]
                    for row in zip(*columns, strict=True)
                )
                row_signatures = [compute_signatures(*row, similarity) for row in rows]
                yield (
                    chunk.select(["member", "size", "rarity"])
                    .take(
                        np.repeat(np.arange(len(chunk)), list(map(len, row_signatures)))
                    )
                    .append_column(
                        "signature",
                        pa.array(
                            [
                                key
                                for signatures in row_signatures
                                for key in signatures
                            ],
                            pa.int64(),
                        ),
                    )
                    .append_column(
                        "largest",
                        pa.array(
                            [
                                size
                                for signatures in row_signatures
                                for size in signatures.values()
                            ],
                            pa.int64(),
                        ),
                    )
                )

    schema = (
        "member bigint, size bigint, rarity bigint, signature bigint, largest bigint"
    )
    postings = materialize(sets.mapInArrow(build_postings, schema), "postings")
    signature_stats = (
        postings.groupBy("signature")
        .agg(
            min_by("member", "rarity").alias("group"),
            count("*").alias("count"),
            *_size_bound_aggregates(lit(True), "any"),
        )
        .filter(col("count") > 1)
    )
    return (
        salted_join(
            postings, materialize(signature_stats, "lists"), ["signature"], "inner"
        )
        .filter(_passes_size_filter("any"))
        .groupBy("group", "member", "size")
        .agg(F.max("largest").alias("largest"))
    )


def _size_bound_aggregates(condition: Column, name: str) -> list[Column]:
    return [
        F.min(when(condition, col("size"))).alias(f"{name}_size"),
        F.max(when(condition, col("largest"))).alias(f"{name}_largest"),
    ]


def _passes_size_filter(name: str) -> Column:
    return (col("largest") >= col(f"{name}_size")) & (
        col("size") <= col(f"{name}_largest")
    )


def _match_group_centres(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each member with its group's centre (the set identified by `group`) and mark matches as `settled`."""
    member_sets = members.join(sets.select("member", "doc_id", "shingles"), "member")
    centres = sets.select("member", "doc_id", "size", "shingles").toDF(
        "group", "centre_id", "centre_size", "centre"
    )
    overlap = F.size(array_intersect("shingles", "centre")).cast("bigint")
    matches_centre = similarity.reached(col("shared"), col("size") + col("centre_size"))
    return (
        salted_join(materialize(member_sets, "members"), centres, ["group"], "inner")
        .withColumn("shared", overlap)
        .select(
            *members.columns, "doc_id", "centre_id", matches_centre.alias("settled")
        )
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep members whose size bounds allow a match that is not already connected through the group's centre."""
    matches_centre = col("settled")
    size_bounds = (
        members.groupBy("group")
        .agg(
            *_size_bound_aggregates(lit(True), "any"),
            *_size_bound_aggregates(~matches_centre, "open"),
        )
        .dropna()
    )
    joined = lookup_join(members, size_bounds, ["group"], "inner")
    return joined.filter(
        when(matches_centre, _passes_size_filter("open")).otherwise(
            _passes_size_filter("any")
        )
    )


def _join_shingle_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    member_sets = sets.select("member", "doc_id", "size", "shingles")
    return materialize(
        members.select("group", "member", "settled").join(member_sets, "member"),
        "members",
    )


def _tile_share() -> Column:
    return greatest(col("size") / _TILE_SHINGLES, lit(1 / TILE_SETS))


def _verify_pairs(
    left: pa.Table, right: pa.Table, same: bool, similarity: SimilarityConfig
) -> pa.Table:
    """Return the pairs from two blocks of sets that meet the Jaccard threshold."""
    overlaps = _intersection_sizes(left["shingles"], right["shingles"])
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    is_similar = similarity.reached(overlaps, size_sums)
    pairs = np.nonzero(np.triu(is_similar, 1) if same else is_similar)
    left_ids = left["doc_id"].to_numpy()[pairs[0]]
    right_ids = right["doc_id"].to_numpy()[pairs[1]]
    jaccard = overlaps[pairs] / (size_sums[pairs] - overlaps[pairs])
    return pa.table(
        {
            "a": np.minimum(left_ids, right_ids),
            "b": np.maximum(left_ids, right_ids),
            "jaccard": jaccard,
        }
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets by multiplying incidence matrices."""
    shingles, offsets = flatten_lists(
        pa.concat_arrays([to_contiguous_array(left), to_contiguous_array(right)])
    )
    order = np.argsort(shingles)
    row_indices, (starts, ends) = offsets_to_row_indices(offsets)[order], find_runs(
        shingles[order]
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    step = max(1, _MATRIX_CELLS // (len(left) + len(right)))
    for chunk_start in range(0, len(starts), step):
        counts = (
            ends[chunk_start : chunk_start + step]
            - starts[chunk_start : chunk_start + step]
        )
        incidence = np.zeros((len(left) + len(right), len(counts)), np.float32)
        incidence[
            row_indices[
                concat_ranges(starts[chunk_start : chunk_start + step], counts)
            ],
            offsets_to_row_indices(lengths_to_offsets(counts)),
        ] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
