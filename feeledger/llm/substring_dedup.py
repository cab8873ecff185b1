"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so all occurrences of a byte window must be
co-located first. Equal windows have the same minimizer, the minimum hash of their shorter
substrings. Each minimizer is assigned one of the text chunks containing it as its owner, and windows
are routed to their owner's shard. Adjacent windows usually share an owner and are shuffled as one
passage, and text whose minimizers occur in no other document is not shuffled at all.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from feeledger.llm.suffix_array import compute_permuted_lcp, suffix_array
from feeledger.llm.support.arrays import (
    unflatten_bytes,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
    to_contiguous_array,
)
from feeledger.llm.support.census import KeyStats, map_with_global_stats
from feeledger.llm.support.frames import columns_except, text_or_empty, workspace
from feeledger.operators.joins import lookup_join
from feeledger.sources.scratch import materialize

SHARD_BYTES = 1 << 20
_WINDOWS_PER_CHUNK = 4096
_HASH_BATCH_SIZE = 1 << 15
_PASSAGE_SCHEMA = "doc_id bigint, version bigint, start bigint, bytes binary"


def remove_repeated_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller `doc_id`.

    Adds `removed`, the maximal removed spans (`start`, `end`) as zero-based UTF-8 byte offsets, and `kept`,
    the remaining bytes; a span boundary may split a character. Matches are exact, are evaluated on the
    original input, and never cross document boundaries. Duplicates within one document are retained.

    Null text is treated as empty, and text shorter than `length` is unchanged. Rows that share an id are
    not deduplicated against each other. Rows with a null id are unchanged and do not affect other rows.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = docs.select(
        struct(*columns_except(docs, ["removed", "kept"])).alias("row"),
        col("doc_id").cast("bigint"),
        xxhash64(text_or_empty()).alias("version"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    n_bytes = F.length("bytes").cast("bigint")
    chunk_starts = sequence(lit(0), n_bytes - length, lit(_WINDOWS_PER_CHUNK))
    pending = (
        texts.filter(isnotnull("doc_id") & (n_bytes >= length))
        .select("doc_id", "version", "bytes", explode(chunk_starts).alias("start"))
        .withColumn(
            "bytes",
            _slice_bytes(col("start"), col("start") + _WINDOWS_PER_CHUNK + length - 1),
        )
    )
    with workspace(docs.sparkSession, "repeats") as persist_result:
        span_dfs, seed_length, max_splits = [], math.ceil(length / 2), 1 << 30
        # An owner too large for one shard is split. First occurrences from each split are then compared again, routed
        # by the full window hash. Little data remains by then; halving the split limit guarantees termination.
        while max_splits:
            passages = materialize(
                _route_passages(pending, length, seed_length), "passages"
            )
            shards, num_splits = _assign_shards(passages, max_splits)
            results = materialize(_find_repeated_spans(shards, length), "judged")
            span_dfs.append(results.filter(isnull("bytes")))
            pending, seed_length, max_splits = (
                results.filter(isnotnull("bytes")).drop("end"),
                length,
                num_splits // 2,
            )
        spans = persist_result(_merge_spans(reduce(DataFrame.union, span_dfs)))

    removed = coalesce("removed", array())
    gap_starts = array_prepend(removed["end"], 0)
    gap_ends = array_append(removed["start"], n_bytes)
    # String concatenation only copies bytes, so it is safe on segments that contain partial characters.
    segments = zip_with(
        gap_starts, gap_ends, lambda start, end: _slice_bytes(start, end).cast("string")
    )
    return texts.join(spans, ["doc_id", "version"], "left").select(
        "row.*",
        removed.alias("removed"),
        array_join(segments, "").cast("binary").alias("kept"),
    )


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring("bytes", (start + 1).cast("int"), (end - start).cast("int"))


class _MinimizerRuns(NamedTuple):
    """Runs of windows sharing a minimizer: the row index and half-open range of window starts in the block's bytes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def _find_minimizer_runs(
    block: pa.Table, length: int, seed_length: int
) -> _MinimizerRuns:
    data, offsets = flatten_bytes(block["bytes"])
    minimizers = np.zeros(len(data) + 1, np.uint64)
    for pos in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        batch_minimizers = _compute_minimizers(
            data[pos : pos + _HASH_BATCH_SIZE + length - 1], length, seed_length
        )
        minimizers[pos : pos + len(batch_minimizers)] = batch_minimizers
    window_ends = offsets[1:] - length + 1
    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = offsets_to_row_indices(np.searchsorted(boundaries, offsets))
    in_bounds = boundaries[:-1] < window_ends[row_indices]
    starts = boundaries[:-1][in_bounds]
    return _MinimizerRuns(
        row_indices[in_bounds],
        starts,
        boundaries[1:][in_bounds],
        mix64(minimizers[starts]),
    )


def _compute_minimizers(data: np.ndarray, length: int, seed_length: int) -> np.ndarray:
    """Return the minimum hash over the `seed_length`-byte substrings of each `length`-byte window."""
    width = min(seed_length, 8)
    num_seeds = len(data) - seed_length + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(256**width - 1)
    hashes = np.zeros(num_seeds, np.uint64)
    for pos in [*range(0, seed_length - width, width), seed_length - width]:
        hashes += words[pos : pos + num_seeds]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    seeds_covered = 1
    seeds_per_window = length - seed_length + 1
    while seeds_covered < seeds_per_window:
        step = min(seeds_covered, seeds_per_window - seeds_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        seeds_covered = seeds_covered + step
    return hashes


def _route_passages(chunks: DataFrame, length: int, seed_length: int) -> DataFrame:
    """Return the passages whose minimizers occur in multiple documents, each with its `owner` routing key."""

    def compute_key_stats(block: pa.Table) -> tuple[np.ndarray, KeyStats]:
        runs = _find_minimizer_runs(block, length, seed_length)
        order = np.argsort(runs.key)
        keys = runs.key[order]
        row_indices = runs.row[order]
        starts, _ = find_runs(keys)
        ids = block["doc_id"].to_numpy()[row_indices]
        tags = block["tag"].to_numpy().view(np.uint32)[row_indices]
        in_multiple_docs = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(
            ids, starts
        )
        return keys[starts], {
            "documents": 1 + in_multiple_docs,
            "owner": np.minimum.reduceat(tags, starts),
        }

    def extract_passages(block: pa.Table, stats: KeyStats) -> pa.Table:
        runs = _find_minimizer_runs(block, length, seed_length)
        owner = np.where(stats["documents"] > 1, stats["owner"].astype(np.int64), -1)
        owner = owner[np.unique(runs.key, return_inverse=True)[1]]
        first_run, end_run = find_runs(runs.row, owner)
        first_run, last_run = (
            first_run[owner[first_run] >= 0],
            end_run[owner[first_run] >= 0] - 1,
        )
        passages = _slice_passages(
            block,
            runs.row[first_run],
            runs.start[first_run],
            runs.end[last_run] + length - 1,
        )
        return passages.append_column("owner", pa.array(owner[first_run]))

    return map_with_global_stats(
        chunks.withColumn("tag", F.hash("doc_id", "start")),
        size=F.length("bytes"),
        bytes_per_key=(length - seed_length + 2) / 2,
        merges={"documents": np.add, "owner": np.minimum},
        tally=compute_key_stats,
        finish=extract_passages,
        schema=f"{_PASSAGE_SCHEMA}, owner bigint",
    )


def _slice_passages(
    passages: pa.Table, row_indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    """Slice the given rows into new passages. `start` and `end` are offsets into the concatenated bytes of all rows."""
    data, offsets = flatten_bytes(passages["bytes"])
    return (
        passages.select(["doc_id", "version"])
        .take(row_indices)
        .append_column(
            "start",
            pa.array(
                passages["start"].to_numpy()[row_indices] + start - offsets[row_indices]
            ),
        )
        .append_column(
            "bytes",
            unflatten_bytes(
                data[concat_ranges(start, end - start)], lengths_to_offsets(end - start)
            ),
        )
    )


def _assign_shards(passages: DataFrame, max_splits: int) -> tuple[DataFrame, int]:
    """Add `shard` and `split` (whether the owner is salted across shards). Also return the largest split count of any owner."""
    num_splits = least(ceil(col("load") / SHARD_BYTES), lit(max_splits))
    owner_sizes = (
        passages.groupBy("owner")
        .agg(F.sum(F.length("bytes")).alias("load"))
        .withColumn("parts", num_splits)
    )
    owner_sizes = materialize(owner_sizes, "loads")
    unsplit_bytes, largest_split_count = owner_sizes.agg(
        F.sum(when(col("parts") == 1, col("load"))), F.max("parts")
    ).first()
    shared_shard = pmod(
        xxhash64("owner"), math.ceil(2 * (unsplit_bytes or 1) / SHARD_BYTES)
    )
    salted_shard = xxhash64("owner", pmod(xxhash64("doc_id", "parts"), "parts"))
    is_split = isnotnull("parts")
    joined = lookup_join(
        passages,
        owner_sizes.filter(col("parts") > 1).select("owner", "parts"),
        ["owner"],
    )
    shards = joined.withColumns(
        {
            "split": is_split,
            "shard": when(is_split, salted_shard).otherwise(shared_shard),
        }
    )
    return shards.drop("owner", "parts"), largest_split_count or 1


def _find_repeated_spans(shards: DataFrame, length: int) -> DataFrame:
    """Return each shard's duplicate spans (with null `bytes`), plus the unresolved passages from split shards."""

    def find_shard_spans(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        ids = shard["doc_id"].to_numpy()
        passage_starts = shard["start"].to_numpy()
        _, offsets = flatten_bytes(shard["bytes"])
        is_repeated = _flag_repeated_windows(
            to_contiguous_array(shard["bytes"]), ids, length
        )
        is_boundary = np.concatenate(
            [[True], is_repeated[1:] != is_repeated[:-1], [True]]
        )
        window_ends = offsets[1:] - length + 1
        is_boundary[offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = offsets_to_row_indices(np.searchsorted(boundaries, offsets))
        start = boundaries[:-1]
        end = boundaries[1:] + length - 1
        should_emit = (start < window_ends[row_indices]) & (
            is_repeated[start] | shard["split"][0].as_py()
        )
        row_indices = row_indices[should_emit]
        start = start[should_emit]
        end = end[should_emit]
        spans = _slice_passages(
            shard, row_indices, start, np.where(is_repeated[start], start, end)
        )
        unresolved = spans["bytes"].take(
            pa.array(np.arange(len(spans)), mask=is_repeated[start])
        )
        return spans.set_column(3, "bytes", unresolved).append_column(
            "end", pa.array(passage_starts[row_indices] + end - offsets[row_indices])
        )

    return shards.groupBy("split", "shard").applyInArrow(
        find_shard_spans, f"{_PASSAGE_SCHEMA}, end bigint"
    )


def _flag_repeated_windows(
    passages: pa.Array, ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag each byte offset whose window also occurs under a smaller id. Passages must be sorted by ascending id."""
    encoded = passages.dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = flatten_bytes(encoded.dictionary)
    distinct_count = len(encoded.dictionary)
    sizes = np.diff(offsets)
    # Index each distinct passage once, terminated by a unique sentinel so matches cannot cross passages.
    text = np.insert(
        data.astype(np.int32) + distinct_count,
        offsets[1:],
        np.arange(distinct_count)[::-1],
    )
    doc_ranks = np.searchsorted(ids, ids).astype(np.int32)
    doc_rank_by_pos = np.repeat(
        doc_ranks[np.unique(codes, return_index=True)[1]], sizes + 1
    )

    suffixes = suffix_array(text)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(text, suffixes)[suffixes] < length
    )
    min_doc_rank = np.empty_like(doc_rank_by_pos)
    min_doc_rank[suffixes] = np.repeat(
        np.minimum.reduceat(doc_rank_by_pos[suffixes], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_doc_rank[
        concat_ranges(offsets[codes] + codes, sizes[codes])
    ] < np.repeat(doc_ranks, sizes[codes])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_keys = ["doc_id", "version"]
    doc_window = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", (col("start") > coalesce(prev_max_end, lit(-1))).cast("int")
        )
        .withColumn("run", F.sum("opens").over(doc_window))
        .groupBy(*doc_keys, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*doc_keys)
        .agg(sort_array(collect_list("span")).alias("removed"))
    )
