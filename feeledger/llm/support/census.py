"""Corpus-wide statistics for hashed keys that are too numerous to explode into one row each.

Texts are hash-partitioned into blocks. Each block shuffles its distinct keys to the buckets that
own them, packed into one request row per bucket. Each bucket aggregates the statistics by key and
returns them in request order. A key is shuffled once per block regardless of its frequency, and a
task holds one block or bucket in memory at a time.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from feeledger.llm.support.arrays import unflatten_bytes, flatten_bytes, find_runs

BLOCK_BYTES = 4 << 20
KEYS_PER_BUCKET = 1 << 20
_MAX_STAT_VALUE = 2**32 - 1

KeyStats = Mapping[str, np.ndarray]


def map_with_global_stats(
    texts_df: DataFrame,
    size: Column,
    bytes_per_key: float,
    merges: Mapping[str, np.ufunc],
    tally: Callable[[pa.Table], tuple[np.ndarray, KeyStats]],
    finish: Callable[[pa.Table, KeyStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `finish` with each block of `texts_df` and the corpus-wide statistics for that block's keys.

    Rows with the same `doc_id` share a block, and `size` is a row's length in bytes. `tally` returns a
    block's distinct 64-bit keys in ascending order and, for each name in `merges`, one 32-bit statistic
    per key. Keys are truncated for the shuffle, so about one in 4,000 collides with another,
    consistently across blocks. Use the statistics to guide processing, not to determine results.
    """
    total_bytes = texts_df.agg(F.sum(size)).first()[0] or 0
    block_count = max(1, math.ceil(total_bytes / BLOCK_BYTES))
    bucket_count = max(1, math.ceil(total_bytes / bytes_per_key / KEYS_PER_BUCKET))

    def build_requests(block: pa.Table) -> pa.Table:
        keys, stats = tally(block)
        buckets = ((keys >> 32) * np.uint64(bucket_count) >> 32).astype(np.int64)
        starts, _ = find_runs(buckets)
        offsets = 4 * np.append(starts, len(keys))
        routing_columns = {
            "block": np.full(len(starts), block["block"][0].as_py()),
            "bucket": buckets[starts],
        }
        return pa.table(
            routing_columns
            | {
                name: _pack_uint32(values, offsets)
                for name, values in {**stats, "key": keys}.items()
            }
        )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        key_bytes, offsets = flatten_bytes(requests["key"])
        # Sorting keys with their index packed into the low 32 bits is several times faster than an argsort.
        indexed_keys = np.sort(
            key_bytes.view(np.uint32).astype(np.uint64) << 32
            | np.arange(len(key_bytes) // 4, dtype=np.uint64)
        )
        order, (starts, ends) = indexed_keys.astype(np.uint32), find_runs(
            indexed_keys >> 32
        )
        responses = requests.select(["block", "bucket"])
        for name, reducer in merges.items():
            aggregated = reducer.reduceat(
                _unpack_uint32(requests[name])[order], starts, dtype=np.uint64
            )
            stats = np.empty(len(order), np.uint32)
            stats[order] = np.repeat(
                np.minimum(aggregated, _MAX_STAT_VALUE), ends - starts
            )
            responses = responses.append_column(name, _pack_uint32(stats, offsets))
        return responses

    def finish_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        return finish(block, {name: _unpack_uint32(responses[name]) for name in merges})

    response_schema = "block bigint, bucket bigint, " + ", ".join(
        f"{name} binary" for name in merges
    )
    blocks = texts_df.withColumn(
        "block", pmod(xxhash64("doc_id"), block_count)
    ).groupBy("block")
    responses_df = (
        blocks.applyInArrow(build_requests, f"{response_schema}, key binary")
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, response_schema)
    )
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        finish_block, schema
    )


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return unflatten_bytes(values.astype(np.uint32), offsets)


def _unpack_uint32(packed: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(packed)[0].view(np.uint32)
