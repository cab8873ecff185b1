"""Bin packing of document pieces into sequences, with a lower bound on the number of sequences needed.

Pieces are sorted by length and distributed round-robin over fixed-size partitions, so each partition
has a similar length distribution, and are then packed by best-fit decreasing. Dual feasible functions
give each partition a lower bound. Partitions that meet it are optimal; the rest are repacked in pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from feeledger.llm.support.frames import (
    columns_except,
    floor_div,
    with_global_rank,
    with_row_id,
    workspace,
)
from feeledger.operators.joins import lookup_join
from feeledger.sources.scratch import materialize

_PACKING_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "lower_bound",
)
_PACKED_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("row_id", "length", *_PACKING_COLUMNS)
)
# Partitions are paired within groups of this size, so no single task has to process them all.
_NEIGHBOURHOOD = 4096
_ROUNDING_STEPS = 20


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Assign each row to a sequence of at most `capacity` tokens, based on its `length`.

    Adds `sequence_id` and `offset` (contiguous from 0), plus an optimality certificate: the row's
    `partition`, that partition's sequence count (`partition_sequences`), and a `lower_bound` on the count.
    These three are null for a piece that fills a whole sequence. Partitions hold about
    `pieces_per_partition` rows. Those above their bound are repacked in pairs for up to
    `max_repack_rounds` rounds; repacking never increases the number of sequences.

    Ties on length are broken by input order, and duplicate rows are packed like any others.
    Rows whose length is null or outside 1 to `capacity` are left unassigned. Empty input gives empty output.
    """
    payload = struct(*columns_except(pieces, _PACKING_COLUMNS)).alias("row")
    rows = with_row_id(pieces.select(payload, col("length").cast("bigint")), "row_id")
    short_pieces = rows.filter(col("length").between(1, capacity - 1)).select(
        "row_id", "length"
    )

    def pack_partition(partition: pa.Table) -> pa.Table:
        return _with_lower_bound(
            _pack_best_fit_decreasing(partition, capacity),
            partition["partition"][0].as_py(),
            capacity,
        )

    def repack_pair(pair: pa.Table) -> pa.Table:
        return _repack_partition_pair(pair, capacity)

    with workspace(pieces.sparkSession, "placements") as persist_result:
        ranked, piece_count = with_global_rank(short_pieces, "length", "row_id")
        partitioned = ranked.withColumn(
            "partition",
            col("rank") % math.ceil((piece_count or 1) / pieces_per_partition),
        )
        packed = materialize(
            partitioned.groupBy("partition").applyInArrow(
                pack_partition, _PACKED_SCHEMA
            ),
            "packed",
        )
        for _ in range(max_repack_rounds):
            pairs = materialize(_pair_partitions(packed), "pairs")
            if pairs.isEmpty():
                break
            paired = lookup_join(packed, pairs, ["partition"])
            repacked = (
                paired.filter(isnotnull("pair"))
                .groupBy("pair")
                .applyInArrow(repack_pair, _PACKED_SCHEMA)
            )
            packed = materialize(
                repacked.unionByName(paired.filter(isnull("pair")).drop("pair")),
                "packed",
            )
        placements = persist_result(packed.drop("length"))

    fills_sequence = col("length") == capacity
    return rows.join(placements, "row_id", "left").select(
        "row.*",
        when(fills_sequence, col("row_id"))
        .otherwise(col("sequence_id"))
        .alias("sequence_id"),
        when(fills_sequence, 0).otherwise(col("offset")).alias("offset"),
        *_PACKING_COLUMNS[2:],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids` and start `offsets` of its pieces."""
    placed = packed.filter(isnotnull("sequence_id"))
    pieces = placed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return pieces.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece in order to the fullest bin it fits. Return bin ids (each bin's first piece index) and offsets."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set if some bin has exactly r tokens free. An empty bin is always available.
    free_space_mask = 1 << capacity
    bin_ids = []
    offsets = []
    for piece_idx, length in enumerate(lengths.tolist()):
        fit_mask = free_space_mask >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = (
            piece_idx
            if free_space == capacity
            else bins_by_free_space[free_space].pop()
        )
        if free_space < capacity and not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the tightest lower bound on the bin count over a family of dual feasible functions.

    Such a function maps lengths so that pieces that fit in one bin still fit, so the mapped total gives
    a bound. Each rounding function is composed with every threshold function, which drops pieces below
    a threshold and counts those leaving less free space than it as full bins (Fekete and Schepers, 2001).
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    best_bound = 0
    full_bin_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    for weights in _rounding_functions(capacity):
        bin_weight = weights[capacity]
        cumulative_weight = np.cumsum(counts * weights)
        totals = (
            cumulative_weight[capacity - thresholds]
            - cumulative_weight[thresholds - 1]
            + bin_weight * full_bin_counts
        )
        best_bound = max(best_bound, int(-(-totals.max() // bin_weight)))
    return best_bound


def _rounding_functions(capacity: int) -> Iterator[np.ndarray]:
    """Yield the identity, then for each k a table rounding lengths down to steps of 1/(k + 1) bin, each worth 1/k."""
    lengths = np.arange(capacity + 1)
    yield lengths
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod(lengths * (k + 1), capacity)
        yield np.where(remainder == 0, lengths * k, steps * capacity)


def _pack_best_fit_decreasing(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack pieces by best-fit decreasing. Each `sequence_id` is the `row_id` of the sequence's longest piece."""
    pieces = pieces.select(["row_id", "length"]).sort_by(
        [("length", "descending"), ("row_id", "ascending")]
    )
    bin_ids, offsets = best_fit(pieces["length"].to_numpy(), capacity)
    return pieces.append_column(
        "sequence_id", pieces["row_id"].take(bin_ids)
    ).append_column("offset", pa.array(offsets))


def _sequence_count(placed: pa.Table) -> int:
    return np.count_nonzero(placed["offset"].to_numpy() == 0)


def _sequence_lengths(placed: pa.Table) -> np.ndarray:
    """Return the total token count of each piece's sequence."""
    _, sequence_idx = np.unique(placed["sequence_id"].to_numpy(), return_inverse=True)
    return np.bincount(sequence_idx, placed["length"].to_numpy())[sequence_idx]


def _with_lower_bound(placed: pa.Table, partition_id: int, capacity: int) -> pa.Table:
    stats = (
        partition_id,
        _sequence_count(placed),
        lower_bound(placed["length"].to_numpy(), capacity),
    )
    for name, value in zip(_PACKING_COLUMNS[2:], stats, strict=True):
        placed = placed.append_column(
            name, pa.array(np.full(len(placed), value, np.int64))
        )
    return placed


def _pair_partitions(packed: DataFrame) -> DataFrame:
    """Assign a `pair` id to partitions above their lower bound, matching high mean piece length with low."""
    above_bound = packed.filter(col("partition_sequences") > col("lower_bound"))
    mean_lengths = above_bound.groupBy("partition").agg(avg("length").alias("mean"))
    group_id = floor_div("partition", _NEIGHBOURHOOD)
    rank = row_number().over(Window.partitionBy(group_id).orderBy("mean", "partition"))
    reverse_rank = count("*").over(Window.partitionBy(group_id)) + 1 - rank
    pair_id = when(
        rank != reverse_rank, group_id * _NEIGHBOURHOOD + least(rank, reverse_rank)
    )
    return mean_lengths.select("partition", pair_id.alias("pair")).dropna()


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Repack the underfilled sequences of two partitions together if that lowers the count, then split the result.

    One partition gets the fuller sequences, so it tends to meet its lower bound. The other gets the
    rest and may be paired with a similar partition in the next round.
    """
    placed = pair.select(["row_id", "length", "sequence_id", "offset"])
    is_underfilled = _sequence_lengths(placed) < capacity
    repacked = pa.concat_tables(
        [
            placed.filter(~is_underfilled),
            _pack_best_fit_decreasing(placed.filter(is_underfilled), capacity),
        ]
    )
    placed = min(placed, repacked, key=_sequence_count)

    placed = placed.take(
        np.lexsort(
            (
                placed["offset"].to_numpy(),
                placed["sequence_id"].to_numpy(),
                -_sequence_lengths(placed),
            )
        )
    )
    starts = np.flatnonzero(placed["offset"].to_numpy() == 0)
    split_idx = starts[np.searchsorted(starts, len(placed) // 2, "right") - 1]
    left_id, right_id = np.unique(pair["partition"].to_numpy())
    return pa.concat_tables(
        [
            _with_lower_bound(placed[:split_idx], left_id, capacity),
            _with_lower_bound(placed[split_idx:], right_id, capacity),
        ]
    )
