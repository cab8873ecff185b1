"""Blocking keys for lines whose edit threshold scales with their length.

The longer line of a pair determines the threshold k and is split into k + 2 segments. Some segment is
then unchanged and the next has at most one edit, which leaves one of its halves unchanged too. A key combines
a segment with either half of the next, so unrelated lines collide far less often than on a segment alone.

Lengths are bucketed into classes that share a segment width, and the segments of long lines into zones
that share an id. A line therefore has about one probe per character, regardless of its threshold.

Adjacent zones form a part, and each part's text spans are joined to a small Bloom filter of its keys.
Probes and segments that cannot match are filtered out there, before they are materialized or shuffled.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_list,
    encode,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from feeledger.llm.support.frames import floor_div
from feeledger.sources.scratch import materialize
from feeledger.sources.settings import session_settings

MAX_EDIT_PERCENT = 25
# Segment capacity of the largest Bloom filter. Lines are sliced once per part, so parts are as large as possible.
PART_SEGMENTS = 3_000_000
# Approximate number of segments per task. Each task receives their text and a copy of their part's Bloom filter.
TASK_SEGMENTS = 600_000
_CLASS_GROWTH = 1.5
_ZONES = 16
_CHARACTER_BYTES = 4
_SEGMENTS_PER_BLOCK = 12
_BLOCK_WORDS = 8
_MAX_BLOCKS = 2**18
_BITS_PER_KEY = 4
# Whole-stage codegen is needed to avoid copying the Bloom filter between operators. Dictionary encoding does not help hashes.
_PREFILTER_SETTINGS = {
    "spark.sql.codegen.wholeStage": "true",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold: the greater of `edits` and `percent` percent of the longer line's length."""

    edits: int
    percent: int

    def __post_init__(self):
        if self.percent not in range(MAX_EDIT_PERCENT + 1):
            raise ValueError(
                f"edit_percent must be a whole number from 0 to {MAX_EDIT_PERCENT}"
            )

    def at(self, length: Column) -> Column:
        return greatest(
            floor_div(length.cast("bigint") * self.percent, 100), lit(self.edits)
        ).cast("int")

    def grown(self, length: Column) -> Column:
        return self.at(length) > self.edits


@dataclass
class ZonePart:
    """Consecutive zones of one length class, with starting segments from `first_low` to `last_low`."""

    part: int
    length_class: int
    first_low: int
    last_low: int
    lowest_band: int
    highest_band: int
    segments: int = 0


def plan_zone_parts(lines: DataFrame, tolerance: EditTolerance) -> list[ZonePart]:
    """Group non-empty zones into parts sized for one Bloom filter. Only a few dozen zones per class are collected."""
    length_counts = _assign_length_classes(
        lines.groupBy("length", "band").count(), tolerance
    )
    zone_sizes = (
        _assign_zones(length_counts, lit(0), col("most"))
        .groupBy("length_class", "low")
        .agg(F.sum(col("owned") * col("count")), F.min("band"), F.max("band"))
    )
    parts: list[ZonePart] = []
    for length_class, low, segment_count, *bands in sorted(zone_sizes.collect()):
        if not segment_count:
            continue
        if (
            not parts
            or parts[-1].length_class != length_class
            or parts[-1].segments + segment_count > PART_SEGMENTS
        ):
            parts.append(ZonePart(len(parts), length_class, low, low, *bands))
        parts[-1].last_low = low
        parts[-1].segments += segment_count
    return parts


def find_colliding_keys(
    lines: DataFrame, parts: Sequence[ZonePart], tolerance: EditTolerance
) -> DataFrame:
    """Return each `line_id` with every `key` it shares with another line in these parts, plus a few false positives.

    `indexed` is true for keys of the line's own segments and false for probe keys.
    """
    spark = lines.sparkSession
    spans = _extract_spans(lines, parts, tolerance)
    with session_settings(spark, _PREFILTER_SETTINGS):
        bloom_words = materialize(
            _build_bloom_words(_explode_segments(spans)), "census"
        )
        probes = materialize(
            _build_probe_keys(_with_bloom_filter(spans, bloom_words, parts)), "probes"
        )
        candidate_slots = bloom_words.filter(col("repeated") != 0).select(
            "part", "word", col("repeated").alias("bits")
        )
        candidate_slots = candidate_slots.union(
            probes.select("part", "word", _slot_mask("key", col("with_second")))
        )
        indexed_keys = (
            _explode_segments(_with_bloom_filter(spans, candidate_slots, parts))
            .filter(_bloom_word() != 0)
            .select(
                "line_id",
                _bloom_word().alias("bits"),
                posexplode(array(*_segment_keys(0))).alias("variant", "key"),
            )
            .filter(_contains_mask(_slot_mask("key", col("variant") > 0)))
        )
        indexed_keys = materialize(
            indexed_keys.select("line_id", "key", lit(True).alias("indexed")), "held"
        )
    return indexed_keys.union(probes.select("line_id", "key", lit(False)))


def _assign_length_classes(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Assign each line every class that could contain a match of equal or greater length, with its segment `width`."""
    length = col("length")
    percent = tolerance.percent
    length_class = col("length_class")
    min_scaled_length = math.ceil(100 * (tolerance.edits + 1) / percent)

    def get_length_class(line_length: Column) -> Column:
        return floor(
            log(
                _CLASS_GROWTH,
                greatest(line_length, lit(min_scaled_length)) / min_scaled_length,
            )
        ).cast("int")

    # A line with threshold k has at least 100 * k / percent characters, so the available segment width grows with k.
    min_threshold = tolerance.at(
        floor(min_scaled_length * F.pow(lit(_CLASS_GROWTH), length_class))
    )
    class_params = struct(
        floor_div(
            min_threshold.cast("bigint") * 100,
            (min_threshold + 2).cast("bigint") * percent,
        )
        .cast("int")
        .alias("width"),
        tolerance.at(col("reach")).alias("most"),
        ceil(min_threshold / _ZONES).cast("int").alias("step"),
        when(length_class == get_length_class(length), tolerance.at(length))
        .otherwise(-1)
        .alias("last_own"),
    )
    return (
        lines.withColumn("reach", floor_div(length.cast("bigint") * 100, 100 - percent))
        .filter(col("reach") >= min_scaled_length)
        .withColumn(
            "length_class",
            explode(sequence(get_length_class(length), get_length_class(col("reach")))),
        )
        .select("*", inline(array(class_params)))
    )


def _assign_zones(df: DataFrame, first_low: Column, last_low: Column) -> DataFrame:
    """Return one row per line and zone (segments `low` to `high`). The line is indexed by the first `owned` segments."""
    low = col("low")
    return (
        df.withColumn(
            "low", explode(sequence(first_low, least(last_low, "most"), "step"))
        )
        .withColumn("high", least(low + col("step") - 1, "most"))
        .withColumn(
            "zone", shiftleft(col("length_class").cast("bigint"), 32).bitwiseOR(low)
        )
        .withColumn("owned", greatest(least("high", "last_own") - low + 1, lit(0)))
    )


def _parts_literal(parts: Sequence[ZonePart]) -> Column:
    """Encode the parts, grouped by length class, as one literal so that all batches reuse the same generated code."""
    parts_by_class = [[] for _ in range(parts[-1].length_class + 1)]
    for part in parts:
        num_blocks = min(math.ceil(part.segments / _SEGMENTS_PER_BLOCK), _MAX_BLOCKS)
        num_shards = math.ceil(part.segments / TASK_SEGMENTS)
        parts_by_class[part.length_class].append(
            asdict(part) | {"blocks": num_blocks, "shares": num_shards}
        )
    fields = "part int, first_low int, last_low int, blocks int, shares int"
    return from_json(lit(json.dumps(parts_by_class)), f"array<array<struct<{fields}>>>")


def _extract_spans(
    lines: DataFrame, parts: Sequence[ZonePart], tolerance: EditTolerance
) -> DataFrame:
    """Extract the span (`stretch`) of each line that could contain a part's keys, starting at offset `skipped`."""
    width, offset = col("width"), col("skipped")
    band_range = min(part.lowest_band for part in parts), max(
        part.highest_band for part in parts
    )
    end = (col("last_low") + col("step") + 1) * (width + 1)
    return (
        _assign_length_classes(
            lines.filter(col("band").between(*band_range)).select(
                "line_id", "line", "length"
            ),
            tolerance,
        )
        .select("*", inline(get(_parts_literal(parts), "length_class")))
        .withColumn("skipped", col("first_low") * (width - 1))
        .filter((col("first_low") <= col("most")) & (offset + width <= col("length")))
        .withColumn("stretch", substring("line", offset + 1, end - offset))
        .drop("line")
    )


def _explode_segments(spans: DataFrame) -> DataFrame:
    """Return one row per indexed segment of each line."""
    low, width = col("low"), col("width")
    zones = _encode_zones(spans).filter(col("owned") > 0)
    return _explode_positions(
        zones, low * width, (low + col("owned") - 1) * width, width
    )


def _build_probe_keys(spans: DataFrame) -> DataFrame:
    """Return the probe keys that pass the part's Bloom filter, excluding the line's own indexed keys.

    Two similar lines share a key for some segment `i` with at most `i` edits before it and the rest
    after it. This bounds the positions to probe in each zone.
    """
    low, high, width, position, variant = map(
        col, ("low", "high", "width", "place", "variant")
    )
    first = low * width - low
    last = least(high * width + least(high, col("most") - high), col("length") - width)
    is_own_key = (
        (variant < 2)
        & (position % width == 0)
        & position.between(low * width, (low + col("owned") - 1) * width)
    )
    return (
        _explode_positions(
            _encode_zones(spans).filter(first <= last), first, last, lit(1)
        )
        .withColumn("bits", _bloom_word())
        .filter(_contains_mask(_bloom_mask("segment")))
        .select(
            "*", posexplode(array(*_segment_keys(0, -1, 1))).alias("variant", "key")
        )
        .filter(_contains_mask(_bloom_mask("key")) & ~is_own_key)
        .select("line_id", "key", "part", "word", (variant > 0).alias("with_second"))
        .distinct()
    )


def _encode_zones(spans: DataFrame) -> DataFrame:
    """Encode spans as fixed-width UTF-32 `codes` and assign their zones. Indexing into UTF-8 would require a scan."""
    encoded = spans.withColumn("codes", _evaluate_once(encode("stretch", "UTF-32")))
    return _assign_zones(encoded, col("first_low"), col("last_low"))


def _explode_positions(
    zones: DataFrame, first: Column, last: Column, step: Column
) -> DataFrame:
    """Return one row per position (`place`), with its `segment` hash and Bloom filter `word` index."""
    word_index = shiftright(
        shiftrightunsigned("segment", 32) * (col("blocks") * _BLOCK_WORDS), 32
    )
    return (
        zones.withColumn("place", explode(sequence(first, last, step)))
        .withColumn(
            "segment",
            _evaluate_once(xxhash64("zone", _slice_characters(0, col("width")))),
        )
        .withColumn("word", word_index.cast("int"))
    )


def _evaluate_once(expr: Column) -> Column:
    """Evaluate an expression in its own operator so that downstream filters and loops do not recompute it."""
    return explode(array(expr))


def _slice_characters(after: Column | int, count: Column) -> Column:
    start = col("place") - col("skipped") + after
    return substring("codes", start * _CHARACTER_BYTES + 1, count * _CHARACTER_BYTES)


def _segment_keys(*shifts: int) -> list[Column]:
    """Hash a `segment` with the first half of the next segment, and with its second half at each shift."""
    width = col("width")
    half_width = shiftright(width, 1)
    second_halves = [
        _slice_characters(width + half_width + shift, width - half_width)
        for shift in shifts
    ]
    return [
        xxhash64("segment", _slice_characters(width, half_width)),
        *[xxhash64(half, "segment") for half in second_halves],
    ]


def _build_bloom_words(segments: DataFrame) -> DataFrame:
    """Aggregate, per word, the Bloom filter `bits` of its segments and keys and the slot mask of its `repeated` keys.

    Occupied slots with an even key count are repeated. If counting those twice and the rest once does not
    account for all keys, some slot holds more than two, and all occupied slots are treated as repeated.
    """
    first_half_key, second_half_key = _segment_keys(0)
    occupied_slots = bit_or("slots")
    even_slots = occupied_slots.bitwiseXOR(bit_xor("slots"))
    repeated_slots = when(
        bit_count(occupied_slots) + bit_count(even_slots) == 2 * F.count("*"),
        even_slots,
    ).otherwise(occupied_slots)
    return (
        segments.withColumns({"one": first_half_key, "other": second_half_key})
        .select(
            "part",
            "word",
            _block_index(),
            _or_masks(map(_bloom_mask, ("segment", "one", "other"))).alias("bits"),
            _or_masks(
                [_slot_mask("one", lit(False)), _slot_mask("other", lit(True))]
            ).alias("slots"),
        )
        .repartition("part", "block")
        .groupBy("part", "block", "word")
        .agg(bit_or("bits").alias("bits"), repeated_slots.alias("repeated"))
        .drop("block")
    )


def _with_bloom_filter(
    spans: DataFrame, word_masks: DataFrame, parts: Sequence[ZonePart]
) -> DataFrame:
    """Join each span to its part's filter (`table`), an array built by ORing the `bits` of `word_masks` at each `word`."""
    parts_df = word_masks.sparkSession.range(1, numPartitions=1).select(
        inline(flatten(_parts_literal(parts)))
    )
    block_starts = sequence(lit(0), col("blocks") * _BLOCK_WORDS - 1, lit(_BLOCK_WORDS))
    empty_blocks = parts_df.select("part", explode(block_starts), lit(0), "shares")
    words = [
        when(col("word") % _BLOCK_WORDS == i, col("bits")).otherwise(0)
        for i in range(_BLOCK_WORDS)
    ]
    ordered_words = flatten(sort_array(collect_list(struct("block", "words")))["words"])
    bloom_filters = (
        word_masks.select("part", "word", "bits", lit(0).alias("shares"))
        .union(empty_blocks)
        .groupBy("part", _block_index())
        .agg(array(*map(bit_or, words)).alias("words"), F.max("shares").alias("shares"))
        .repartition(len(parts), "part")
        .groupBy("part")
        .agg(ordered_words.alias("table"), F.max("shares").alias("shares"))
        .select(
            "part", "table", explode(sequence(lit(0), col("shares") - 1)).alias("share")
        )
    )
    num_partitions = 2 * sum(math.ceil(part.segments / TASK_SEGMENTS) for part in parts)
    join_keys = ["part", "share"]
    return (
        spans.withColumn("share", pmod(F.hash("line_id"), "shares"))
        .repartition(num_partitions, *join_keys)
        .join(
            bloom_filters.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
            join_keys,
        )
        .withColumn("table", _evaluate_once(col("table")))
    )


def _block_index() -> Column:
    return floor_div("word", _BLOCK_WORDS).alias("block")


def _bloom_word() -> Column:
    """Look up the row's Bloom filter word. A segment and its keys share a word, so one memory access covers them all."""
    return get("table", "word")


def _contains_mask(mask: Column) -> Column:
    return bitwise_not("bits").bitwiseAND(mask) == 0


def _bloom_mask(key: str) -> Column:
    return _or_masks(
        _bit_mask(shiftright(key, 6 * i).bitwiseAND(63)) for i in range(_BITS_PER_KEY)
    )


def _slot_mask(key: str, is_second_half: Column) -> Column:
    """Return a single-bit mask for a key. A segment's two keys use separate halves of the word, so they never collide."""
    return _bit_mask(shiftrightunsigned(key, 59) + 32 * is_second_half.cast("int"))


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))


def _or_masks(masks: Iterable[Column]) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
