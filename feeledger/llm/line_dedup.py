"""Line-level fuzzy deduplication by edit distance, using only built-in DataFrame functions.

The similarity join follows Li, Deng, Wang and Feng (VLDB 2012). If a line is split into k + 1 segments,
any line within k edits contains one of them unchanged. Segments are indexed by line length and segment
number, and each line probes only the few substrings where such a segment could occur. Lines whose
edit threshold scales with their length get their blocking keys from `line_segments`.

One earlier match is enough to remove a line. Candidates that share a segment are therefore compared
in rounds of increasing size, earliest first, so a large cluster of near duplicates is resolved in the
first round. Long lines that share many keys are grouped and compared as a family (see `line_families`).
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    log2,
    ltrim,
    min_by,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feeledger.llm.edit_distance import banded_edit_distance, limited_edit_distance
from feeledger.llm.letter_counts import count_gap, letter_counts
from feeledger.llm.line_families import matched_visitors, packed
from feeledger.llm.line_segments import (
    ZonePart,
    EditTolerance,
    find_colliding_keys,
    plan_zone_parts,
)
from feeledger.llm.support.frames import (
    columns_except,
    fingerprint,
    floor_div,
    repartition_across_cores,
    text_or_empty,
    with_row_id,
    workspace,
)
from feeledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    get_broadcast_limit,
    lookup_join,
    salted_join,
)
from feeledger.operators.running import sum_before, with_skew_aware_running_aggregates
from feeledger.sources.scratch import materialize
from feeledger.sources.settings import session_settings

# A segment shared by more lines than this (e.g. boilerplate) is a hot key, too common to indicate a match by itself.
CROWD = 32
# Minimum number of colliding zone keys for a line to be assigned to a family.
FAMILY_KEYS = 6
# Candidate lines or families per key in the first round, and the factor by which that limit grows each round.
FIRST_WAVE = 128
WAVE_GROWTH = 8
# Maximum segments per batch of zone joins, to limit disk usage. A larger zone gets its own batch.
BATCH_SEGMENTS = 12_000_000
# Keep broadcasts small: each batch and round has its own lookups, and building one takes several times its size.
BROADCAST_BYTES = 8 << 20
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
# Near duplicates compress so well that file size is not a reliable estimate of broadcast size.
_NO_STATIC_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_MIN_BAND_LENGTH = 64
_DIGEST_HEADROOM_BITS = 24
_LINES_PER_ID = 2**31
_MAX_CHARACTER_BYTES = 4
_SKETCH_COLUMNS = ("length", "first", "characters", "bigrams", "letters")
_BUCKET_KEYS = ["bucket", "kind"]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, edit_percent: int = 0
) -> DataFrame:
    """Remove each line that is within the edit distance threshold of an earlier line in any document.

    The threshold is the greater of `max_edits` and `edit_percent` percent of the longer line's length.

    Lines are split on line feeds and ordered by `doc_id`, then by position. Matching runs against the
    input, so the earlier line may itself be removed. Lines shorter than `min_length` only match exact
    duplicates, and blank lines are always kept. Replaces `text` and adds `n_lines` (the original line
    count) and `removed_lines` (the zero-based indices of the removed lines).

    Null text stays null and, like empty text, has zero lines. Lines at the same position in rows with
    the same id are not deduplicated against each other. Rows with a null id keep all their lines and
    are excluded from matching.
    """
    tolerance = EditTolerance(max_edits, edit_percent)
    texts = docs.select(
        struct(*columns_except(docs, ["text", "n_lines", "removed_lines"])).alias(
            "row"
        ),
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        xxhash64(text_or_empty()).alias("version"),
    )
    with workspace(docs.sparkSession, "removed-lines") as persist:
        occurrences = _explode_lines(texts)
        lines = _deduplicate_exact_lines(occurrences)
        with session_settings(docs.sparkSession, _capped_broadcast_settings(docs)):
            near_duplicates = _find_near_duplicates(
                lines, tolerance, min_length
            ).withColumn("near", lit(True))
        duplicates = (
            lookup_join(lines.drop("line"), near_duplicates, ["line_id"])
            .filter(isnotnull("near") | (col("copies") > 1))
            .select("identity", when(isnull("near"), col("first")).alias("stays"))
        )
        fingerprints = occurrences.select(
            "doc_id",
            "version",
            "line_no",
            "place",
            fingerprint("line").alias("identity"),
        )
        removals = persist(
            lookup_join(
                fingerprints, materialize(duplicates, "repeated"), ["identity"], "inner"
            )
            .filter(~col("place").eqNullSafe(col("stays")))
            .groupBy("doc_id", "version")
            .agg(sort_array(collect_set("line_no")).alias("removed"))
        )

    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return (
        lookup_join(texts, removals, ["doc_id", "version"])
        .withColumn("lines", _split_lines())
        .select(
            "row.*",
            when(isnull("removed"), col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            when(text_or_empty() == "", 0).otherwise(size("lines")).alias("n_lines"),
            coalesce("removed", array()).alias("removed_lines"),
        )
    )


def similar_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, edit_percent: int = 0
) -> DataFrame:
    """Return every pair of distinct, similar lines (`earlier`, `later`) with its edit distance (`edits`).

    Lines are split and matched as in `remove_repeated_lines`. Exact duplicates are collapsed before the join.
    """
    tolerance = EditTolerance(max_edits, edit_percent)
    texts = docs.select(col("doc_id").cast("bigint"), "text", lit(0).alias("version"))
    spark = docs.sparkSession
    with workspace(spark, "similar-lines") as persist, session_settings(
        spark, _capped_broadcast_settings(docs)
    ):
        lines = _deduplicate_exact_lines(_explode_lines(texts))
        entries = _entries(lines, tolerance, min_length)
        pairs = (
            _candidates(_build_query_entries(entries), entries, tolerance)
            .select("line_id", "earlier_id")
            .distinct()
        )
        verified = _verified(materialize(pairs, "pairs"), lines, tolerance)
        return persist(verified.select("earlier", "later", "edits"))


def _capped_broadcast_settings(docs: DataFrame) -> dict[str, str]:
    return {
        BROADCAST_LIMIT_SETTING: str(
            min(get_broadcast_limit(docs.sparkSession), BROADCAST_BYTES)
        )
    }


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line. `place` is a single number, so finding the first occurrence needs no sort."""
    return (
        texts.filter(isnotnull("doc_id"))
        .select(
            "doc_id", "version", posexplode(_split_lines()).alias("line_no", "line")
        )
        .filter(ltrim(col("line"), lit(" \t\r\f\v")) != "")
        .withColumn(
            "place",
            col("doc_id").cast("decimal(19,0)") * _LINES_PER_ID + col("line_no"),
        )
    )


def _deduplicate_exact_lines(occurrences: DataFrame) -> DataFrame:
    """Return distinct lines, stored by length `band` so that each batch of zones can skip irrelevant lines."""
    lines = (
        occurrences.groupBy("line")
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .withColumns({"identity": fingerprint("line"), "length": F.length("line")})
        .withColumn("band", floor(log2(greatest("length", lit(_MIN_BAND_LENGTH)))))
    )
    with session_settings(occurrences.sparkSession, _COMPRESSION_SETTINGS):
        return with_row_id(lines, "line_id", by=["band"])


def _build_blocking_keys(
    lines: DataFrame, probes: Sequence[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Build one `key` per line and probe by hashing the target length, segment number and shifted substring.

    Indexing into UTF-8 requires a scan. Each line is therefore scanned once for the byte offset of an
    anchor just before each segment, and a probe only scans the few characters after that anchor.
    """
    length = col("length") - col("shorter_by")
    segment = col("segment")
    shift = col("shift")

    def segment_start(line_length: Column, segment_no: Column | int) -> Column:
        return floor_div(line_length.cast("bigint") * segment_no, max_edits + 1).cast(
            "int"
        )

    def anchor_position(segment_no: Column | int) -> Column:
        return greatest(
            segment_start(col("length") - max_edits, segment_no) - max_edits, lit(0)
        )

    def byte_offset(segment_no: Column) -> Column:
        anchor_offset = col("marks")[segment_no]
        lookahead = substring(
            "bytes", anchor_offset + 1, 3 * max_edits * _MAX_CHARACTER_BYTES
        ).cast("string")
        return anchor_offset + octet_length(
            left(
                lookahead,
                segment_start(length, segment_no) + shift - anchor_position(segment_no),
            )
        )

    anchor_offsets = array(
        *[octet_length(left("line", anchor_position(i))) for i in range(max_edits + 1)]
    )
    probe_rows = inline(array(*[struct(*map(lit, probe)) for probe in probes]))
    end = when(segment == max_edits, F.length("bytes")).otherwise(
        byte_offset(segment + 1)
    )
    key = xxhash64(
        length, segment, substring("bytes", col("start") + 1, end - col("start"))
    )
    return (
        lines.select(
            "line_id",
            "length",
            col("line").cast("binary").alias("bytes"),
            anchor_offsets.alias("marks"),
        )
        .select("*", probe_rows.alias("shorter_by", "segment", "shift"))
        .withColumn("start", byte_offset(segment))
        .select(
            "line_id",
            ((col("shorter_by") == 0) & (shift == 0)).alias("own"),
            key.alias("key"),
        )
    )


def _generate_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield `(shorter_by, segment, shift)` probes, starting with the line's own segments.

    Some unchanged segment `i` has at most `i` edits before it and the rest after it, which bounds its
    shift relative to both ends of the line.
    """
    yield from ((0, segment, 0) for segment in range(max_edits + 1))
    for shorter_by in range(max_edits + 1):
        for segment in range(max_edits + 1):
            edits_after = max_edits - segment
            shifts = range(
                max(-segment, shorter_by - edits_after),
                min(segment, shorter_by + edits_after) + 1,
            )
            yield from (
                (shorter_by, segment, shift) for shift in shifts if shorter_by or shift
            )


def _find_candidate_lines(
    lines: DataFrame, tolerance: EditTolerance, min_length: int
) -> DataFrame:
    """Return lines that share a blocking key, with those `keys`, an optional `family`, and sketches instead of text."""
    length = col("length")
    max_edits = tolerance.edits
    lines = lines.filter(length >= min_length)
    short_lines = lines.filter(~tolerance.grown(length))
    probes = list(_generate_probes(max_edits))
    index = _build_segment_index(
        _build_blocking_keys(short_lines, probes[: max_edits + 1], max_edits)
    )
    collisions = _find_key_collisions(
        _build_blocking_keys(short_lines, probes, max_edits), index
    ).withColumn("leader", lit(None).cast("bigint"))
    for batch in _batch_zone_parts(lines, tolerance):
        collisions = collisions.union(_find_zone_collisions(lines, batch, tolerance))
    keys_by_line = collisions.groupBy("line_id").agg(
        collect_set("entry").alias("keys"), _assign_family().alias("family")
    )
    keys_by_line = materialize(keys_by_line, "met")
    return _with_sketches(
        _build_sketch_inputs(_filter_by_line_ids(lines, keys_by_line), tolerance).join(
            keys_by_line, "line_id"
        ),
        tolerance,
    )


def _assign_family() -> Column:
    """Use the lower quartile of a line's `leader` values (the minimum line id per key) as its family id.

    Among near duplicates of a paragraph, the lowest id tends to be the `leader` for a quarter of each one's keys.
    The choice does not affect the matches, but a good one leaves few families per key.
    """
    key_count = count("leader")
    return when(
        key_count >= FAMILY_KEYS,
        get(sort_array(collect_list("leader")), floor_div(key_count, 4).cast("int")),
    )


def _batch_zone_parts(
    lines: DataFrame, tolerance: EditTolerance
) -> list[list[ZonePart]]:
    """Group consecutive zone parts into batches, using `BATCH_SEGMENTS` as the size limit."""
    batches: list[list[ZonePart]] = []
    for part in plan_zone_parts(lines, tolerance) if tolerance.percent else []:
        if (
            not batches
            or sum(p.segments for p in batches[-1]) + part.segments > BATCH_SEGMENTS
        ):
            batches.append([])
        batches[-1].append(part)
    return batches


def _find_zone_collisions(
    lines: DataFrame, batch: Sequence[ZonePart], tolerance: EditTolerance
) -> DataFrame:
    """Find key collisions for a batch of zones, like `_find_key_collisions`.

    No key is flagged as `crowded`, because the `strands` used to split hot keys are only valid up to `max_edits`.
    Near duplicates share most of their keys, so keys that group the same set of lines are deduplicated.
    """
    with workspace(lines.sparkSession, "meetings") as persist:
        keys = find_colliding_keys(lines, batch, tolerance)
        signature_aggs = {
            "lowest": F.min("line_id"),
            "highest": F.max("line_id"),
            "digest": F.sum(
                shiftright(xxhash64("line_id", "indexed"), _DIGEST_HEADROOM_BITS)
            ),
        }
        shared_keys = (
            keys.groupBy("key")
            .agg(
                bool_or("indexed").alias("indexed"),
                *[expr.alias(name) for name, expr in signature_aggs.items()],
            )
            .filter(col("indexed") & (col("lowest") != col("highest")))
            .groupBy(*signature_aggs)
            .agg(F.min("key").alias("key"))
        )
        # Both sides are materialized so that adaptive query execution (AQE) can split skewed keys.
        collisions = keys.join(
            materialize(
                shared_keys.select("key", col("lowest").alias("leader")), "shared-keys"
            ),
            "key",
        )
        entry = struct("key", "indexed", lit(False).alias("crowded"))
        return persist(collisions.select("line_id", entry.alias("entry"), "leader"))


def _build_segment_index(segments: DataFrame) -> DataFrame:
    """Index segments by key. The index is materialized so that AQE can split skewed keys in the probe join."""
    index = segments.groupBy("key").agg(
        count("*").alias("holders"), F.min("line_id").alias("holder")
    )
    return materialize(index, "segments")


def _find_key_collisions(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return an `entry` for each key a line shares with another. A probe joins one index row however many lines match."""

    def build_entry(id_col: str, indexed: Column) -> Column:
        entry = struct(
            "key", indexed.alias("indexed"), (col("holders") > CROWD).alias("crowded")
        )
        return struct(col(id_col).alias("line_id"), entry.alias("entry"))

    # Lines indexed under the same key find each other. If only one is indexed, the probe must emit its entry too.
    both_sides = array(
        build_entry("line_id", col("own")),
        when(col("holders") == 1, build_entry("holder", lit(True))),
    )
    return (
        probes.join(index, "key")
        .filter((col("holders") > 1) | (col("holder") != col("line_id")))
        .select(inline(array_compact(both_sides)))
    )


def _build_sketch_inputs(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Select the sketch inputs: counts of selected `letters`, plus the text for `short` lines only."""
    letters = letter_counts(col("line"))
    short_text = when(~tolerance.grown(col("length")), col("line"))
    return lines.select(
        "line_id",
        "length",
        "first",
        letters.alias("letters"),
        short_text.alias("short"),
    )


def _with_sketches(candidate_lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Add sketches that prune most candidate pairs without comparing their text.

    `characters` and `bigrams` hold the parities of hashed counts; an edit flips at most 2 and 4 bits
    respectively. `strands` hashes the subsequences of `2 * max_edits + 1` character classes. An edit affects
    at most two classes, so similar lines share at least one of these hashes. All three lose selectivity
    with many edits, so lines with a threshold above `max_edits` use the counts in `letters` instead.
    """
    codes = col("codes")
    num_classes = 2 * tolerance.edits + 1

    def parity_bitmap(values: Column) -> Column:
        one = lit(1).cast("bigint")
        return aggregate(
            values,
            one - 1,
            lambda acc, x: acc.bitwiseXOR(call_function("shiftleft", one, x)),
        )

    def hash_subsequence(char_class: int) -> Column:
        return xxhash64(
            lit(char_class),
            F.filter(codes, lambda code: code % num_classes == char_class),
        )

    bigrams = transform(codes, lambda code, i: F.hash(code, get(codes, i + 1)))
    subsequence_hashes = when(
        array_contains("keys.crowded", True),
        array(*map(hash_subsequence, range(num_classes))),
    )
    return (
        candidate_lines.withColumn(
            "codes", transform(split("short", ""), lambda character: F.ascii(character))
        )
        .withColumns(
            {
                "characters": parity_bitmap(codes),
                "bigrams": parity_bitmap(bigrams),
                "strands": subsequence_hashes,
            }
        )
        .drop("codes", "short")
    )


def _entries(lines: DataFrame, tolerance: EditTolerance, min_length: int) -> DataFrame:
    """Assign each line a `bucket` per key (per subsequence hash for hot keys), plus one for its family.

    Members of a family are compared in the family's bucket, so other buckets containing only that family are
    dropped, as are probes that only hit their own family's segments. `loners` flags buckets that contain
    a line with no family.
    """
    subsequence_hash = explode(
        when(col("crowded"), col("strands")).otherwise(array(lit(0).cast("bigint")))
    )
    line_cols = ("line_id", *_SKETCH_COLUMNS, "family")
    group_id = coalesce("family", bitwise_not("line_id"))
    indexed_group_id = when(col("indexed"), group_id)
    with workspace(lines.sparkSession, "entries") as persist:
        candidate_lines = materialize(
            _find_candidate_lines(lines, tolerance, min_length), "suspects"
        )
        entries = (
            candidate_lines.select(*line_cols, "strands", inline("keys"))
            .withColumn("strand", subsequence_hash)
            .select(*line_cols, "indexed", xxhash64("key", "strand").alias("bucket"))
        )
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(
                (F.min(group_id) != F.max(group_id)).alias("mixed"),
                bool_or(isnull("family")).alias("loners"),
                when(
                    F.min(indexed_group_id) == F.max(indexed_group_id),
                    F.min(indexed_group_id),
                ).alias("sole_holder"),
            )
            .filter("mixed")
            .drop("mixed")
        )
        family_entries = candidate_lines.filter(isnotnull("family")).select(
            _family_hash(), *line_cols, lit(True), lit(False)
        )
        key_entries = entries.join(materialize(shared_buckets, "mixed"), "bucket")
        key_entries = key_entries.filter(
            col("indexed") | ~group_id.eqNullSafe(col("sole_holder"))
        ).drop("sole_holder")
        return persist(key_entries.union(family_entries))


def _family_hash() -> Column:
    return xxhash64("family")


def _build_query_entries(entries: DataFrame) -> DataFrame:
    """Return one query row per entry and `kind` of candidate it can join. Probes never join other probes."""
    kinds = explode(when(col("indexed"), lit([True, False])).otherwise(lit([True])))
    excluded_family = when(col("bucket") != _family_hash(), col("family")).alias(
        "met_at_home"
    )
    return entries.select(
        "line_id",
        *_SKETCH_COLUMNS,
        "bucket",
        "loners",
        excluded_family,
        kinds.alias("kind"),
    )


def _build_candidate_entries(entries: DataFrame) -> DataFrame:
    """Rank candidates within each bucket and kind as `turn`. A family is ranked once, by its earliest line."""
    partition_cols = ["bucket", "indexed"]
    has_no_family = isnull("family")
    family_aggs = (
        F.min("first").alias("first"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    families = (
        entries.filter(~has_no_family)
        .groupBy(*partition_cols, "family")
        .agg(*family_aggs)
    )
    order_cols = ["first", "line_id", "family"]
    rank = sum_before(lit(1))
    with workspace(entries.sparkSession, "offers") as persist:
        candidates = materialize(
            entries.filter(has_no_family).unionByName(
                families, allowMissingColumns=True
            ),
            "parties",
        )
        return persist(
            with_skew_aware_running_aggregates(
                candidates, candidates, partition_cols, order_cols, turn=rank
            )
        )


def _sketch_distance(other: Column, tolerance: EditTolerance) -> Column:
    """Return the sketch distance from a line to `other`, or null if `other` cannot be a similar earlier line."""
    max_length = greatest("length", other["length"])
    length_diff = F.abs(col("length") - other["length"])

    def parity_distance(sketch_col: str) -> Column:
        """Return the Hamming distance plus the length difference, as an insertion flips one bit fewer than a substitution."""
        return bit_count(col(sketch_col).bitwiseXOR(other[sketch_col])) + length_diff

    within_parity_bounds = (parity_distance("bigrams") <= 4 * tolerance.edits) & (
        parity_distance("characters") <= 2 * tolerance.edits
    )
    return (
        when(
            (other["first"] >= col("first")) | (length_diff > tolerance.at(max_length)),
            lit(None),
        )
        .when(
            tolerance.grown(max_length),
            count_gap(col("letters"), other["letters"]) + length_diff,
        )
        .when(
            within_parity_bounds,
            parity_distance("bigrams") + parity_distance("characters"),
        )
    )


def _passes_sketch_filter(
    distance: Column, other: Column, tolerance: EditTolerance
) -> Column:
    """Check the sketch distance bound. An edit changes at most two counts (or one and the length), or six parity bits."""
    max_length = greatest("length", other["length"])
    return distance <= tolerance.at(max_length) * when(
        tolerance.grown(max_length), 2
    ).otherwise(6)


def _candidates(
    seekers: DataFrame, offered: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Pair each query line (`seekers`) with earlier candidates (`offered`) in its bucket that pass the sketch filter."""
    candidates = offered.select(
        "bucket",
        col("indexed").alias("kind"),
        struct("line_id", *_SKETCH_COLUMNS).alias("other"),
    )
    other = col("other")
    length_filter = F.abs(col("length") - other["length"]) <= tolerance.at(
        greatest("length", other["length"])
    )
    # Compare sketches in a separate step. Inside the join, the generated method is too large for the JVM to compile.
    return (
        salted_join(seekers, candidates, _BUCKET_KEYS, "inner")
        .filter(length_filter & (other["first"] < col("first")))
        .withColumn("unlikeness", explode(array(_sketch_distance(other, tolerance))))
        .filter(_passes_sketch_filter(col("unlikeness"), other, tolerance))
        .select("line_id", other["line_id"].alias("earlier_id"), "unlikeness")
    )


def _filter_by_line_ids(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Semi-join `lines` to `line_ids`. Ids come in consecutive runs, so a bitmap makes the lookup much smaller."""
    word = shiftright("line_id", 6).alias("word")
    bit = col("line_id").bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    bitmap = line_ids.groupBy(word).agg(bit_or(mask).alias("marks"))
    joined = lookup_join(lines.select("*", word), bitmap, ["word"], "inner")
    return joined.filter(getbit("marks", bit) == 1).select(*lines.columns)


def _build_text_lookup(lines: DataFrame, line_ids: DataFrame) -> Lookup:
    return Lookup(
        materialize(
            _filter_by_line_ids(lines.select("line_id", "line"), line_ids),
            "texts",
            compact=True,
        )
    )


def _edit_distance_and_limit(
    one: Column, other: Column, tolerance: EditTolerance
) -> tuple[Column, Column]:
    """Return the edit distance between two texts and their threshold. The distance is exact up to that threshold."""
    max_length = greatest(F.length(one), F.length(other))
    threshold = tolerance.at(max_length)
    limited_distance = limited_edit_distance(one, other, threshold)
    banded_distance = banded_edit_distance(one, other, tolerance.edits)
    return (
        when(tolerance.grown(max_length), limited_distance).otherwise(banded_distance),
        threshold,
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the pairs within the edit threshold, with their `edits`. Only text for lines in `pairs` is joined."""
    texts = _build_text_lookup(
        lines, pairs.select(explode(array("line_id", "earlier_id")).alias("line_id"))
    )
    pairs = texts.named("line_id", "later").join(
        repartition_across_cores(pairs, "line_id", "earlier_id"), ["line_id"]
    )
    pairs = texts.named("earlier_id", "earlier").join(pairs, ["earlier_id"])
    distance, threshold = _edit_distance_and_limit(
        col("later"), col("earlier"), tolerance
    )
    return pairs.withColumn("edits", distance).filter(col("edits") <= threshold)


def _find_near_duplicates(
    lines: DataFrame, tolerance: EditTolerance, min_length: int
) -> DataFrame:
    """Return ids of lines similar to an earlier line, searching in rounds until each matches or exhausts its candidates."""
    entries = _entries(lines, tolerance, min_length)
    rank = col("turn")
    has_no_family = isnull("family")
    candidates = _build_candidate_entries(entries)
    packs = _build_family_packs(entries, lines)
    queries = _build_query_entries(entries)
    near_duplicates = entries.select("line_id").limit(0)
    start = 0
    end = FIRST_WAVE
    while not queries.isEmpty():
        round_candidates = candidates.filter(rank.between(start, end - 1))
        matches = _verify_candidates(
            _candidates(
                queries.filter("loners"),
                round_candidates.filter(has_no_family),
                tolerance,
            ),
            lines,
            tolerance,
        )
        if packs is not None:
            family_candidates = lookup_join(
                _find_candidate_families(
                    queries, round_candidates.filter(~has_no_family), tolerance
                ),
                matches,
                ["line_id"],
                "left_anti",
            )
            matches = matches.union(
                _find_family_matches(
                    materialize(family_candidates, "visits"), packs, lines, tolerance
                )
            )
        near_duplicates = near_duplicates.union(matches)
        next_candidates = candidates.filter(rank == end)
        if next_candidates.isEmpty():
            break
        unmatched = lookup_join(
            _join_earlier_candidates(queries, next_candidates),
            matches,
            ["line_id"],
            "left_anti",
        )
        queries = materialize(unmatched, "seekers")
        start = end
        end = end * WAVE_GROWTH
    return near_duplicates


def _find_candidate_families(
    seekers: DataFrame, offered: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Pair each query line with every `family` in its bucket that may contain an earlier line of similar length."""
    length = col("length")
    shortest = col("shortest")
    length_filter = (length - col("longest") <= tolerance.at(length)) & (
        shortest - length <= tolerance.at(shortest)
    )
    return (
        _join_earlier_candidates(seekers, offered, "family", "shortest", "longest")
        .filter(length_filter & ~col("family").eqNullSafe(col("met_at_home")))
        .select("line_id", *_SKETCH_COLUMNS, "family")
        .distinct()
    )


def _join_earlier_candidates(
    seekers: DataFrame, offered: DataFrame, *columns: str
) -> DataFrame:
    """Join each query row to the earlier candidates in its bucket, adding the given candidate columns."""
    candidates = offered.select(
        "bucket", col("indexed").alias("kind"), col("first").alias("earliest"), *columns
    )
    return (
        salted_join(seekers, candidates, _BUCKET_KEYS, "inner")
        .filter(col("earliest") < col("first"))
        .drop("earliest")
    )


def _build_family_packs(entries: DataFrame, lines: DataFrame) -> DataFrame | None:
    """Group the members of all families into materialized packs, or return None if there are no families."""
    members = entries.filter(isnotnull("family") & (col("bucket") == _family_hash()))
    members = members.select(
        "line_id", "family", "first", "length", struct(*_SKETCH_COLUMNS).alias("sketch")
    )
    spark = lines.sparkSession
    with workspace(spark, "packs") as persist, session_settings(
        spark, _COMPRESSION_SETTINGS | _NO_STATIC_BROADCAST_SETTINGS
    ):
        members = materialize(members, "members")
        return (
            None
            if members.isEmpty()
            else persist(
                packed(
                    members,
                    _filter_by_line_ids(lines.select("line_id", "line"), members),
                )
            )
        )


def _find_family_matches(
    family_candidates: DataFrame,
    packs: DataFrame,
    lines: DataFrame,
    tolerance: EditTolerance,
) -> DataFrame:
    def is_candidate(other: Column) -> Column:
        return _passes_sketch_filter(
            _sketch_distance(other, tolerance), other, tolerance
        )

    def is_similar(one: Column, other: Column) -> Column:
        distance, threshold = _edit_distance_and_limit(one, other, tolerance)
        return distance <= threshold

    with workspace(lines.sparkSession, "near") as persist, session_settings(
        lines.sparkSession, _NO_STATIC_BROADCAST_SETTINGS
    ):
        return persist(
            matched_visitors(
                family_candidates,
                packs,
                _build_text_lookup(lines, family_candidates),
                is_candidate,
                is_similar,
            )
        )


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return ids of lines with a verified match. Try the closest candidate by sketch first, and the rest only if it fails."""

    def get_matched_ids(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs, "pairs")
        return (
            pairs if pairs.isEmpty() else _verified(pairs, lines, tolerance)
        ).select("line_id")

    with workspace(lines.sparkSession, "near") as persist:
        matches = persist(
            get_matched_ids(
                candidates.groupBy("line_id").agg(
                    min_by("earlier_id", "unlikeness").alias("earlier_id")
                )
            )
        )
    with workspace(lines.sparkSession, "near") as persist:
        remaining_pairs = (
            lookup_join(candidates, matches, ["line_id"], "left_anti")
            .select("line_id", "earlier_id")
            .distinct()
        )
        return persist(matches.union(get_matched_ids(remaining_pairs).distinct()))
