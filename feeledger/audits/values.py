"""Checks for text in staged lines: column profiling, hot keys, and misspelled branches and fee heads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    md5,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from feeledger.functions.amounts import gross_amount, total
from feeledger.functions.fields import normalize_name
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.components import with_connected_component
from feeledger.operators.frequent import find_frequent_values
from feeledger.operators.joins import chunked_cross_join, lookup_join
from feeledger.operators.stack import create_values_df
from feeledger.posting.lookups import get_branch_ids
from feeledger.schemas import TEXT_COLUMNS, TEXT_WIDTHS
from feeledger.sources.scratch import materialize

KEY_COLUMNS = ("admno", "rollno", "voucherno", "receiptid", "f_name")
HOT_KEY_MIN_SHARE = 0.001


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each text column: null, empty, distinct and over-length counts, max length and most frequent value."""
    value, row_count = col("value"), col("rows")
    is_non_empty = value != ""
    max_lengths = create_map(
        *[lit(item) for pair in TEXT_WIDTHS.items() for item in pair]
    )
    most_frequent = F.min(
        when(is_non_empty, struct((-row_count).alias("fewer"), value))
    )
    profiles = (
        lines.unpivot([], list(TEXT_COLUMNS), "column_name", "value")
        .groupBy("column_name", value)
        .agg(count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            F.sum(when(value == "", row_count)).alias("empty_count"),
            count_if(is_non_empty).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["fewer"]).alias("top_count"),
            F.sum(
                when(length(value) > max_lengths[col("column_name")], row_count)
            ).alias("too_long"),
        )
    )
    column_names = create_values_df(
        lines.sparkSession, "column_name", "string", TEXT_COLUMNS
    )
    return column_names.join(profiles, "column_name", "left").fillna(0)


def find_hot_keys(lines: DataFrame, min_share: float = HOT_KEY_MIN_SHARE) -> DataFrame:
    """Return the key column values that occur in at least `min_share` of all lines.

    Counts are approximated in a single scan, so infrequent voucher and receipt numbers are never shuffled.
    """
    return find_frequent_values(
        fill_blanks(lines.select(*KEY_COLUMNS)), min_share
    ).toDF("column_name", "key_value", "lines", "total_lines")


def find_unknown_branches(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Return unmatched branch names with their total amount and the closest known name by edit distance."""
    known_branches = get_branch_ids(branches)
    unknown_branches = materialize(
        fill_blanks(lines)
        .groupBy("branch_name")
        .agg(count("*").alias("lines"), total(gross_amount()).alias("amount"))
        .join(known_branches, "branch_name", "left_anti"),
        "unknown-branches",
    )
    non_empty_names = unknown_branches.select("branch_name").filter(
        col("branch_name") != ""
    )
    distance = levenshtein(lower("branch_name"), lower("nearest_name")).alias(
        "distance"
    )
    best_matches = (
        chunked_cross_join(
            non_empty_names, known_branches.toDF("nearest_name", "nearest_id")
        )
        .select("*", distance)
        .groupBy("branch_name")
        .agg(
            F.max(
                struct(-col("distance"), "nearest_id", "nearest_name", "distance")
            ).alias("best")
        )
        .select("branch_name", "best.nearest_id", "best.nearest_name", "best.distance")
    )
    return unknown_branches.join(best_matches, "branch_name", "left")


def cluster_head_spellings(lines: DataFrame) -> DataFrame:
    """Cluster fee head names and return each with its cluster's most frequent spelling and size.

    Two names share an edge if their edit distance is at most one, ignoring case and whitespace. Each
    cluster is a connected component of the resulting graph.
    """
    head_names = materialize(
        lines.filter(col("f_name") != "")
        .groupBy("f_name")
        .agg(count("*").alias("lines"))
        .withColumn("plain", normalize_name(col("f_name")))
        .withColumn("form", md5("plain")),
        "head-names",
    )
    normalized_names = head_names.groupBy("form").agg(F.min("plain").alias("plain"))
    clustered_names = with_connected_component(
        head_names, "form", _build_one_edit_edges(normalized_names)
    )
    clusters = clustered_names.groupBy("component").agg(
        F.min(struct(-col("lines"), "f_name"))["f_name"].alias("main_name"),
        count("*").alias("spellings"),
    )
    return lookup_join(clustered_names, clusters, ["component"]).select(
        "f_name", "lines", "main_name", "spellings"
    )


def _build_one_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build enough edges to connect each `form` to those one edit away, without pairwise comparison.

    Two strings are within one edit if they share a prefix and suffix around at most one character.
    Each (prefix, suffix) bucket holds at most one string per character, and each is linked to the
    bucket's minimum `form`. Prefixes and suffixes are hashed with a running XOR, so the cost per name
    is linear in its length.
    """
    position, char = col("place"), col("letter")
    padded_chars = split(concat("plain", lit(" ")), "")
    exploded_chars = normalized_names.select(
        "form", length("plain").alias("size"), padded_chars.alias("letters")
    ).select("form", "size", posexplode("letters").alias("place", "letter"))
    forward_hash = xxhash64(position, char)
    reverse_hash = xxhash64(col("size") - position, char)
    name_window = Window.partitionBy("form")
    prefix_hash = (
        bit_xor(forward_hash)
        .over(name_window.orderBy(position))
        .bitwiseXOR(forward_hash)
    )
    suffix_hash = bit_xor(reverse_hash).over(name_window.orderBy(position.desc()))
    buckets = exploded_chars.withColumns(
        {"before": prefix_hash, "rest": suffix_hash}
    ).withColumn("after", explode(array("rest", col("rest").bitwiseXOR(reverse_hash))))
    bucket_min = F.min("form").over(Window.partitionBy(position, "before", "after"))
    return buckets.select(col("form").alias("a"), bucket_min.alias("b"))
