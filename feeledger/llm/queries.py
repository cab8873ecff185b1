"""Predefined corpus jobs. Each takes a Spark session and a data directory, and applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from feeledger.llm.decontamination import find_leaks
from feeledger.llm.embedding_dedup import group_near_duplicate_vectors
from feeledger.llm.jaccard_join import SimilarityConfig, group_near_duplicate_documents
from feeledger.llm.licenses import LICENSE_NAMES, scan_licenses
from feeledger.llm.line_dedup import remove_repeated_lines
from feeledger.llm.packing import pack_pieces
from feeledger.llm.quality import QualityModel, fit_quality_model, score_quality
from feeledger.llm.sharding import assign_hilbert_shards
from feeledger.llm.substring_dedup import remove_repeated_substrings
from feeledger.llm.support.frames import text_or_empty
from feeledger.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from feeledger.sources.tables import read_table

# Minimum score for a document to be classified as high quality.
QUALITY_CUTOFF = 0.3
# A line is often a whole paragraph, so the near-duplicate edit distance threshold scales with its length.
LINE_EDIT_PERCENT = 5
SHARDS = 8
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.93, and keep the first of each group."""
    return group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into eight shards of equal row counts, clustered by language, source and length."""
    sharded = assign_hilbert_shards(
        read_table(spark, data_dir, "documents"), ["lang", "source", "n_chars"], SHARDS
    )
    return sharded.select(
        "doc_id",
        (length(_text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the 20% holdout set."""
    return fit_quality_model(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by the labels of its nearest neighbours, and flag those held out from training."""
    scored = score_quality(
        _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's license notices. The base metrics count only exact license names."""
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(license_names)
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        to_json("notices").alias("spans"),
    )


def summarize_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document, and summarize the result per document."""
    n_bytes = length(_text_bytes()).cast("bigint")
    return remove_repeated_substrings(
        _read_documents(spark, data_dir).withColumn("n_bytes", n_bytes), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the position of the best-aligned match."""
    best_match = get("leaks", 0)
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        coalesce(best_match["score"], lit(0.0)).alias("score"),
        *[
            best_match[name].alias(name)
            for name in ("item_id", "first_word", "last_word")
        ],
    )


def find_shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles have a Jaccard similarity of at least 0.9."""
    return group_near_duplicate_documents(
        _read_documents(spark, data_dir), SimilarityConfig(words=3, threshold=0.9)
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece with its token `ids` and sequence assignment, ready for `assemble_sequences`."""
    return pack_pieces(_tokenize_with_checksums(docs, tokenizer_dir), SEQUENCE_TOKENS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence assignment, with a checksum instead of its token ids."""
    return pack_pieces(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 1,024-token sequences, splitting only those that exceed that length."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line within an edit distance of two, or 5% of the longer line."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir), edit_percent=LINE_EDIT_PERCENT
    ).select(
        "doc_id",
        col("n_lines").cast("bigint"),
        size("removed_lines").cast("bigint").alias("n_removed"),
        "text",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
