"""Document quality scoring by weighted k-nearest neighbours (k-NN) in a latent semantic space."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from feeledger.llm.support.arrays import (
    unflatten_bytes,
    flatten_bytes,
    mix64,
    offsets_to_row_indices,
    sliced_udf,
)
from feeledger.llm.support.frames import text_or_empty
from feeledger.llm.support.words import Words, encode_words

# Byte classes used for word shape features. All other bytes, mostly lowercase letters, are class 0.
_BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_KIND_OF_BYTE = np.array(
    [
        sum(n for n, byte_class in enumerate(_BYTE_KINDS, 1) if code in byte_class)
        for code in range(256)
    ]
)
_KINDS = len(_BYTE_KINDS) + 1
_LENGTH_BUCKET_BOUNDS = (2, 4, 6, 9, 16)
_SHAPE_TERMS = _KINDS * _KINDS * (len(_LENGTH_BUCKET_BOUNDS) + 1)
_REPEAT_TERM = _SHAPE_TERMS
_WORD_TERMS = 512
_TERMS = _SHAPE_TERMS + 1 + _WORD_TERMS
# A text has far more distinct words than shapes, so unweighted word features would dominate.
_WORD_WEIGHT = 0.3
_BLOCK_CELLS = 1 << 19
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Fitted k-NN model. `basis` projects term weights to latent space; `vectors` are the examples' unit vectors."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def fit_quality_model(
    examples: DataFrame, labels: DataFrame, max_examples: int = 10_000, rank: int = 32
) -> QualityModel:
    """Fit the model on the documents labelled in `labels` (`doc_id`, `quality` of 0 or 1).

    At most `max_examples` distinct texts are sampled by text hash, which bounds the model size.
    Duplicate texts are merged into one example with their mean label. Null labels and ids are
    ignored. The latent space is the truncated SVD of the examples' term weights.
    """
    texts = examples.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    sampled_labels = (
        texts.select("doc_id", "digest")
        .join(labels.select("doc_id", col("quality").cast("double")).dropna(), "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), avg("quality").alias("quality"))
        .orderBy("digest")
        .limit(max_examples)
    )

    def encode_term_weights(batch: pa.Array) -> pa.Array:
        return unflatten_bytes(
            compute_term_weights(batch), 4 * _TERMS * np.arange(len(batch) + 1)
        )

    sample = (
        texts.join(broadcast(sampled_labels), ["doc_id", "digest"])
        .select(
            "digest",
            "quality",
            sliced_udf(encode_term_weights, pa.binary())("text").alias("weights"),
        )
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    targets = sample["quality"].to_numpy()
    weights = flatten_bytes(sample["weights"])[0].view(np.float32).reshape(-1, _TERMS)
    _, eigenvectors = np.linalg.eigh((weights.T @ weights).astype(np.float64))
    basis = eigenvectors[:, ::-1][:, : min(rank, len(targets))].copy()
    return QualityModel(
        basis,
        _project_to_latent(weights, basis),
        targets,
        float(targets.mean()) if len(targets) else 0.5,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 25, power: int = 16
) -> DataFrame:
    """Add `score` in [0, 1]: the mean label of the nearest examples, weighted by cosine similarity raised to `power`.

    The exponent lets a few close examples of a rare text type outweigh many distant ones.

    Each full text is compared with every example, and no other column affects the score. All examples
    tied for the k-th neighbour are included. A text that is null, blank or similar to no example gets
    the mean training label, or 0.5 if there are no examples. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(asdict(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        params = broadcast_model.value
        return pa.array(
            _compute_knn_scores(
                _project_to_latent(compute_term_weights(texts), params["basis"]),
                params,
                neighbours,
                power,
            )
        )

    return docs.withColumn(
        "score", sliced_udf(score_batch, pa.float64())(text_or_empty())
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency.

    Each word contributes a hashed word term and a shape term (the classes of its first and last byte, and
    its length). A word that equals the previous word or ends a repeated trigram gets the "repeat" shape.
    """
    words = encode_words(pc.ascii_split_whitespace(texts))
    data, offsets = flatten_bytes(words.spellings)
    starts = offsets[:-1][words.ids]
    ends = offsets[1:][words.ids]
    byte_classes = _KIND_OF_BYTE[data[starts]] * _KINDS + _KIND_OF_BYTE[data[ends - 1]]
    shape_terms = byte_classes * (len(_LENGTH_BUCKET_BOUNDS) + 1) + np.searchsorted(
        _LENGTH_BUCKET_BOUNDS, ends - starts, "right"
    )
    word_terms = _REPEAT_TERM + 1 + (words.hashes() % _WORD_TERMS).astype(np.int64)

    row_indices = offsets_to_row_indices(words.offsets)
    terms = np.stack(
        [
            np.where(
                _flag_repeated_words(words, row_indices), _REPEAT_TERM, shape_terms
            ),
            word_terms,
        ]
    )
    counts = np.bincount(
        (row_indices * _TERMS + terms).ravel(), minlength=len(texts) * _TERMS
    ).reshape(-1, _TERMS)
    weights = np.sqrt(counts / np.maximum(np.diff(words.offsets), 1)[:, None])
    weights[:, -_WORD_TERMS:] *= _WORD_WEIGHT
    return weights.astype(np.float32)


def _flag_repeated_words(words: Words, row_indices: np.ndarray) -> np.ndarray:
    trigram_ends = np.flatnonzero(row_indices[2:] == row_indices[:-2]) + 2
    trigram_hashes = row_indices[trigram_ends].astype(np.uint64)
    for lag in range(3):
        trigram_hashes = mix64(trigram_hashes) + words.ids[trigram_ends - lag].astype(
            np.uint64
        )
    # Dictionary codes follow first-occurrence order, so a trigram is new if its code exceeds all earlier ones.
    codes = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(row_indices), bool)
    is_repeated[trigram_ends[1:]] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    is_repeated[1:] |= (words.ids[1:] == words.ids[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    return is_repeated


def _project_to_latent(weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    vectors = weights @ basis
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


def _compute_knn_scores(
    vectors: np.ndarray, model: Mapping, neighbours: int, power: int
) -> np.ndarray:
    scores = np.full(len(vectors), model["prior"])
    example_count = len(model["labels"])
    if not example_count:
        return scores
    batch_size = max(1, _BLOCK_CELLS // example_count)
    kth = max(example_count - neighbours, 0)
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ model["vectors"].T
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _EPSILON, _EPSILON
        )
        row_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), example_count
        )
        weights = similarities[row_idx, neighbour_idx] ** power
        total_weight = np.bincount(row_idx, weights, len(similarities))
        weighted_sum = np.bincount(
            row_idx, weights * model["labels"][neighbour_idx], len(similarities)
        )
        np.divide(
            weighted_sum,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    # Round because floating-point error in matrix products varies with batch size.
    return scores.round(9)
