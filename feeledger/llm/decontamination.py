"""Detect benchmark contamination in training documents, including edited or partly paraphrased copies.

An item's rare word n-grams serve as seeds for finding candidate passages. Each candidate is aligned with
the item using the Smith-Waterman algorithm, which allows word substitutions, insertions and deletions.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, octet_length, pmod, sort_array, xxhash64

from feeledger.llm.support.arrays import (
    unflatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
    sliced_udf,
    iter_slices,
    to_contiguous_array,
)
from feeledger.llm.support.frames import text_or_empty
from feeledger.llm.support.words import encode_words, hash_ngrams

# Alignment score for a matching word. Each substitution, insertion or deletion has a penalty of 1.
MATCH_SCORE = 2
# Larger benchmarks are split into partitions of about this many bytes to bound the size of each broadcast.
PART_BYTES = 16 << 20
# Batch size for (seed hit, item) pairs. Limits fan-out, since a seed from a template may occur in every item.
USES_AT_ONCE = 1 << 19
_ITEM_OVERHEAD_BYTES = 16
_PREFILTER_BITS = 22
_CELLS_PER_BATCH = 1 << 16

SeedIndex = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a copy of a benchmark item.

    A seed is an n-gram of `seed_words` words. A passage is aligned if it shares one rare seed with the
    item, or `common_seeds` common ones, so that frequently copied items are still detected. A seed is
    rare if it occurs in at most `rare_share` of all documents, or in only one. The alignment score must
    be equivalent to matching `share` of the item's words, clamped between `fewest_words` and
    `most_words` and capped at the item's length.
    """

    seed_words: int = 3
    rare_share: float = 0.001
    common_seeds: int = 3
    share: float = 0.5
    fewest_words: int = 8
    most_words: int = 13

    def needed(self, lengths: np.ndarray) -> np.ndarray:
        return MATCH_SCORE * np.minimum(
            lengths, np.clip(self.share * lengths, self.fewest_words, self.most_words)
        )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add `leaks`, the items of `benchmark_df` (`item_id`, `text`) found anywhere in each document, by descending score.

    Each leak has a `score` (1 for an exact, complete copy), the `item_id`, and the zero-based
    `first_word` and `last_word` of its best alignment, with ties going to the earliest. Text is split on
    whitespace, and words are lowercased and stripped of non-alphanumeric characters before comparison.

    Null or blank text and an empty benchmark produce empty lists. Items shorter than a seed are never
    detected, and duplicate items are each reported. Rows are scored independently, without a shuffle.
    """
    items_df = benchmark_df.select("item_id", text_or_empty().alias("text"))
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_partitions = math.ceil(total_bytes / PART_BYTES)
    partition_id = pmod(xxhash64("item_id", "text"), num_partitions)
    leak_columns = [
        _build_leaks_column(items_df.filter(partition_id == i).toArrow(), docs_df, rule)
        for i in range(num_partitions)
    ]
    return docs_df.withColumn("leaks", sort_array(concat(*leak_columns), asc=False))


def align(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the best local alignment of each row of `items` with the corresponding row of `passages`.

    Return its score and its first and last positions in the passage. The two inputs must use different padding values.
    """
    # Each cell packs score * score_unit + start position, so a single maximum propagates both.
    num_pairs, width = passages.shape
    score_unit = width + 1
    columns = np.arange(width + 1)
    dp_row = np.tile(columns, (num_pairs, 1))
    best = dp_row.copy()
    for words in items.T:
        diagonal = dp_row[:, :-1] + np.where(
            passages == words[:, None], MATCH_SCORE * score_unit, -score_unit
        )
        dp_row[:, 1:] = np.maximum(
            np.maximum(diagonal, dp_row[:, 1:] - score_unit), columns[1:]
        )
        # The gap penalty is linear, so one cumulative maximum handles all gaps along the row.
        dp_row = (
            np.maximum.accumulate(dp_row + columns * score_unit, axis=1)
            - columns * score_unit
        )
        np.maximum(best, dp_row, out=best)
    end = (best // score_unit).argmax(axis=1)
    score, start = np.divmod(best[np.arange(num_pairs), end], score_unit)
    return score, start, end - 1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = encode_words(pc.utf8_split_whitespace(texts))
    words = words.respelt(
        pc.replace_substring_regex(pc.utf8_lower(words.spellings), r"[^\pL\pM\pN]+", "")
    )
    return words.hashes(), words.offsets


def _build_leaks_column(items: pa.Table, docs_df: DataFrame, rule: LeakRule) -> Column:
    sc = docs_df.sparkSession.sparkContext
    index = _build_seed_index(to_contiguous_array(items["text"]), rule)
    doc_frequencies, num_docs = _count_document_frequencies(docs_df, index, rule)
    index["weight"] = np.where(
        doc_frequencies <= max(1, rule.rare_share * num_docs), rule.common_seeds, 1
    )
    index_broadcast = sc.broadcast((index, to_contiguous_array(items["item_id"])))
    id_type = items["item_id"].type
    fields = {
        "score": pa.float64(),
        "item_id": id_type,
        "first_word": pa.int64(),
        "last_word": pa.int64(),
    }

    def detect_leaks(texts: pa.Array) -> pa.Array:
        seed_index, item_ids = index_broadcast.value
        doc, item, score, first_word, last_word = _find_best_alignments(
            texts, seed_index, rule
        )
        leaks = pa.StructArray.from_arrays(
            [score, item_ids.take(item), first_word, last_word], list(fields)
        )
        return unflatten_lists(
            leaks, lengths_to_offsets(np.bincount(doc, minlength=len(texts)))
        )

    return sliced_udf(detect_leaks, pa.list_(pa.struct(fields)))(text_or_empty())


def _find_best_alignments(
    texts: pa.Array, index: SeedIndex, rule: LeakRule
) -> tuple[np.ndarray, ...]:
    """Return each leak's document index, item index, score, and first and last word positions, in document order."""
    words, offsets = _hash_words(texts)
    hits = np.stack(_find_seed_hits(words, offsets, index, rule))
    item_lengths = np.diff(index["offsets"])
    matches = []
    for uses in _expand_hits_by_item(hits, index, range(len(item_lengths))):
        doc, item, start, end = _candidates(uses, offsets, index, rule)
        score, first_word, last_word = _align_candidates(words, start, end, item, index)
        matches.append(
            np.stack([doc, item, score, first_word, last_word])[
                :, score >= rule.needed(item_lengths[item])
            ]
        )
    doc, item, score, first_word, last_word = np.hstack(matches)
    order = np.lexsort((first_word, -score, item, doc))
    best = order[find_runs(doc[order], item[order])[0]]
    doc, item, doc_start = doc[best], item[best], offsets[doc[best]]
    return (
        doc,
        item,
        score[best] / (MATCH_SCORE * item_lengths[item]),
        first_word[best] - doc_start,
        last_word[best] - doc_start,
    )


def _build_seed_index(texts: pa.Array, rule: LeakRule) -> dict[str, np.ndarray]:
    """Build an inverted index: the items' word hashes, sorted distinct seeds and each seed's first position per item."""
    words, offsets = _hash_words(texts)
    hashes, ngram_offsets = hash_ngrams(words, offsets, rule.seed_words)
    item = offsets_to_row_indices(ngram_offsets)
    order = np.argsort(hashes, kind="stable")
    order = order[find_runs(hashes[order], item[order])[0]]
    seed_starts, _ = find_runs(hashes[order])
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[hashes >> 64 - _PREFILTER_BITS] = True
    return {
        "words": words,
        "offsets": offsets,
        "screen": prefilter,
        "seeds": hashes[order][seed_starts],
        "uses": offsets_to_row_indices(np.append(seed_starts, len(order)))
        * len(offsets)
        + item[order],
        "item": item[order],
        "place": order - ngram_offsets[item[order]],
    }


def _find_seed_hits(
    words: np.ndarray, offsets: np.ndarray, index: SeedIndex, rule: LeakRule
) -> tuple[np.ndarray, ...]:
    """Return the document index, word position and seed ID of every n-gram that also occurs in an item."""
    hashes, ngram_offsets = hash_ngrams(words, offsets, rule.seed_words)
    positions = np.flatnonzero(
        index["screen"][(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
    )
    seed = np.searchsorted(index["seeds"], hashes[positions])
    is_match = index["seeds"].take(seed, mode="clip") == hashes[positions]
    doc = np.searchsorted(ngram_offsets, positions[is_match], "right") - 1
    return doc, positions[is_match] - ngram_offsets[doc], seed[is_match]


def _count_document_frequencies(
    docs_df: DataFrame, index: SeedIndex, rule: LeakRule
) -> tuple[np.ndarray, int]:
    """Return each seed's document frequency and the total document count. Tasks emit one partial count per seed."""
    index_broadcast = docs_df.sparkSession.sparkContext.broadcast(index)
    num_seeds = len(index["seeds"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_seeds + 1, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                doc, _, seed = _find_seed_hits(
                    *_hash_words(texts), index_broadcast.value, rule
                )
                np.add.at(counts, np.unique(seed * len(texts) + doc) // len(texts), 1)
                counts[num_seeds] += len(texts)
        yield pa.record_batch(
            {"seed": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = docs_df.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "seed bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("seed").agg(F.sum("count").alias("count")).toArrow()
    )
    index_broadcast.unpersist()
    counts = np.zeros(num_seeds + 1, np.int64)
    counts[totals["seed"].to_numpy()] = totals["count"].to_numpy()
    return counts[:num_seeds], counts[num_seeds]


def _expand_hits_by_item(
    hits: np.ndarray, index: SeedIndex, item_range: range
) -> Iterator[np.ndarray]:
    """Pair each hit with the index entry of every item containing its seed, yielding batches by item range."""
    seed_key = hits[2] * len(index["offsets"])
    start, end = np.searchsorted(
        index["uses"], [seed_key + item_range.start, seed_key + item_range.stop]
    )
    counts = end - start
    if counts.sum() <= USES_AT_ONCE or len(item_range) == 1:
        yield np.vstack([np.repeat(hits, counts, axis=1), concat_ranges(start, counts)])
    else:
        for half in (
            item_range[: len(item_range) // 2],
            item_range[len(item_range) // 2 :],
        ):
            yield from _expand_hits_by_item(hits[:, counts > 0], index, half)


def _candidates(
    uses: np.ndarray, offsets: np.ndarray, index: SeedIndex, rule: LeakRule
) -> tuple[np.ndarray, ...]:
    """Return passages with enough seed hits: document index, item index, and start and end in the flattened word array."""
    doc, position, seed, entry = uses
    item = index["item"][entry]
    # Bucket hits by the item start position they imply. Each bucket is one item length wide and maps to one passage.
    item_length = np.diff(index["offsets"])[item]
    bucket = (position - index["place"][entry]) // item_length
    order = np.lexsort((seed, bucket, item, doc))
    order = order[find_runs(doc[order], item[order], bucket[order], seed[order])[0]]
    group_starts, _ = find_runs(doc[order], item[order], bucket[order])
    selected = order[
        group_starts[
            np.add.reduceat(index["weight"][seed[order]], group_starts)
            >= rule.common_seeds
        ]
    ]
    doc, bucket_start, item_length = (
        doc[selected],
        offsets[doc[selected]] + (bucket * item_length)[selected],
        item_length[selected],
    )
    start, end = np.clip(
        [bucket_start - item_length, bucket_start + 3 * item_length],
        offsets[doc],
        offsets[doc + 1],
    )
    return doc, item[selected], start, end


def _align_candidates(
    words: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    item: np.ndarray,
    index: SeedIndex,
) -> np.ndarray:
    """Return each candidate's score and first and last word positions, batching items of similar length."""
    item_start = index["offsets"][item]
    item_end = index["offsets"][item + 1]
    length_buckets = np.log2(item_end - item_start).astype(int)
    results = np.zeros((3, len(item)), np.int64)
    for bucket_rows in (
        np.flatnonzero(length_buckets == bucket) for bucket in np.unique(length_buckets)
    ):
        batch_size = max(1, _CELLS_PER_BATCH // (end - start)[bucket_rows].max())
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            padded_items = _pad_sequences(
                index["words"], item_start[rows], item_end[rows], 0
            )
            score, first_word, last_word = align(
                padded_items, _pad_sequences(words, start[rows], end[rows], 1)
            )
            results[:, rows] = score, start[rows] + first_word, start[rows] + last_word
    return results


def _pad_sequences(
    words: np.ndarray, start: np.ndarray, end: np.ndarray, pad_value: int
) -> np.ndarray:
    positions = start[:, None] + np.arange((end - start).max())
    return np.where(
        positions < end[:, None],
        words.take(positions, mode="clip"),
        np.uint64(pad_value),
    )
