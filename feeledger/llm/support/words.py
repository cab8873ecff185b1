"""Dictionary encoding of the words in a batch of texts, so that each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feeledger.llm.support.arrays import mix64, lengths_to_offsets, concat_ranges

# An odd multiplier, 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `spellings[ids[offsets[i]:offsets[i + 1]]]`."""

    spellings: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def respelt(self, spellings: pa.Array) -> "Words":
        """Return a copy that uses `spellings` as its dictionary, dropping words that become empty."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(spellings).to_numpy() == 0)[self.ids]
        )
        return Words(
            spellings,
            np.delete(self.ids, empty_indices),
            self.offsets - np.searchsorted(empty_indices, self.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text, deterministic across tasks."""
        spellings = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.ids]


def encode_words(word_lists: pa.Array) -> Words:
    """Dictionary-encode one list of words per text, dropping empty words."""
    encoded = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets).respelt(
        encoded.dictionary
    )


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, and the offsets that delimit the texts."""
    window_count = max(len(word_hashes) - n + 1, 0)
    window_hashes = word_hashes[:window_count].copy()
    for shift in range(1, n):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += word_hashes[shift : shift + window_count]
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix64(
        window_hashes[concat_ranges(offsets[:-1], ngram_counts)]
    ), lengths_to_offsets(ngram_counts)
