"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from feeledger.llm.support.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    sliced_udf,
)
from feeledger.llm.support.frames import text_or_empty

_PIECE_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 256
# Each slice requires a scan of the entire word cache, so use larger slices than the default.
_SLICE_BYTES = 6 << 20
REMEMBERED_BYTES = 12 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, eos_token_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and split the result into pieces of at most `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (packed little-endian uint32). Only a document's first piece may be shorter than `max_tokens`.
    A null or empty text produces one piece containing just the EOS token. Rows with a duplicate or null
    `doc_id` are encoded like any other. The tokenizer file, in `tokenizers` format, is only needed on the driver.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = _CachingEncoder(
                tokenizer_broadcast.value["definition"]
            )
        token_ids, offsets = flatten_lists(
            tokenizer_broadcast.value["encoder"].encode(texts)
        )
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // max_tokens))
        doc_indices = offsets_to_row_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        piece_lengths = np.where(
            piece_indices == 0,
            (doc_lengths[doc_indices] - 1) % max_tokens + 1,
            max_tokens,
        )
        token_offsets = lengths_to_offsets(piece_lengths)
        columns = [
            piece_indices.astype(np.int32),
            token_offsets[:-1] - token_offsets[piece_offsets[doc_indices]],
            piece_lengths,
            unflatten_bytes(token_ids, 4 * token_offsets),
        ]
        return unflatten_lists(
            pa.StructArray.from_arrays(columns, _PIECE_TYPE.names), piece_offsets
        )

    pieces = sliced_udf(tokenize_batch, pa.list_(_PIECE_TYPE), _SLICE_BYTES)(
        text_or_empty()
    )
    return docs_df.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def _derive_word_boundary_rules(
    definition: dict,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return a mask of the bytes that start a word after a space, and each token's length in bytes.

    Returns None unless words can be encoded independently. Plain byte-level BPE allows this: it starts
    a new token at each space that precedes a visible character, regardless of the preceding text.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    unsupported_options = [
        definition.get("normalizer"),
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    unsupported_options += [
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    if any(unsupported_options) or any(
        " " in token["content"] for token in added_tokens
    ):
        return None
    if "merges" not in model or sum(len(token) == 1 for token in model["vocab"]) < 256:
        return None
    token_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    token_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    is_word_start = np.arange(256) > ord(" ")
    is_word_start[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return is_word_start, np.array(
        [token_lengths.get(token_id, 0) for token_id in range(max(token_lengths) + 1)]
    )


class _CachingEncoder:
    """Per-worker tokenizer that caches token ids by word when words can be encoded independently."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.opens_word, self.token_bytes = _derive_word_boundary_rules(
            json.loads(definition)
        ) or (None, None)
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if self.opens_word is None:
            return self._ask(texts)
        data, offsets = flatten_bytes(texts)
        boundaries = self._word_starts(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._recall(words.dictionary)
        token_ids, token_offsets = flatten_lists(
            self.ids.take(cache_indices[words.indices.to_numpy()])
        )
        return unflatten_lists(
            token_ids, token_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[space_indices] = self.opens_word[data[space_indices + 1]]
        return is_word_start

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct `words`, adding any cache misses. Eviction keeps the oldest entries."""
        retained_count = (
            np.searchsorted(flatten_bytes(self.words)[1], REMEMBERED_BYTES) - 1
        )
        self.words, self.ids = self.words[:retained_count], self.ids[:retained_count]
        input_indices = (
            pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, self._learn(new_words)])
        return cache_indices

    def _learn(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids by encoding concatenated words and splitting the result by byte length."""
        data, offsets = flatten_bytes(words)
        can_concat = self._word_starts(data)[offsets] & (
            np.diff(offsets, append=offsets[-1]) > 1
        )
        can_concat[::_WORDS_PER_CALL] = False
        token_ids, _ = flatten_lists(
            self._ask(unflatten_bytes(data, offsets[~can_concat]).cast(pa.string()))
        )
        return unflatten_lists(
            token_ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[token_ids]), offsets),
        )

    def _ask(self, texts: pa.Array) -> pa.Array:
        encode = self.tokenizer.encode_batch_fast
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return unflatten_lists(
            np.fromiter(chain.from_iterable(id_lists), np.int32),
            lengths_to_offsets(list(map(len, id_lists))),
        )
