import hashlib
import random
import re
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feeledger.llm import substring_dedup
from feeledger.llm.queries import summarize_repeated_substrings
from feeledger.llm.substring_dedup import remove_repeated_substrings
from feeledger.llm.suffix_array import compute_permuted_lcp, suffix_array
from feeledger.llm.support import census
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows, min_length):
    """Yield the document ID, removed byte spans and retained bytes for each row."""
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[offset : offset + min_length], doc_id)
    for doc_id, data in rows:
        keep_mask = bytearray(b"\1" * len(data))
        for offset in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[offset : offset + min_length]] < doc_id:
                keep_mask[offset : offset + min_length] = bytes(min_length)
        yield doc_id, [match.span() for match in re.finditer(b"\0+", keep_mask)], bytes(
            compress(data, keep_mask)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 6))
def test_suffix_array_and_lcp_match_naive_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffixes = suffix_array(np.array(text, np.int32))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    lcp = compute_permuted_lcp(np.array(text, np.int32), suffixes)[suffixes]
    assert lcp.tolist() == [
        0,
        *(len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(suffixes)),
    ]


@pytest.mark.parametrize("fewest, most", [(1, 1), (1, 50), (8, 50), (128, 1 << 14)])
def test_suffix_order_is_independent_of_induced_sort_batch_size(
    monkeypatch, fewest, most
):
    monkeypatch.setattr("feeledger.llm.suffix_array._FEWEST_INDUCED", fewest)
    monkeypatch.setattr("feeledger.llm.suffix_array._MOST_INDUCED", most)
    rng = random.Random(16)
    texts = [
        [*rng.choices(range(1, max_symbol), k=600), max_symbol] * 2
        for max_symbol in (3, 255, 256, 65_535, 65_536)
    ]
    texts += [
        [1],
        [2] * 700,
        [1, 2] * 400,
        [2] * 300 + [3] + [2] * 300 + [1],
        list(range(600, 0, -1)),
    ]
    for text in ([*symbols, 0] for symbols in texts):
        expected = sorted(range(len(text)), key=lambda start: text[start:])
        assert suffix_array(np.array(text, np.int32)).tolist() == expected


@pytest.mark.parametrize("length, shard_bytes", [(50, 20_000), (7, 1 << 20)])
def test_dedup_matches_brute_force_across_blocks_and_split_shards(
    spark, as_if_large, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(census, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(census, "KEYS_PER_BUCKET", 5000)
    rng = random.Random(4)
    frequent_text = random_text(rng, 80)
    long_text = random_text(rng, 8000)
    texts = [frequent_text] * 100 + [
        "".join(apply_random_edits(rng, frequent_text, 2, "éèxy")) for _ in range(100)
    ]
    texts += [random_text(rng, 30) for _ in range(50)] + [
        "a" * 9000,
        "a" * 60,
        "ab" * 200,
        None,
        "",
    ]
    texts += [
        long_text,
        long_text[4000:13_000],
        long_text[:49],
        long_text[100:150],
        long_text[20_000:20_030],
    ]
    rng.shuffle(texts)
    single_id_text = random_text(rng, 30)
    rows = [
        *enumerate(texts, -5),
        (None, frequent_text),
        (700, single_id_text),
        (700, single_id_text),
        (700, single_id_text[::-1] + frequent_text),
    ]
    deduplicated_df = remove_repeated_substrings(make_documents_df(spark, rows), length)
    assert_same_rows(
        deduplicated_df.select("doc_id", "removed", "kept").collect(),
        brute_force_dedup(rows, length),
    )


def test_summary_job_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    ]
    expected = []
    for doc_id, spans, retained_bytes in brute_force_dedup(rows, 50):
        removed_length = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + removed_length,
                removed_length,
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(
        summarize_repeated_substrings(spark, str(data_root / "sf0.001")).collect(),
        expected,
    )


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()
