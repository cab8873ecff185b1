import random
import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from feeledger.llm import tokens
from feeledger.llm.packing import assemble_sequences, best_fit, lower_bound, pack_pieces
from feeledger.llm.queries import TOKENIZER, pack_documents, build_packing_manifest
from feeledger.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted


def reference_chunks(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -max_tokens))
        ):
            start = max(end - max_tokens, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_and_count_sequences(rows, capacity) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1000)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 10_000)
    rng = random.Random(11)
    whitespace = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\x1f",
    ]
    fragments = [
        *whitespace,
        "\0",
        "it",
        "'s",
        "'",
        "12",
        "é",
        "–",
        "語",
        "!?",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(1500)
    ]
    long_text = random_text(rng, 400_000 if name == TOKENIZER else 99)
    rows[700:700] = [
        (None, "no id"),
        (-1, None),
        (-2, "x " * 14),
        (-2, "x " * 14),
        (-3, long_text),
    ]
    result_df = tokenize_into_pieces(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), 2, 16
    )
    assert_same_rows(result_df.collect(), reference_chunks(rows, name, 16))


def test_best_fit_selects_fullest_bin():
    bin_ids, offsets = best_fit(np.array([10, 7, 6, 3, 2, 2, 1]), 10)
    assert bin_ids.tolist() == [0, 1, 2, 1, 2, 2, 6] and offsets.tolist() == [
        0,
        0,
        0,
        7,
        6,
        8,
        0,
    ]


def test_lower_bound_never_exceeds_optimum():
    rng = random.Random(12)
    for _ in range(60):
        capacity = rng.randint(2, 15)
        lengths = [rng.randint(1, capacity) for _ in range(6)]
        optimum = min(
            len(set(best_fit(np.array(order), capacity)[0]))
            for order in set(permutations(lengths))
        )
        assert (
            -(-sum(lengths) // capacity)
            <= lower_bound(np.array(lengths), capacity)
            <= optimum
        )


@pytest.mark.parametrize(
    "lengths, bound",
    [([35] * 10, 5), ([51] * 10, 10), ([80] * 4 + [25] * 4, 5), ([], 0)],
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bound):
    assert lower_bound(np.array(lengths, np.int64), 100) == bound


def test_exchanges_reduce_sequence_count_and_report_correct_bounds(spark, as_if_large):
    pieces_df = (
        with_conflicting_columns(spark.range(0, 1200, 1, 2))
        .drop("length")
        .selectExpr("*", "pmod(hash(id), 45) + 8 AS length")
    )
    baseline, with_exchanges = (
        pack_pieces(pieces_df, 100, 75, exchanges).collect() for exchanges in (0, 2)
    )
    assert sorted(row.id for row in with_exchanges) == list(range(1200))
    assert validate_and_count_sequences(
        with_exchanges, 100
    ) < validate_and_count_sequences(baseline, 100)
    for partition in {row.partition for row in with_exchanges} - {None}:
        rows = [row for row in with_exchanges if row.partition == partition]
        bound = lower_bound(np.array([row.length for row in rows]), 100)
        assert {(row.partition_sequences, row.lower_bound) for row in rows} == {
            (validate_and_count_sequences(rows, 100), bound)
        }


def test_partitioned_packing_is_close_to_global_packing(spark):
    packed_rows = pack_pieces(
        spark.range(8000).selectExpr("pmod(hash(id), 1000) + 1 AS length"), 1000, 500
    ).collect()
    global_sequence_count = len(
        set(best_fit(np.sort([row.length for row in packed_rows])[::-1], 1000)[0])
    )
    assert (
        validate_and_count_sequences(packed_rows, 1000) <= 1.003 * global_sequence_count
    )


def test_assembles_sequences_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(3, b"aaa"), (1, b"b"), (4, b"cccc"), (None, b""), (0, b""), (5, b"ddddd")]
    packed_df = pack_pieces(spark.createDataFrame(rows, "length int, ids binary"), 4)
    assert collect_sorted(packed_df.filter("sequence_id IS NULL"), "length") == [
        (None,),
        (0,),
        (5,),
    ]
    assert collect_sorted(assemble_sequences(packed_df), "ids", "offsets") == [
        (b"aaab", [0, 3]),
        (b"cccc", [0]),
    ]


def test_job_packs_all_pieces_close_to_lower_bound(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_root / "sf0.01", "documents")
    ]
    actual = pack_documents(spark, str(data_root / "sf0.01")).collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_chunks(rows, TOKENIZER, 1024)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert validate_and_count_sequences(actual, 1024) <= 1.005 * lower_bound(
        np.array([row.length for row in actual]), 1024
    )


def test_handles_empty_input(spark):
    assert build_packing_manifest(make_documents_df(spark, [])).isEmpty()
