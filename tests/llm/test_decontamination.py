import random

import numpy as np
import pyarrow as pa

from feeledger.llm import decontamination
from feeledger.llm.decontamination import LeakRule, align, find_leaks
from feeledger.llm.queries import find_benchmark_leaks
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import collect_sorted

ITEM_SCHEMA = "item_id bigint, text string"


def smith_waterman(item, text) -> int:
    best_score, row = 0, [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, text_word in enumerate(text):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == text_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def test_align_matches_reference_smith_waterman():
    rng = np.random.default_rng(8)
    items = rng.integers(5, size=(200, 9))
    passages = rng.integers(5, size=(200, 25))
    for item, passage, score, first, last in zip(
        items, passages, *align(items, passages), strict=True
    ):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[first : last + 1])
        )
        assert score > max(
            smith_waterman(item, passage[first + 1 : last + 1]),
            smith_waterman(item, passage[:last]),
        )


def test_edited_copy_scores_match_brute_force(spark, scalable_plans, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 700)
    rng = random.Random(9)
    items = [words(rng, size, 400) for size in (15, 20, 30, 45, 60)]
    texts = [
        words(rng, rng.randrange(60), 400)
        + apply_random_edits(rng, item, rng.randrange(len(item) // 4), words(rng, 9))
        + words(rng, 20, 400)
        for item in items * 12
    ] + [words(rng, 100, 400) for _ in range(20)]
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    actual = find_leaks(
        make_documents_df(spark, enumerate(map(" ".join, texts))), benchmark_df
    ).collect()
    assert sum(bool(row.leaks) for row in actual) == 60
    for row in actual:
        scores = [
            (smith_waterman(item, texts[row.doc_id]), len(item), item_id)
            for item_id, item in enumerate(items)
        ]
        expected = [
            (score / (2 * size), item_id)
            for score, size, item_id in scores
            if score >= LeakRule().needed(size)
        ]
        assert [leak[:2] for leak in row.leaks] == expected


def test_handles_edge_cases_and_many_duplicates(spark):
    rng = random.Random(10)
    item, rare_item = words(rng, 30), words(rng, 21)
    reworded = [word if i % 3 or not i else "other" for i, word in enumerate(rare_item)]
    rows = [(n, " ".join(item)) for n in range(100, 150)]
    rows += [(1, None), (2, ""), (3, " ".join(item[:7])), (4, " ".join(reworded))]
    rows += [(None, "“" + ",\n".join(item).upper())]
    rows += [(5, random_text(rng, 400_000) + " " + " ".join(item))] * 2
    items = [(1, " ".join(item)), (None, " ".join(rare_item)), (2, None), (3, "other")]
    actual = (
        find_leaks(
            make_documents_df(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
        )
        .select("doc_id", "leaks")
        .collect()
    )
    assert len(actual) == len(rows)
    assert dict(actual) == {
        **dict.fromkeys([None, *range(100, 150)], [(1.0, 1, 0, 29)]),
        **dict.fromkeys([1, 2, 3], []),
        4: [(24 / 42, None, 0, 20)],
        5: [(1.0, 1, 400_000, 400_029)],
    }


def test_shared_template_candidates_are_generated_in_bounded_batches(monkeypatch):
    rng = random.Random(11)
    rule = LeakRule()
    batch_sizes = []
    original_candidates = decontamination._candidates
    items = [f"which of the following is {random_text(rng, 20)}" for _ in range(300)]
    texts = [
        f"{random_text(rng, 10)} which of the following is {random_text(rng, 30)}"
        for _ in range(40)
    ]
    texts[5], texts[9] = (
        f"{random_text(rng, 10)} {items[299]}",
        f"{items[150]} {items[0]}",
    )
    index = decontamination._build_seed_index(pa.array(items), rule)
    index["weight"] = np.ones(len(index["seeds"]), np.int64)

    def spy_candidates(seed_matches, *args):
        batch_sizes.append(seed_matches.shape[1])
        return original_candidates(seed_matches, *args)

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    monkeypatch.setattr(decontamination, "USES_AT_ONCE", 2000)
    actual = zip(
        *decontamination._find_best_alignments(pa.array(texts), index, rule),
        strict=True,
    )
    assert list(actual) == [
        (5, 299, 1.0, 10, 34),
        (9, 0, 1.0, 25, 49),
        (9, 150, 1.0, 0, 24),
    ]
    assert max(batch_sizes) <= 2000 and sum(batch_sizes) >= 3 * len(items) * len(texts)


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_root):
    docs, items = (
        read_sample_rows(data_root / "sf0.01", table)
        for table in ("documents", "benchmark")
    )
    normalized_items = [" ".join(item["text"].split()) for item in items]
    expected = [
        (
            doc["doc_id"],
            any(item in " ".join(doc["text"].split()) for item in normalized_items),
        )
        for doc in docs
    ]
    assert collect_sorted(
        find_benchmark_leaks(spark, str(data_root / "sf0.01")), "doc_id", "contaminated"
    ) == sorted(expected)


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_sorted(
        find_leaks(
            make_documents_df(spark, [(1, "a b c d")]),
            spark.createDataFrame([], ITEM_SCHEMA),
        ),
        "leaks",
    ) == [([],)]
    assert find_leaks(
        make_documents_df(spark, []),
        spark.createDataFrame([(1, "a b c d")], ITEM_SCHEMA),
    ).isEmpty()
