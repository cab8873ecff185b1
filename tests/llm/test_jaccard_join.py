import random
from fractions import Fraction
from itertools import combinations

import pytest

from feeledger.llm import jaccard_join
from feeledger.llm.jaccard_join import (
    SimilarityConfig,
    group_near_duplicate_documents,
    compute_signatures,
    similar_pairs,
)
from feeledger.llm.queries import find_shingle_duplicates
from feeledger.llm.support import census
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_text,
    read_sample_rows,
    get_component_ids,
    words,
)
from tests.support import assert_same_rows


def shingle_set(text, n):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n, 0) + 1) if tokens
    )


def links(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if overlap and (
            jaccard := Fraction(overlap, len(left) + len(right) - overlap)
        ) >= Fraction(str(threshold)):
            yield min(left_id, right_id), max(left_id, right_id), float(jaccard)


def brute_force_dedup(rows, n, threshold):
    shingle_sets = [(doc_id, shingle_set(text, n)) for doc_id, text in rows]
    component_ids = get_component_ids(
        {doc_id for doc_id, _ in shingle_sets},
        [edge[:2] for edge in links(shingle_sets, threshold)],
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def make_similar_texts() -> list[str]:
    rng, texts = random.Random(5), []
    for size, copies in [
        (100, 150),
        (60, 30),
        (12, 20),
        (300, 10),
        (5, 6),
        (20_000, 2),
    ]:
        base = words(rng, size, 300)
        texts += [
            " ".join(apply_random_edits(rng, base, rng.randrange(6), base))
            for _ in range(copies)
        ]
    chain = words(rng, 200)
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 140, 4)]
    texts += [random_text(rng, 40, 4) for _ in range(60)]
    texts += [
        "One two",
        " one\tTWO\n",
        "Été",
        "été",
        "a b c",
        "a b c",
        "",
        " ",
        None,
        None,
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_blocks(as_if_large, monkeypatch):
    monkeypatch.setattr(census, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(census, "KEYS_PER_BUCKET", 20_000)
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 30)


def test_groups_match_brute_force(spark, small_blocks):
    rows = [
        *enumerate(make_similar_texts()),
        (None, "one two"),
        (900, "twice the same row"),
        (900, "twice the same row"),
    ]
    result_df = group_near_duplicate_documents(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.8, class_limits=(3, 20))
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(rows, 3, 0.8))


def test_pairs_match_brute_force(spark, small_blocks):
    rows = list(enumerate(make_similar_texts()))
    canonical_ids = {}
    exact_duplicates = []
    for doc_id, text in rows:
        if (shingles := shingle_set(text, 5)) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            exact_duplicates.append((canonical_ids[shingles], doc_id, 1.0))
    expected = [
        *links([(doc_id, shingles) for shingles, doc_id in canonical_ids.items()], 0.8),
        *exact_duplicates,
    ]
    assert_same_rows(similar_pairs(make_documents_df(spark, rows)).collect(), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_sets_at_threshold_share_a_signature_within_both_size_limits(threshold):
    rng = random.Random(6)
    config = SimilarityConfig(threshold=threshold)
    for _ in range(400):
        union = [rng.getrandbits(63) for _ in range(rng.randint(1, 140))]
        arities = rng.choices(
            [1, 2, 3], [rng.random() ** 4, rng.random(), 1], k=len(union)
        )
        arity_by_shingle = dict(zip(union, sorted(arities), strict=True))
        diff_size = int(len(union) * (1 - config.ratio))
        symmetric_diff = rng.sample(
            union[: rng.randint(diff_size, len(union))], diff_size
        )
        split = rng.randint(0, diff_size)
        shingle_sets = [
            [shingle for shingle in union if shingle not in excluded]
            for excluded in (symmetric_diff[:split], symmetric_diff[split:])
        ]
        left, right = (
            compute_signatures(
                shingles,
                [arity_by_shingle[shingle] for shingle in shingles],
                len(shingles),
                config,
            )
            for shingles in shingle_sets
        )
        assert any(
            left[key] >= len(shingle_sets[1]) and right[key] >= len(shingle_sets[0])
            for key in left.keys() & right.keys()
        )


def test_common_shingles_are_only_indexed_in_combinations():
    rng = random.Random(7)
    shingles = [rng.getrandbits(63) for _ in range(10_000)]
    signatures = compute_signatures(
        shingles, [1] * 5 + [3] * 9995, 10_000, SimilarityConfig(threshold=0.9)
    )
    assert signatures.keys() & set(shingles) == set(shingles[:5])
    assert 1000 < len(signatures) < 10_000


def test_job_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    ]
    assert_same_rows(
        find_shingle_duplicates(spark, str(data_root / "sf0.001")).collect(),
        brute_force_dedup(rows, 3, 0.9),
    )


def test_handles_empty_input(spark):
    assert group_near_duplicate_documents(make_documents_df(spark, [])).isEmpty()
