import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feeledger.llm.quality import fit_quality_model, score_quality, compute_term_weights
from feeledger.llm.queries import score_documents
from tests.llm.corpus import make_documents_df, random_text, read_sample_rows
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id bigint, quality int"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_leakage(
    spark, scalable_plans, data_root, tmp_path
):
    scores = {
        row.doc_id: row
        for row in score_documents(spark, str(data_root / "sf0.01")).collect()
    }
    labels, docs = (
        read_sample_rows(data_root / "sf0.01", table)
        for table in ("labels", "documents")
    )
    assert all(row.held_out == held_out(doc_id) for doc_id, row in scores.items())
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        class_rows = [
            scores[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= min_recall
        )

    flipped_labels = [
        label | {"quality": label["quality"] ^ held_out(label["doc_id"])}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs_without_metadata = [doc | {"lang": "", "source": ""} for doc in reversed(docs)]
    pq.write_table(
        pa.Table.from_pylist(docs_without_metadata), tmp_path / "documents.parquet"
    )
    assert {
        row.doc_id: row for row in score_documents(spark, str(tmp_path)).collect()
    } == scores


def test_knn_scores_match_brute_force_on_edge_cases(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            (
                random_text(rng, 30)
                if n % 2
                else random_text(rng, 30).upper().replace(" ", "!! ", n // 3)
            ),
        )
        for n in range(80)
    ]
    rows += [
        (80, None),
        (81, " \n"),
        (None, "no id"),
        rows[1],
        rows[1],
        (82, random_text(rng, 500_000)),
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(82)] + [(82, None), (None, 1)], LABEL_SCHEMA
    )
    model = fit_quality_model(
        make_documents_df(spark, rows), labels_df, max_examples=50
    )
    assert len(model.labels) == 50
    scored = score_quality(
        make_documents_df(spark, rows), model, neighbours=7
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        vector = compute_term_weights(pa.array([row.text or ""]))[0] @ model.basis
        nearest = np.argsort(-(model.vectors @ vector))[:7]
        weights = (model.vectors[nearest] @ vector) ** 16
        expected = (
            np.average(model.labels[nearest], weights=weights)
            if vector.any()
            else model.prior
        )
        assert row.score == pytest.approx(expected)


def test_term_weights_include_end_of_long_text():
    prefix = random_text(random.Random(3), 50_000)
    prefix_weights, extended_weights = compute_term_weights(
        pa.array([prefix, prefix + " ###"])
    )
    assert not np.array_equal(prefix_weights, extended_weights)


def test_handles_empty_labels_and_documents(spark):
    model = fit_quality_model(
        make_documents_df(spark, [(1, "text")]), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_sorted(
        score_quality(make_documents_df(spark, [(1, "text"), (2, None)]), model),
        "score",
    ) == [(0.5,), (0.5,)]
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
