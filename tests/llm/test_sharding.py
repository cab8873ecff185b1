import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from feeledger.llm.queries import shard_documents
from feeledger.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from tests.llm.corpus import make_documents_df, read_sample_rows


def assert_balanced_contiguous_shards(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert [(row.shard, row.slot) for row in rows] == expected_slots
    assert np.ptp([counts[shard] for shard in range(num_shards)]) <= 1
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_enable_data_skipping_on_either_column(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, rng.expovariate(1) ** 3, f"site{rng.randrange(100):02}")
        for n in range(3200)
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, size double, site string")
    write_shards(
        assign_hilbert_shards(df, ["size", "site"], 16), str(tmp_path / "shards")
    )
    shards = [
        pq.read_table(shard_dir).to_pandas()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sorted(doc_id for shard in shards for doc_id in shard["doc_id"]) == list(
        range(3200)
    )
    for column, value in (("size", 1.0), ("site", "site35")):
        assert (
            sum(shard[column].min() <= value <= shard[column].max() for shard in shards)
            <= 6
        )


def test_shards_are_balanced_with_nulls_skew_and_duplicates(spark, as_if_large):
    rows = [(7, "same")] * 40 + [
        (None, None),
        (1, ""),
        (2, "é" * 300_000),
        *((n, f"text {n}") for n in range(10, 30)),
    ]
    sharded = assign_hilbert_shards(
        make_documents_df(spark, rows), ["text", "a.b"], 8
    ).collect()
    assert_balanced_contiguous_shards(sharded, 8)
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert {(row.rank, row.row, row["a.b"]) for row in sharded} == {("extra",) * 3}


def test_handles_empty_input(spark):
    assert assign_hilbert_shards(make_documents_df(spark, []), ["text"], 8).isEmpty()


def test_sharding_job_includes_every_document(spark, data_root):
    actual = shard_documents(spark, str(data_root / "sf0.001")).collect()
    assert_balanced_contiguous_shards(actual, 8)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
