"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import connected_components

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "block",
    "group",
    "member",
    "size",
    "length",
    "line",
    "version",
    "score",
    "kept",
    "a.b",
)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, count, vocab_size))


def apply_random_edits(rng: random.Random, items, num_edits: int, choices) -> list:
    """Return a copy of `items` with `num_edits` random substitutions, insertions and deletions."""
    items = list(items)
    for _ in range(num_edits):
        pos = rng.randrange(len(items) + 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        items[pos : pos + num_removed] = [rng.choice(choices)] * num_added
    return items


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, adding columns that conflict with internal names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def read_sample_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def get_component_ids(nodes, edges) -> dict:
    return {
        node: min(component)
        for node, component in connected_components(nodes, edges).items()
    }


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
