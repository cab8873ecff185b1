import random
import re
import time
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
)

from feeledger.llm import line_dedup, line_segments
from feeledger.llm.line_dedup import remove_repeated_lines, similar_lines
from feeledger.llm.line_segments import EditTolerance
from feeledger.llm.queries import deduplicate_lines
from feeledger.operators.joins import BROADCAST_LIMIT_SETTING
from feeledger.sources.settings import session_settings
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    levenshtein,
    random_text,
    words,
)
from tests.support import assert_same_rows, get_physical_plan


@cache
def distance(one: str, other: str) -> int:
    """Return the Levenshtein distance, guaranteed exact only for distances up to 3."""
    return (
        0
        if one == other
        else levenshtein(one, other) if abs(len(one) - len(other)) <= 3 else 4
    )


def make_synthetic_lines() -> list[str]:
    rng = random.Random(13)
    lines = ["", " \r", "short", "short", "shirt"] * 3
    for length, copies in [(30, 90), (10, 25), (11, 25), (45, 20), (70, 8)]:
        base = rng.choices("abcé語😀 ", k=length)
        lines += [
            "".join(apply_random_edits(rng, base, rng.randrange(5), "abxé😀"))
            for _ in range(copies)
        ]
    lines += [f"Posted by user {rng.randrange(10**5)}" for _ in range(60)]
    rng.shuffle(lines)
    return lines


def brute_force_dedup(rows, max_edits, min_length):
    valid_docs = [
        (doc_id, text) for doc_id, text in rows if doc_id is not None and text
    ]
    indexed_lines = [
        ((doc_id, n), line)
        for doc_id, text in valid_docs
        for n, line in enumerate(text.split("\n"))
    ]

    def is_duplicate(position, line):
        earlier_lines = [
            other
            for other_position, other in indexed_lines
            if other_position < position
        ]
        return any(
            distance(line, other)
            <= max_edits * (min(len(line), len(other)) >= min_length)
            for other in earlier_lines
        )

    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        eligible = [
            n for n, line in enumerate(lines) if doc_id is not None and line.strip()
        ]
        removed = [n for n in eligible if is_duplicate((doc_id, n), lines[n])]
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(lines), removed


def test_dedup_matches_brute_force_without_python_tasks(
    spark, as_if_large, monkeypatch, tmp_path
):
    lines = make_synthetic_lines()
    rows = [(10 - n, "\n".join(lines[n::40])) for n in range(40)]
    rows += [
        (20, None),
        (21, ""),
        (None, rows[0][1]),
        *[(22, "twice\n\ntwice\n")] * 2,
        (22, "other\nshort"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(line_dedup, "CROWD", 5)
    monkeypatch.setattr(line_dedup, "FIRST_WAVE", 1)

    result_df = remove_repeated_lines(
        spark.read.parquet(str(tmp_path / "documents")), min_length=10
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "removed_lines").collect(),
        brute_force_dedup(rows, 2, 10),
    )
    assert not re.findall(
        "Python|Pandas|Arrow|RDD", "".join([*plans, get_physical_plan(result_df)])
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, as_if_large, monkeypatch
):
    size = 3000
    pair_counts = []
    original_candidates = line_dedup._candidates

    def spy_candidates(*args):
        pairs_df = original_candidates(*args)
        pair_counts.append(pairs_df.select("line_id", "earlier_id").distinct().count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "_candidates", spy_candidates)
    monkeypatch.setattr(line_dedup, "FIRST_WAVE", 4)
    rows = [(n, f"All rights are reserved by {chr(0x4E00 + n)}") for n in range(size)]
    deduplicated_df = (
        remove_repeated_lines(make_documents_df(spark, rows))
        .where(col("text") != "")
        .select("doc_id", "text")
    )
    assert deduplicated_df.collect() == rows[:1]
    assert len(pair_counts) == 1 and pair_counts[0] < 6 * size


def test_similarity_join_matches_brute_force(spark):
    lines = [line for line in dict.fromkeys(make_synthetic_lines()) if len(line) >= 8]
    expected = [
        (left, right, edits)
        for left, right in combinations(lines, 2)
        if (edits := distance(right, left)) <= 3
    ]
    assert_same_rows(
        similar_lines(
            make_documents_df(spark, enumerate(make_synthetic_lines())), 3, 8
        ).collect(),
        expected,
    )


def test_handles_long_lines_and_large_line_counts(spark):
    line = "".join(random.Random(14).choices("abcdefgh ", k=200_000))
    rows = [
        (1, line),
        (2, "X" + line[:-1]),
        (3, f"X{line[1:99_000]}X{line[99_000:]}X"),
        (4, "again\n" * 50_000),
    ]
    actual = (
        remove_repeated_lines(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert dict(actual) == dict(rows) | {2: "", 4: "again\n"}


def test_removes_near_duplicate_paragraphs(spark, tmp_path):
    # The paragraphs and their edited copies are synthetic test data.
    rng = random.Random(16)
    short_words = words(rng, 90)
    long_words = words(rng, 4000)
    unique_text = random_text(rng, 90)
    rows = [
        (1, f"{' '.join(short_words)}\n{' '.join(long_words)}"),
        (
            2,
            f"{' '.join([*short_words[:40], 'changed', *short_words[41:]])}\n{unique_text}",
        ),
        (
            3,
            " ".join(
                word if n % 30 else "changed" for n, word in enumerate(long_words)
            ),
        ),
        (
            4,
            " ".join(
                word if n % 9 else "changed" for n, word in enumerate(short_words)
            ),
        ),
    ]
    make_documents_df(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = deduplicate_lines(spark, str(tmp_path)).select("doc_id", "text").collect()
    assert dict(actual) == dict(rows) | {2: unique_text, 3: ""}


def test_length_proportional_edit_threshold_matches_brute_force(spark, monkeypatch):
    # Synthetic lines of varying length, each with copies just within and just beyond its edit threshold.
    rng, lines = random.Random(17), []
    for length in [
        *range(55, 140, 2),
        60,
        80,
        90,
        200,
        202,
        203,
        303,
        304,
        456,
        460,
        700,
    ]:
        base, max_edits = "".join(rng.choices("abcé語😀 ", k=length)), length // 20
        lines += [
            base,
            base[max_edits:],
            base[:-max_edits],
            base[max_edits + 1 :],
            "x" * max_edits + base,
            "x" * (max_edits + 1) + base,
        ]
        for replacement in ("", "x", r"x\2"):
            lines.append(
                re.sub(
                    f"(.{{{length // (max_edits + 1) - 1}}})(.)",
                    rf"\1{replacement}",
                    base,
                    count=max_edits,
                )
            )
        lines += [
            "".join(apply_random_edits(rng, base, max_edits + extra_edits, "abxé😀"))
            for extra_edits in (0, 1)
        ]
    lines = list(dict.fromkeys(rng.sample(lines, len(lines))))
    docs_df = make_documents_df(spark, enumerate(lines))
    texts_df = docs_df.select("doc_id", "text")
    pairs_df = texts_df.toDF("a", "earlier").join(
        texts_df.toDF("b", "later"), col("a") < col("b")
    )
    candidates_df = pairs_df.where(
        F.abs(F.length("earlier") - F.length("later")) <= F.length("later") / 10
    )
    pair_distances = candidates_df.select(
        "earlier", "later", F.levenshtein("earlier", "later")
    ).collect()
    expected = [
        row
        for row in pair_distances
        if row[2] <= max(2, len(row[0]) // 20, len(row[1]) // 20)
    ]
    monkeypatch.setattr(line_dedup, "BATCH_SEGMENTS", 3000)
    assert_same_rows(similar_lines(docs_df, edit_percent=5).collect(), expected)


def make_entries_df(spark, lines):
    docs_df = make_documents_df(spark, enumerate(lines)).withColumn("version", lit(0))
    return line_dedup._entries(
        line_dedup._deduplicate_exact_lines(line_dedup._explode_lines(docs_df)),
        EditTolerance(2, 5),
        20,
    )


def test_indexes_similar_lines_once_and_ignores_common_phrases(spark):
    # Synthetic lines: many with a common prefix, one that repeats itself, and a paragraph with its edited copy.
    rng = random.Random(18)
    lines = [
        "On the other hand, " + "".join(rng.choices("abcdefgh ", k=400))
        for _ in range(200)
    ]
    paragraph = random_text(rng, 400)
    lines += ["buy now " * 3000, paragraph, f"{paragraph[:900]}#{paragraph[901:]}"]
    assert [row.length for row in make_entries_df(spark, lines).collect()] == [
        len(paragraph)
    ] * 2


def test_rematerializes_text_only_for_verified_pairs(spark, monkeypatch):
    # Synthetic lines that share a long prefix but differ too much in length to be compared.
    rng = random.Random(19)
    written_counts = []
    original_write = DataFrameWriter.parquet
    prefix = random_text(rng, 30)
    lines = [
        prefix + "".join(rng.choices("abcdefgh ", k=int(1000 * 1.1**n)))
        for n in range(20)
    ]

    def spy_write(writer, path):
        original_write(writer, path)
        if "line" in writer._df.columns:
            written_counts.append(
                spark.read.schema(writer._df.schema).parquet(path).count()
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    pairs_df = similar_lines(
        make_documents_df(spark, enumerate([*lines, lines[0] + "!"])), edit_percent=5
    )
    assert pairs_df.collect() == [(lines[0], lines[0] + "!", 1)] and written_counts == [
        21,
        2,
    ]


def test_filters_and_large_lookups_avoid_subqueries_and_broadcasts(spark, monkeypatch):
    # Synthetic lines, each with three copies that preserve its segment offsets and one that shifts them all.
    rng = random.Random(20)
    plans = []
    original_write = DataFrameWriter.parquet
    bases = [
        "".join(rng.choices("abcdé語😀 ", k=rng.randrange(205, 290))) for _ in range(40)
    ]
    groups = [
        [base, base + "x", base + "y", base + "z", "##" + base][n % 4 :]
        for n, base in enumerate(bases)
    ]

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 100, raising=False)
    monkeypatch.setattr(line_segments, "PART_SEGMENTS", 300, raising=False)
    monkeypatch.setattr(line_segments, "TASK_SEGMENTS", 100, raising=False)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = similar_lines(
            make_documents_df(spark, enumerate(sum(groups, []))), edit_percent=5
        )
    expected = [pair for group in groups for pair in combinations(group, 2)]
    assert_same_rows(pairs_df.select("earlier", "later").collect(), expected)
    assert not re.findall("Subquery|Broadcast", "".join(plans))


def make_edited_paragraphs(rng: random.Random, copies: int, size: int) -> list[str]:
    """Generate edited copies of a random paragraph, only some within the edit threshold of another copy."""
    paragraph = words(rng, size)
    return [
        " ".join(apply_random_edits(rng, paragraph, rng.randrange(1, 6), words(rng, 9)))
        for _ in range(copies)
    ]


def assert_dedup_matches_brute_force(spark, lines):
    docs_df = make_documents_df(spark, enumerate(lines))
    texts_df = docs_df.select("doc_id", "text")
    pairs_df = texts_df.toDF("a", "earlier").join(
        texts_df.toDF("b", "later"), col("a") < col("b")
    )
    max_edits = greatest(F.length("earlier") / 20, F.length("later") / 20, lit(2)).cast(
        "int"
    )
    similar_df = pairs_df.where(
        call_function("levenshtein", "earlier", "later", max_edits) >= 0
    )
    expected = similar_df.select("b").distinct().collect()
    removed_df = remove_repeated_lines(docs_df, edit_percent=5).where(col("text") == "")
    assert_same_rows(removed_df.select("doc_id").collect(), expected)
    assert 0.1 * len(lines) < len(expected) < 0.9 * len(lines)


def test_near_duplicate_paragraphs_are_not_paired_on_every_shared_key(
    spark, monkeypatch
):
    pair_counts = []
    original_candidates = line_dedup._candidates

    def spy_candidates(*args):
        pairs_df = original_candidates(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "_candidates", spy_candidates)
    lines = make_edited_paragraphs(random.Random(23), copies=200, size=60)
    assert_dedup_matches_brute_force(spark, lines)
    assert sum(pair_counts) < len(lines)


def test_filter_by_line_ids_uses_broadcast_bitmap(spark):
    lines_df = spark.range(0, 20_000, numPartitions=3).select(
        monotonically_increasing_id().alias("line_id")
    )
    selected_df = lines_df.where(col("line_id") % 3 == 0)
    with session_settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result_df = line_dedup._filter_by_line_ids(
            lines_df, selected_df.union(selected_df)
        )
        assert "BroadcastHashJoin" in get_physical_plan(result_df)
        assert_same_rows(result_df.collect(), selected_df.collect())


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()
