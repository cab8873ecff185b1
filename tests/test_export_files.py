"""Test export file discovery, line numbering and record reconstruction from archived lines."""

import datetime
import gzip
import random

import pytest

from feeledger.ingest.multiline import join_lines
from feeledger.sources.exports import find_uploads, open_lines
from feeledger.sources.settings import session_settings
from tests.support import table, collect_sorted

LINE_COLUMNS = ("upload_id", "line_no", "line_text")


def read_export_lines(spark, export_dir) -> list[tuple]:
    with open_lines(spark, find_uploads(spark, str(export_dir))) as lines:
        return collect_sorted(lines, *LINE_COLUMNS)


def make_archive_df(spark, lines):
    return table(
        spark,
        "ledger_export",
        [
            (upload_id, "2024-01-01", line_no, text)
            for upload_id, line_no, text in lines
        ],
    )


@pytest.mark.parametrize("split_bytes", [700, 10**8])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(3)
    export_dir = tmp_path / "fees +2024 é%20"
    export_dir.mkdir()
    expected = []
    for upload_id, line_count in ((1, 400), (10, 3), (11, 0), (12, 60)):
        texts = [
            rng.choice(["", "a\rb\r", "x" * rng.randint(1, 90), "y" * 2000 * (n == 7)])
            for n in range(line_count)
        ]
        (export_dir / f"{upload_id}.csv").write_bytes(
            "".join(f"{text}\n" for text in texts).encode()
        )
        expected += [
            (upload_id, line_no, text) for line_no, text in enumerate(texts, 1)
        ]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, split_conf):
        assert read_export_lines(spark, export_dir) == expected


def test_reads_compressed_and_multipart_uploads(spark, tmp_path):
    (tmp_path / "fees-5.csv.gz").write_bytes(gzip.compress("\ufeffa\nb".encode()))
    (tmp_path / "6").mkdir()
    (tmp_path / "6" / "xab").write_text("e\n")
    (tmp_path / "6" / "xaa").write_text("c\nd\n")
    (tmp_path / "_notes.txt").write_text("hidden")
    assert read_export_lines(spark, tmp_path) == [
        (5, 1, "a"),
        (5, 2, "b"),
        (6, 1, "c"),
        (6, 2, "d"),
        (6, 3, "e"),
    ]


def test_upload_id_is_inferred_only_from_file_names_with_one_number(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    for name in (
        "july.csv",
        "fees-2024-07.csv",
        "7.csv",
        "2024/fees_007.csv",
        "9" * 19,
    ):
        (tmp_path / name).touch()
    discovered = [
        (upload.upload_id, upload.file_name)
        for upload in find_uploads(spark, str(tmp_path))
    ]
    assert discovered[:2] == [(7, "fees_007.csv"), (7, "7.csv")]
    assert discovered[2:] == [
        (None, "9" * 19),
        (None, "fees-2024-07.csv"),
        (None, "july.csv"),
    ]
    assert [
        upload.upload_id
        for upload in find_uploads(spark, str(tmp_path / "july.csv"), upload_id=42)
    ] == [42]
    with pytest.raises(ValueError, match="5 exports"):
        find_uploads(spark, str(tmp_path), upload_id=42)


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_multiline_records_are_reassembled_across_blocks(spark, block_lines):
    rng = random.Random(block_lines)
    choices = ["a,b", "", " ", '"', 'x,"open', '""', "text\r"] + ["plain"] * 8
    uploads = {
        upload_id: [rng.choice(choices) for _ in range(120)] for upload_id in range(4)
    }
    expected = []
    for upload_id, texts in uploads.items():
        buffer: list[str] = []
        for line_no, text in list(enumerate(texts, 1))[6:]:
            buffer.append(text.removesuffix("\r"))
            record = "\n".join(buffer)
            quotes_balanced = record.count('"') % 2 == 0
            if quotes_balanced or line_no == len(texts):
                expected += (
                    [
                        (
                            upload_id,
                            line_no - len(buffer) + 1,
                            line_no,
                            quotes_balanced,
                            record,
                        )
                    ]
                    if record.strip(" ")
                    else []
                )
                buffer = []
    lines = [
        (upload_id, line_no, text)
        for upload_id, texts in uploads.items()
        for line_no, text in enumerate(texts, 1)
    ]
    records = join_lines(make_archive_df(spark, lines), block_lines=block_lines)
    assert (
        collect_sorted(
            records, "upload_id", "first_line", "last_line", "closed", "text"
        )
        == expected
    )
