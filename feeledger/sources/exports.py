"""Discover export files and read them in parallel as numbered physical lines.

An upload is either a single file with any name, or a directory containing one file split into volumes.
Volumes are ordered by name; a volume under `first_line=N` starts at line N. Whether a directory is a
single upload depends only on its own name and entries, so discovery gives the same result from any path.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    transform,
    url_decode,
)

from feeledger.operators.joins import lookup_join
from feeledger.sources.filesystem import Location
from feeledger.sources.scratch import materialize
from feeledger.sources.settings import session_settings

# Optional text prefix, a single number, then optional extensions. A dash after a word is a separator, not a minus sign.
_UPLOAD_NAME_PATTERN = re.compile(
    r"(?:[^0-9]*[^0-9-][-_=]?)??(-?[0-9]{1,19})(?:\.[A-Za-z][A-Za-z0-9]*)*"
)
# Volume names used by archives, Spark and file splitters. Letter-only names apply only in a numbered directory.
_VOLUME_FOLDER_PATTERN = re.compile(r"first_line=-?[0-9]+")
_SPARK_VOLUME_PATTERN = re.compile(r"part-[0-9]{5}.*")
_LETTERED_VOLUME_PATTERN = re.compile(r"x?[a-z]{1,2}(?:\.gz)?|.+\.[0-9]{3}")
_GLOB_CHARACTER_PATTERN = re.compile(r"[][{}*?\\]")
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_KEY = ("file_path", "file_block_start")


@dataclass(frozen=True)
class Upload:
    """An export's ID, path and size in bytes. Later uploads have higher IDs.

    Before import, the ID is only the one parsed from the name, if any, unless set explicitly (`dictated`).
    """

    upload_id: int | None
    path: str
    length: int
    dictated: bool = False

    @property
    def file_name(self) -> str:
        return self.path.rpartition("/")[2]


def find_uploads(
    spark: SparkSession, path: str, upload_id: int | None = None
) -> list[Upload]:
    """Find the uploads under a directory, or the single upload that `path` points to or is a volume of.

    `upload_id` sets the ID explicitly and requires exactly one upload.
    """
    location = Location(spark, str(path)).absolute()
    if not location.exists():
        raise FileNotFoundError(f"there is no file or folder {location.path}")
    while (parent := location.parent) != location and _contains_only_volumes(
        parent, [location]
    ):
        if not _contains_only_volumes(parent, parent.children()):
            break
        location = parent
    upload_locations = list(_iter_upload_locations(location))
    if upload_id is None:
        return deduplicate_and_sort_uploads(
            [
                Upload(_parse_upload_id(loc.name), loc.path, loc.size())
                for loc in upload_locations
            ]
        )
    if len(upload_locations) != 1:
        raise ValueError(
            f"one upload number cannot stand for the {len(upload_locations)} exports in {location.path}"
        )
    return [
        Upload(
            upload_id,
            upload_locations[0].path,
            upload_locations[0].size(),
            dictated=True,
        )
    ]


def deduplicate_and_sort_uploads(uploads: Sequence[Upload]) -> list[Upload]:
    """Return distinct uploads sorted by ID and then path, with missing IDs last."""
    return sorted(
        set(uploads),
        key=lambda upload: (upload.upload_id is None, upload.upload_id, upload.path),
    )


def _parse_upload_id(name: str) -> int | None:
    match = _UPLOAD_NAME_PATTERN.fullmatch(name)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def _contains_only_volumes(directory: Location, entries: Sequence[Location]) -> bool:
    has_upload_id = _parse_upload_id(directory.name) is not None

    def is_volume(entry: Location) -> bool:
        has_volume_name = _SPARK_VOLUME_PATTERN.fullmatch(entry.name) or (
            has_upload_id and _LETTERED_VOLUME_PATTERN.fullmatch(entry.name)
        )
        return any(
            map(_VOLUME_FOLDER_PATTERN.fullmatch, (entry.name, directory.name))
        ) or bool(has_volume_name and entry.is_file())

    return bool(entries) and all(map(is_volume, entries))


def _iter_upload_locations(location: Location) -> Iterator[Location]:
    if location.is_file() or _contains_only_volumes(
        location, entries := location.children()
    ):
        yield location
    else:
        for entry in entries:
            yield from _iter_upload_locations(entry)


@contextmanager
def open_lines(spark: SparkSession, uploads: Sequence[Upload]) -> Iterator[DataFrame]:
    """Yield a DataFrame of `upload_id`, `uploaded_at`, `line_no` and `line_text`, valid only inside the block.

    Large files are read in parallel without shuffling their text: the first scan counts the lines in
    each split, giving the second scan its line offsets. Both scans must use identical splits, so the
    block pins the split size, which otherwise depends on the number of active executors.
    """
    split_count = (
        spark.conf.get(_SPLIT_COUNT_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_SPLIT_COUNT_SETTING: str(split_count)}):
        yield _read_numbered_lines(spark, uploads)


def _read_numbered_lines(spark: SparkSession, uploads: Sequence[Upload]) -> DataFrame:
    escaped_paths = [
        _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", upload.path) for upload in uploads
    ]
    raw_df = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    lines_df = raw_df.select(
        *[col(f"_metadata.{name}").alias(name) for name in _SPLIT_KEY],
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("uploaded_at"),
        col("value").alias("line_text"),
    ).withColumn("position", monotonically_increasing_id())
    first_line = regexp_extract(
        "file_path", r"/first_line=(-?[0-9]+)/[^/]*$", 1
    ).try_cast("bigint")
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .withColumns(
            {
                "upload_id": _resolve_upload_id(uploads),
                "first_line": coalesce(first_line, lit(1)),
            }
        )
    )
    split_window = Window.partitionBy("upload_id", "first_line").orderBy(*_SPLIT_KEY)
    start_line = col("first_line") + F.sum("lines").over(split_window) - col("lines")
    offsets_df = splits_df.select(
        *_SPLIT_KEY, "upload_id", (start_line - col("first_position")).alias("offset")
    )
    return lookup_join(
        lines_df, materialize(offsets_df, "splits"), _SPLIT_KEY, "inner"
    ).select(
        "upload_id",
        "uploaded_at",
        (col("position") + col("offset")).alias("line_no"),
        "line_text",
    )


def _resolve_upload_id(uploads: Sequence[Upload]) -> Column:
    """Map the `file_path` URI to its upload ID by path prefix."""
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    path = concat(regexp_replace(decoded_path, "^([^:]+):///", "$1:/"), lit("/"))
    prefixes = lit([f"{upload.path}/" for upload in uploads])
    upload_ids = lit([upload.upload_id for upload in uploads]).cast("array<bigint>")
    position = array_position(
        transform(prefixes, lambda prefix: path.startswith(prefix)), True
    )
    return element_at(upload_ids, position.cast("int"))
