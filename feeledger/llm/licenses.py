"""Fuzzy matching of short license notices.

A notice that allows `k` edits is split into `k + 1` seeds, so every match contains at least one exact seed.
A single Aho-Corasick automaton finds all seeds, and fuzzy matching runs only on the text around each hit.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feeledger.llm.support.arrays import sliced_udf
from feeledger.llm.support.frames import text_or_empty


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int = 0


# Well-known license names and phrases. Edit limits are low enough that none can match another license's phrase.
LICENSE_NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
NOTICES = (
    *LICENSE_NAMES,
    Notice("agpl", "gnu affero general public license", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "apache license version 2 0", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "under the bsd license", 1),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "licensed under cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-sa", "licensed under cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("creative-commons", "licensed under cc by", 1),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_NOTICE_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(_NOTICE_MATCH_TYPE)}
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add `n_words` and `notices`, the list of whole-word matches within each notice's maximum edit distance.

    Text is normalized by lowercasing A-Z and separating words with single spaces. Each match has the
    notice's `label` and `phrase`, the number of `edits`, the index of its first `word`, and `start` and
    `end` character offsets in the original text. Positions are zero-based. Overlapping matches of the
    same notice are resolved by fewest edits, then earliest start, then shortest length.

    Null or empty text has no words and no notices. Each row is scanned in full and independently.
    """
    matcher = _NoticeMatcher(notices)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.scan(text) for text in texts.cast(pa.large_binary()).to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    scanned = docs.withColumn(
        "notices", sliced_udf(scan, _SCAN_RESULT_TYPE)(text_or_empty())
    )
    return scanned.withColumns(
        {"n_words": col("notices.n_words"), "notices": col("notices.notices")}
    )


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = [
            Notice(
                label,
                b" ".join(_split_normalized_words(phrase.encode())).decode(),
                edits,
            )
            for label, phrase, edits in notices
        ]
        if not notices or any(
            not 0 <= 2 * edits < len(phrase) for _, phrase, edits in self.notices
        ):
            raise ValueError(
                "give at least one notice, each more than twice as long as its edits"
            )
        self.patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self.notices
        ]
        seed_index = defaultdict(list)
        for notice_index, (_, phrase, max_edits) in enumerate(self.notices):
            seed_offsets = [
                len(phrase) * part // (max_edits + 1) for part in range(max_edits + 2)
            ]
            for start, end in zip(seed_offsets, seed_offsets[1:], strict=False):
                seed_index[phrase[start:end]].append((notice_index, end))
        self.seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self.seeds.add_word(seed, postings)
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> dict:
        words = _split_normalized_words(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        candidate_starts = defaultdict(set)
        for last_char_index, postings in self.seeds.iter(normalized):
            for notice_index, seed_end in postings:
                candidate_starts[notice_index].add(last_char_index + 1 - seed_end)
        matches = sorted(
            match
            for notice_index, starts in candidate_starts.items()
            for match in self._verified(normalized, notice_index, starts)
        )
        return {
            "n_words": len(words),
            "notices": (
                list(self._reported(text, normalized, matches)) if matches else []
            ),
        }

    def _verified(
        self, normalized: str, notice_index: int, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the best non-overlapping matches for one notice as (start, end, notice_index, edits)."""
        _, phrase, max_edits = self.notices[notice_index]

        def find_nearby_spaces(position: int) -> list[int]:
            return [
                i
                for i in range(max(position - max_edits, 0), position + max_edits + 1)
                if normalized.startswith(" ", i)
            ]

        patterns = self.patterns[notice_index]
        matches = []
        for start in {
            space + 1
            for candidate in candidate_starts
            for space in find_nearby_spaces(candidate - 1)
        }:
            for end in find_nearby_spaces(start + len(phrase)):
                substring = normalized[start:end]
                if patterns[-1].fullmatch(substring):
                    edits = next(
                        edits
                        for edits, pattern in enumerate(patterns)
                        if pattern.fullmatch(substring)
                    )
                    matches.append((edits, start, end))
        covered_positions: set[int] = set()
        for edits, start, end in sorted(matches):
            if covered_positions.isdisjoint(range(start, end)):
                covered_positions.update(range(start, end))
                yield start, end, notice_index, edits

    def _reported(
        self, text: bytes, normalized: str, matches: list[tuple[int, int, int, int]]
    ) -> Iterator[dict]:
        """Map matches in the normalized text back to original text offsets. `matches` must be sorted by start."""
        words_needed = normalized.count(" ", 0, max(end for _, end, _, _ in matches))
        spans = [
            word.span() for word in islice(_WORD.finditer(text.decode()), words_needed)
        ]
        word_index, cursor = 0, 1
        for start, end, notice_index, edits in matches:
            word_index = word_index + normalized.count(" ", cursor, start)
            cursor = start
            label, phrase, _ = self.notices[notice_index]
            first_span = spans[word_index]
            last_span = spans[word_index + normalized.count(" ", start, end)]
            yield {
                "label": label,
                "phrase": phrase,
                "edits": edits,
                "word": word_index,
                "start": first_span[0],
                "end": last_span[1],
            }
