import random
import re

import pytest

from feeledger.llm.licenses import Notice, scan_licenses
from feeledger.llm.queries import find_license_notices
from tests.llm.corpus import make_documents_df, apply_random_edits, levenshtein
from tests.support import assert_same_rows

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# The misspelled notices are synthetic test data.
TEXTS = [
    (
        1,
        "Été. Released under the MIT-License! See the\nAPACHE_license, or the mit licenses.",
    ),
    (2, "the GNU Genral Pubilc License"),
    (3, "We permit license holders to submit. Under the BSD License."),
    (4, None),
    (5, ""),
    (None, "mit license mit license"),
    (6, "mit license"),
    (7, "word " * 500_000 + "general public license. All rihgts reserved"),
    (8, "apache license"),
    (8, "apache license"),
]


def summarize_exact_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for name, label in LICENSE_NAMES.items()
        for pos, word in enumerate(words)
        if name.startswith(word)
        and " ".join(words[pos : pos + name.count(" ") + 1]) == name
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_job_counts_exact_matches_and_labels_fuzzy_matches(spark, tmp_path):
    make_documents_df(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    actual = find_license_notices(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in actual], [summarize_exact_matches(*row) for row in TEXTS]
    )
    by_id = {row.doc_id: row for row in actual}
    assert [by_id[n].labels for n in (1, 2, 3, 4, 7)] == [
        "apache,mit",
        "gpl",
        "bsd",
        "",
        "all-rights-reserved,gpl",
    ]
    assert by_id[4].score == 0 < by_id[2].score < by_id[1].score == 1


def test_span_offsets_refer_to_original_text(spark):
    (row,) = scan_licenses(make_documents_df(spark, TEXTS[:1])).collect()
    spans = [row.text[notice.start : notice.end] for notice in row.notices]
    assert spans == ["under the MIT-License", "MIT-License", "APACHE_license"]


@pytest.mark.parametrize("max_edits", [1, 3])
def test_seeded_search_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    phrase = "free to use and share"
    texts = [
        "so " * (n % 3)
        + "".join(apply_random_edits(rng, phrase, n % 6, "aers "))
        + " it" * (n % 2)
        for n in range(400)
    ]
    for row in scan_licenses(
        make_documents_df(spark, enumerate(texts)), [Notice("free", phrase, max_edits)]
    ).collect():
        words = row.text.split()
        spans = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_distance = min(levenshtein(span, phrase) for span in spans)
        assert [notice.edits for notice in row.notices] == (
            [min_distance] if min_distance <= max_edits else []
        )


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
