"""Test that misspelt names are corrected and similar but distinct names are left unchanged."""

from feeledger.audits.totals import reconcile
from feeledger.maintenance.names import (
    apply_corrections,
    correct_branches,
    propose_corrections,
)
from feeledger.sources.scratch import materialize
from feeledger.sources.tables import read_staging, read_table
from tests.support import make_staging_line, make_staging_df, table, collect_sorted


def test_proposes_corrections_for_typos_case_and_whitespace(spark, as_if_large):
    lines = [
        make_staging_line(f_name="Tuition Fee", admno="A1", branch_name="North Campus")
    ] * 10
    lines += [
        make_staging_line(f_name=head, admno="A2", branch_name=None)
        for head in ("Lab 1", "Lab 1", "Lab 2", "LAB 1", None)
    ]
    lines += [
        make_staging_line(f_name="Tuiion Fee", admno="a1 ", branch_name="nort campus"),
        make_staging_line(branch_name="West Campus"),
    ]
    lines += [make_staging_line(admno=admno) for admno in ("a3", "a3", "A3")]
    branches = table(spark, "branches", [(1, "North Campus")])
    assert collect_sorted(
        propose_corrections(make_staging_df(spark, lines), branches)
    ) == [
        ("admno", "a1 ", "A1", 1),
        ("admno", "a3", "A3", 2),
        ("branch_name", "nort campus", "North Campus", 1),
        ("f_name", "LAB 1", "Lab 1", 1),
        ("f_name", "Tuiion Fee", "Tuition Fee", 1),
    ]


def test_tied_matches_and_differing_numbers_or_labels_are_unresolved(spark):
    branches = table(
        spark,
        "branches",
        enumerate(["Campus A", "Campus B", "Hall 1", "Block II", "Marina", "Maria"]),
    )
    ambiguous_branches = ["Block III", "Campus C", "Hall 2", "Marika"]
    ambiguous_heads = ["Bux Fee", "Exam Fee Sem 7"]
    lines = [
        make_staging_line(f_name=head)
        for head in ("Exam Fee Sem 1", "Bus Fee", "Box Fee")
    ] * 10
    lines += [make_staging_line(branch_name=name) for name in ambiguous_branches] + [
        make_staging_line(f_name=head) for head in ambiguous_heads
    ]
    lines = make_staging_df(spark, lines)
    proposals = materialize(propose_corrections(lines, branches), "corrections")
    assert [row[1:3] for row in collect_sorted(proposals)] == [
        (name, None) for name in ambiguous_branches + ambiguous_heads
    ]
    assert (
        collect_sorted(apply_corrections(lines, proposals))
        == collect_sorted(correct_branches(lines, branches))
        == collect_sorted(lines)
    )


def test_duplicate_or_conflicting_corrections_do_not_duplicate_lines(spark):
    correction_rows = [
        ("admno", "a", "A"),
        ("admno", "a", "A"),
        ("f_name", "a", "One"),
        ("f_name", "a", "Other"),
    ]
    corrections = spark.createDataFrame(
        correction_rows, "column_name string, written string, corrected string"
    )
    lines = make_staging_df(
        spark,
        [
            make_staging_line(admno="a", f_name="a", branch_name="a"),
            make_staging_line(admno=None),
        ],
    )
    corrected = apply_corrections(lines, corrections)
    assert collect_sorted(corrected, "admno", "f_name", "branch_name") == [
        (None, "", ""),
        ("A", "a", "a"),
    ]


def test_corrections_increase_detail_total_and_preserve_staged_total(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    lines = read_staging(spark, sample_dir)
    branches = read_table(spark, sample_dir, "branches")
    corrected = apply_corrections(
        lines, materialize(propose_corrections(lines, branches), "corrections")
    )
    (staged_before, details_before), (staged_after, details_after) = (
        reconcile(df, branches).groupBy().sum("staged_amount", "detail_amount").first()
        for df in (lines, corrected)
    )
    assert staged_after == staged_before and details_after > details_before
