"""End-to-end CLI tests, from warehouse initialization to ledger check totals."""

import pytest

from feeledger.cli import main
from feeledger.plans.catalog import JOBS
from feeledger.schemas import TABLE_SCHEMAS
from feeledger.sources.database import create_embedded_database
from feeledger.sources.tables import read_table
from tests.sample_exports import LEDGER_FILE
from tests.support import collect_sorted


def test_init_import_and_check(spark, lookups_dir, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    export_path = tmp_path / "april.csv"
    output_dir = str(tmp_path / "checks")
    export_path.write_text(LEDGER_FILE)
    main(["init", lookups_dir, root])
    for expected_summary in ("1 imported, 0 skipped", "0 imported, 1 skipped"):
        main(["import", str(export_path), root, "--upload-id", "4"])
        assert expected_summary in capsys.readouterr().out
    main(["run", "posted_check_totals", root, "--output", output_dir])
    assert collect_sorted(spark.read.parquet(output_dir)) == [(1380, 62, 200)]
    main(["read", "ledger_quarantine", root])
    assert "too short" in capsys.readouterr().out


def test_tables_round_trip_through_database(spark, messy_dir, lookups_dir, tmp_path):
    url = create_embedded_database(spark, str(tmp_path)).url
    root = str(tmp_path / "warehouse")
    for name in TABLE_SCHEMAS:
        main(
            [
                "read",
                name,
                messy_dir,
                "--database",
                url,
                name.replace("fee_modules", "mods"),
            ]
        )
    modules_subquery = (
        '(SELECT CAST("moduleid" AS SMALLINT) AS ModuleID, "module_name" FROM mods) m'
    )
    main(
        [
            "init",
            url,
            root,
            "--with-ledgers",
            "--source",
            "fee_modules",
            modules_subquery,
        ]
    )
    for name in TABLE_SCHEMAS:
        copied = read_table(spark, root, name)
        original = read_table(spark, messy_dir, name)
        assert copied.dtypes == original.dtypes and collect_sorted(
            copied
        ) == collect_sorted(original)

    for source, expected_dir in ((lookups_dir, lookups_dir), (url, messy_dir)):
        main(
            [
                "init",
                source,
                root,
                "--refresh-lookups",
                "--source",
                "fee_modules",
                modules_subquery,
            ]
        )
        assert collect_sorted(read_table(spark, root, "branches")) == collect_sorted(
            read_table(spark, expected_dir, "branches")
        )
        assert collect_sorted(read_table(spark, root, "feetypes")) == collect_sorted(
            read_table(spark, messy_dir, "feetypes")
        )


def test_jobs_command_lists_one_job_per_line(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    "command", [["run", "nonesuch"], ["status"], ["import", "nonesuch"]]
)
def test_invalid_arguments_exit_with_error_message(spark, tmp_path, capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, str(tmp_path)])
    assert exc_info.value.code and "there is no" in capsys.readouterr().err
