import json

import pytest

from hireledger.cli import main
from tests.support import make_request_body, make_hire, read_json_lines, write_files


def test_load_backup_restore_and_report_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, warehouse_name, *args):
        exit_code = main(
            [command, str(tmp_path / warehouse_name), *map(str, args)], spark
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    files = {
        "departments.csv": ["1,Sales"],
        "jobs.csv": ["1,Analyst"],
        "hired_employees.csv": ["1,Ana,2021-05-01,1,1"],
    }
    landing_dir = write_files(tmp_path / "drop", {**files, "extra.txt": ["Fitter,7"]})
    exit_code, loads = run_cli("migrate", "live", landing_dir)
    assert (exit_code, [load["rows_inserted"] for load in loads]) == (0, [1, 1, 1])

    load_args = (
        "live",
        landing_dir,
        "jobs",
        *"--file-name extra --file-columns job id --insert-columns id job".split(),
    )
    assert [run_cli("load-csv", *load_args)[0] for _ in range(2)] == [0, 1]

    inbox_dir = write_files(
        tmp_path / "inbox",
        {
            "a.json": [make_request_body("hired_employees", make_hire(job_id=7), {})],
            "b.json": ["{"],
        },
    )
    assert run_cli("ingest", "live", inbox_dir) == (
        1,
        [
            {"status": "bad_json", "requests": 1, "inserted": 0, "rejected": 0},
            {"status": "ok", "requests": 1, "inserted": 1, "rejected": 1},
        ],
    )

    exit_code, snapshots = run_cli("backup", "live", tmp_path / "backups")
    assert (exit_code, [snapshot["rows"] for snapshot in snapshots]) == (0, [1, 2, 2])
    assert run_cli("restore-as-of", "copy", tmp_path / "backups", "2000-01-01")[0] == 1
    assert run_cli("restore-as-of", "copy", tmp_path / "backups", "2999-01-01")[0] == 0
    assert (
        run_cli(
            "restore",
            "copy",
            "hired_employees",
            tmp_path / "backups" / snapshots[2]["path"],
            "--renumber",
        )[0]
        == 0
    )

    assert (
        run_cli("report", "copy", "employees-by-quarter", 2021, tmp_path / "report")[0]
        == 0
    )
    assert read_json_lines(tmp_path / "report") == [
        {"department": "Sales", "job": "Analyst", "Q1": 0, "Q2": 1, "Q3": 0, "Q4": 0},
        {"department": "Sales", "job": "Fitter", "Q1": 1, "Q2": 0, "Q3": 0, "Q4": 0},
    ]


def test_invalid_argument_exits_with_usage_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            ["report", str(tmp_path), "employees-hired", "0", str(tmp_path / "report")],
            spark,
        )
    assert "needs a year" in capsys.readouterr().err
