import gzip
import os
import random
import re
from dataclasses import replace

import pytest

from hireledger import HIRES
from hireledger.plans.csv_loads import duckdb_sql, migration, overlap, queries
from hireledger.plans.csv_loads.merging import quarantine_table_name, upsert_csv
from hireledger.plans.csv_loads.overlap import find_overlapping_files
from hireledger.plans.csv_loads.queries import HIRE_LOAD_WITH_IDS
from hireledger.plans.csv_loads.records import STANDARD_LOADS, CsvLoad, scan_csv
from hireledger.sources.csv_files import CsvFolder
from hireledger.streaming.intake import load_csv_stream
from tests.support import (
    read_json_lines,
    make_landed_csv,
    rows,
    sorted_rows,
    sql_rows,
    store_hires,
    write_files,
)


def make_hire_line(source_id, name="Ana", department_id=1):
    return f"{source_id},{name},2021-01-15,{department_id},1"


def test_scan_csv_handles_unusual_paths_and_encodings(spark, tmp_path):
    files = {
        "dépôt+50%/north yard/k=v/Jobs.csv": "﻿1,Café\r\n\r\n3,\r\n".encode(),
        "packed/jobs.csv.gz": gzip.compress(b"4,Packed"),
        "parts/jobs.csv/part-99999": ["5,First"],
        "parts/jobs.csv/part-100000": ["6,Second"],
        "parts/jobs.csv/_SUCCESS": [],
        "_old/jobs.csv": ["7,Old"],
    }
    source = CsvFolder(
        spark, write_files(tmp_path / "in [1]", files), part_folders=True
    )
    assert sorted_rows(
        scan_csv(source, "JOBS.csv", ["code", "title"]),
        "file_path",
        "line_no",
        "code",
        "title",
    ) == [
        ("_old/jobs.csv", 1, "7", "Old"),
        ("dépôt+50%/north yard/k=v/Jobs.csv", 1, "1", "Café"),
        ("dépôt+50%/north yard/k=v/Jobs.csv", 3, "3", None),
        ("packed/jobs.csv.gz", 1, "4", "Packed"),
        ("parts/jobs.csv", 1, "5", "First"),
        ("parts/jobs.csv", 2, "6", "Second"),
    ]


def test_multi_line_mode_supports_wide_records(spark, tmp_path):
    columns = [f"field{i}" for i in range(1, 71)]
    source = CsvFolder(
        spark,
        write_files(tmp_path / "in", {"wide.csv": [",".join(columns)]}),
        multi_line=True,
    )
    assert rows(scan_csv(source, "wide.csv", columns), "field70") == [("field70",)]


def test_shared_boilerplate_does_not_generate_candidate_pairs(spark, monkeypatch):
    def make_lines(file_id, shared_count):
        return [f"boilerplate {n}" for n in range(15)] + [
            f"{file_id * (n >= shared_count)}/{n}" for n in range(15, 100)
        ]

    # The first two files share 34 of their 100 lines, a Jaccard similarity just above 0.2.
    files = {
        f"{file_id}/a.csv": make_lines(file_id, 34 if file_id < 3 else 0)
        for file_id in range(1, 401)
    }
    candidate_counts = []
    original_compare = overlap._compare
    monkeypatch.setattr(
        overlap,
        "_compare",
        lambda pairs_df, rest: candidate_counts.append(pairs_df.count())
        or original_compare(pairs_df, rest),
    )
    assert rows(
        find_overlapping_files(make_landed_csv(spark, files), "a.csv"),
        "file_a",
        "file_b",
    ) == [(1, 2)]
    assert candidate_counts == [1]


def test_blocked_self_join_emits_each_pair_once_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_FILES_PER_BLOCK", 10)
    entries_df = spark.range(100).selectExpr(
        "7 AS item", "named_struct('id', id, 'as_smaller', id % 2 = 0) AS holder"
    )
    pairs_df = overlap._self_join_in_blocks(entries_df)
    assert sorted_rows(pairs_df.selectExpr("small.id AS a", "big.id AS b")) == [
        (small_id, big_id) for small_id in range(0, 100, 2) for big_id in range(100)
    ]
    assert max(
        rows(pairs_df.groupBy("item", "small_block", "big_block").count(), "count")
    ) < (250,)


def test_multi_line_mode_allows_newlines_in_quoted_fields(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"jobs.csv": ['1,"Fitter', '""Nights"", too "', "", "2,NA", ",  a\\"]},
    )
    records_df = scan_csv(
        CsvFolder(spark, input_dir, multi_line=True), "jobs.csv", ["id", "job"]
    )
    assert sorted_rows(records_df, "line_no", "id", "job") == [
        (1, "1", 'Fitter\n"Nights", too '),
        (2, "2", None),
        (3, None, "  a\\"),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ("Jobs",),
        ("jobs", ""),
        ("jobs", "x", ["id"], ["job"]),
        ("jobs", "x", ["id", "job"], ["id"]),
        ("jobs", "x", ["job", "job"]),
        ("jobs", "x", ["job", "note"], ["job", "note"]),
    ],
)
def test_invalid_load_config_fails_fast(arguments):
    with pytest.raises(ValueError):
        CsvLoad.into(*arguments)


def test_upsert_keeps_latest_valid_record_and_quarantines_invalid_records(
    spark, warehouse, tmp_path
):
    store_hires(
        warehouse,
        [
            (1, "Ana", "2021-01-15", 1, 1),
            (2, None, "2021-01-15", 1, 1),
            (9, "Kept", None, 1, 1),
        ],
    )
    files = {
        "z/hired_employees.csv": [
            make_hire_line(1, "Older"),
            make_hire_line(2, "Bo"),
            make_hire_line(3, "Cy"),
        ],
        "a/hired_employees.csv": [
            make_hire_line(1),
            make_hire_line(3, "Lost", 99),
            make_hire_line("x"),
            make_hire_line(4, ""),
        ],
    }
    input_dir = write_files(tmp_path / "in", files)
    os.utime(tmp_path / "in/z/hired_employees.csv", (0, 0))
    merged_df = upsert_csv(warehouse, CsvFolder(spark, input_dir), HIRE_LOAD_WITH_IDS)
    assert sorted_rows(merged_df, "id", "name", "action") == [
        (1, "Ana", "unchanged"),
        (2, "Bo", "updated"),
        (3, "Cy", "inserted"),
        (9, "Kept", "unchanged"),
    ]
    quarantined = sorted_rows(
        warehouse.current()[quarantine_table_name(HIRES)],
        "line_no",
        "null_columns",
        "refused_columns",
    )
    assert quarantined == [(2, "", "department_id"), (3, "", "id"), (4, "name", "")]
    assert set(
        rows(
            upsert_csv(warehouse, CsvFolder(spark, input_dir), HIRE_LOAD_WITH_IDS),
            "action",
        )
    ) == {("unchanged",)}


MIGRATION_FILES = {
    "hired_employees.csv": [make_hire_line(1, "Ana", 1), make_hire_line(2, "Bo", 2)],
    "late/hired_employees.csv": [make_hire_line(3, "Cy", 3)],
    "departments.csv": ["1,", "2,Legal", "3,Support"],
    "jobs.csv": ["1,Analyst"],
}


def test_migration_loads_parents_first_and_preserves_foreign_key_values(
    spark, empty_warehouse
):
    load_results = migration.migrate(
        empty_warehouse, make_landed_csv(spark, MIGRATION_FILES), STANDARD_LOADS[::-1]
    )
    tables = empty_warehouse.current()
    assert tables.number == 1
    assert sorted_rows(tables["departments"]) == [(1, "Legal"), (2, "Support")]
    assert sorted_rows(tables[HIRES.name], "name", "department_id") == [
        ("Ana", 1),
        ("Bo", 2),
    ]
    assert [load_results[load].totals.rows_inserted for load in STANDARD_LOADS] == [
        2,
        1,
        2,
    ]


def test_migration_with_key_remap_preserves_department_relationships(
    spark, empty_warehouse
):
    migration.migrate_with_key_remap(
        empty_warehouse, make_landed_csv(spark, MIGRATION_FILES)
    )
    tables = empty_warehouse.current()
    assert sorted_rows(tables[HIRES.name], "id", "name", "department_id") == [
        (1, "Bo", 1),
        (2, "Cy", 2),
    ]
    assert sorted_rows(tables["id_map_departments"]) == [(2, 1), (3, 2)]
    assert rows(
        tables[quarantine_table_name(HIRES)], "fields.name", "refused_columns"
    ) == [("Ana", "department_id")]


def test_migrate_then_report_exports_both_reports(spark, empty_warehouse, tmp_path):
    files = {
        **MIGRATION_FILES,
        "more/hired_employees.csv": [make_hire_line(4), make_hire_line(5)],
    }
    source = CsvFolder(spark, write_files(tmp_path / "in", files))
    report_df = migration.migrate_then_report(
        empty_warehouse, source, 2021, str(tmp_path / "out")
    )
    assert rows(report_df) == [
        ("Legal", "Analyst", 3, 0, 0, 0),
        ("Support", "Analyst", 1, 0, 0, 0),
    ]
    assert [
        record["Q1"] for record in read_json_lines(tmp_path / "out/hires_by_quarter")
    ] == [3, 1]
    assert read_json_lines(tmp_path / "out/departments_above_mean") == [
        {"id": 1, "department": "Legal", "hired": 3}
    ]


def assert_overlaps_close(estimates_df, exact_overlaps):
    estimated_overlaps = {(a, b): similarity for a, b, similarity in rows(estimates_df)}
    assert {
        pair for pair, similarity in exact_overlaps.items() if similarity >= 0.2
    } <= estimated_overlaps.keys()
    for pair, similarity in estimated_overlaps.items():
        assert exact_overlaps[pair] >= 0.1
        assert similarity == (
            1
            if exact_overlaps[pair] == 1
            else pytest.approx(exact_overlaps[pair], abs=0.05)
        )


def test_overlap_estimates_for_small_and_large_files_with_common_header(spark):
    rng = random.Random(4)
    contents = [
        range(40_000),
        range(40_000),
        range(26_000, 66_000),
        range(39_000, 41_000),
        range(0, 40_000, 5),
    ]
    contents += [rng.sample(range(-30, 0), rng.randint(0, 9)) for _ in range(25)]
    line_sets = {
        file_id: {"header", *map(str, content)}
        for file_id, content in enumerate(contents, 1)
    }
    source = make_landed_csv(
        spark,
        {
            f"{file_id}.csv": [*lines, "header", " "]
            for file_id, lines in line_sets.items()
        },
    )
    exact_overlaps = {
        (a, b): len(line_sets[a] & line_sets[b]) / len(line_sets[a] | line_sets[b])
        for a in line_sets
        for b in line_sets
        if a < b
    }
    assert_overlaps_close(find_overlapping_files(source, ".csv"), exact_overlaps)


def test_overlap_estimates_match_duckdb_within_tolerance(spark, larger_data_dir):
    exact_overlaps = {
        (a, b): similarity
        for a, b, similarity in sql_rows(larger_data_dir, duckdb_sql.FILE_OVERLAPS)
    }
    assert_overlaps_close(
        queries.approx_csv_file_overlap(spark, larger_data_dir), exact_overlaps
    )
