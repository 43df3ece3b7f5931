import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hireledger import DEPARTMENTS, HIRES
from hireledger.plans.quality import cleanup, duckdb_sql, queries
from hireledger.plans.quality.linking import link_repeated_hires
from hireledger.plans.quality.names import estimate_distinct_names, find_frequent_names
from hireledger.runtime.literals import create_local_df
from tests.support import make_hires_df, rows, sorted_rows, sql_rows, store_hires


def test_deduplication_keeps_lowest_id_and_logs_removed_ids(warehouse, many_partitions):
    records = (
        [("Ana", "x", None, 1)] * 3
        + [("ana", "x", None, 1)]
        + [(None, "x", 1, 1), ("Bo", None, 1, 1)] * 2
    )
    store_hires(
        warehouse, [(hire_id, *record) for hire_id, record in enumerate(records, 1)]
    )
    assert dict(rows(cleanup.deduplicate_hires(warehouse), "id", "copies")) == {
        1: 3,
        4: 1,
        5: 1,
        6: 1,
        7: 1,
        8: 1,
    }
    assert rows(cleanup.deduplicate_hires(warehouse), "copies") == [(1,)] * 6
    assert sorted_rows(
        warehouse.current()[cleanup.removed_ids_table_name(HIRES)],
        "removed_id",
        "kept_id",
    ) == [(2, 1), (3, 1)]
    assert warehouse.current()[HIRES.name].columns == HIRES.columns


def test_merging_dimensions_remaps_foreign_keys_in_same_commit(spark, warehouse):
    extra_departments_df = create_local_df(
        spark, [(6, "SALES  "), (7, " Sales"), (8, "Sáles")], DEPARTMENTS.schema
    )
    warehouse.write(lambda txn: txn.append(DEPARTMENTS.name, extra_departments_df))
    department_ids = [1, 5, 6, 7, 99, None]
    before = store_hires(
        warehouse,
        [
            (hire_id, "x", None, dept_id, 2)
            for hire_id, dept_id in enumerate(department_ids)
        ],
    )

    merged_rows = sorted_rows(
        cleanup.merge_duplicate_dimensions(warehouse), "id", "department_id", "moved"
    )
    assert [row[1:] for row in merged_rows] == [
        (1, False),
        (1, True),
        (1, True),
        (7, False),
        (99, False),
        (None, False),
    ]
    tables = warehouse.current()
    assert tables.number == before.number + 1
    assert [dept_id for dept_id, _ in sorted_rows(tables[DEPARTMENTS.name])] == [
        1,
        2,
        3,
        4,
        7,
        8,
    ]
    assert sorted_rows(tables[cleanup.removed_ids_table_name(DEPARTMENTS)]) == [
        (5, 1),
        (6, 1),
    ]
    assert cleanup.merge_duplicate_dimensions(warehouse).filter("moved").isEmpty()


def within_one_edit(a, b):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_record_linkage_matches_brute_force_comparison(spark, many_partitions):
    rng = random.Random(7)
    hires_by_id = {
        hire_id: (
            "".join(rng.choices("a🌱é", weights=(8, 2, 1), k=rng.randint(7, 11))),
            rng.randrange(70),
            rng.choice([(1, 1), (1, 1), (1, 1), (1, 2), (2, 1), (None, 1), (1, None)]),
        )
        for hire_id in rng.sample(range(-500, 5000), 700)
    }
    clusters = {hire_id: {hire_id} for hire_id in hires_by_id}
    for (id_a, (name_a, day_a, keys_a)), (
        id_b,
        (name_b, day_b, keys_b),
    ) in combinations(hires_by_id.items(), 2):
        is_candidate = (
            keys_a == keys_b and None not in keys_a and abs(day_a - day_b) <= 7
        )
        if (
            is_candidate
            and min(len(name_a), len(name_b)) >= 8
            and within_one_edit(name_a, name_b)
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))

    start_date = date(1969, 12, 1)
    records = [
        (
            hire_id,
            f" {name.upper()}" if hire_id % 2 else name,
            f"{start_date + timedelta(days)}T{hire_id % 24:02d}:00",
            *foreign_keys,
        )
        for hire_id, (name, days, foreign_keys) in hires_by_id.items()
    ]
    records += [
        (9000, None, "1970-01-01", 1, 1),
        (9001, "aaaaaaaa", "junk", 1, 1),
        (9002, "aaaaaaaa", "junk", 1, 1),
    ]
    clusters |= {hire_id: {hire_id} for hire_id in (9000, 9001, 9002)}
    assert max(map(len, clusters.values())) > 10
    expected = sorted(
        (hire_id, min(cluster), len(cluster)) for hire_id, cluster in clusters.items()
    )
    assert sorted_rows(link_repeated_hires(make_hires_df(spark, records))) == expected


def test_transposition_counts_as_two_edits(spark):
    hires_df = make_hires_df(
        spark,
        [(1, "abcdefgh", "2021-01-01", 1, 1), (2, "abcdfegh", "2021-01-01", 1, 1)],
    )
    assert sorted_rows(link_repeated_hires(hires_df)) == [(1, 1, 1), (2, 2, 1)]


def test_distinct_name_estimates_are_within_five_percent(spark, larger_data_dir):
    exact_counts = {
        row[:4]: row[4] for row in sql_rows(larger_data_dir, duckdb_sql.DISTINCT_NAMES)
    }
    estimates = {
        row[:4]: row[4]
        for row in rows(queries.approx_distinct_names(spark, larger_data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_name_in_two_groups_counts_once_in_rollup(warehouse):
    people = [
        ("Ana", "2020-01-01", 1),
        (" ANA ", "2021-01-01", 99),
        ("Bo", "2021-01-01", None),
    ]
    people += [("  ", "2021-01-01", 1), (None, "2021-01-01", 1), ("Cy", "junk", 1)]
    tables = store_hires(
        warehouse, [(hire_id, *person, None) for hire_id, person in enumerate(people)]
    )
    assert sorted_rows(estimate_distinct_names(tables)) == [
        ("all", None, None, 3, 2),
        ("department", None, None, 2, 2),
        ("department", 1, None, 1, 1),
        ("department_year", None, 2021, 2, 2),
        ("department_year", 1, 2020, 1, 1),
        ("year", None, 2020, 1, 1),
        ("year", None, 2021, 2, 2),
    ]
    assert sorted_rows(find_frequent_names(tables[HIRES.name])) == [
        ("", 1, 5),
        ("ana", 2, 5),
        ("bo", 1, 5),
        ("cy", 1, 5),
    ]


def assert_finds_frequent_names(result_df, exact_counts):
    total = exact_counts.total()
    estimates = dict(rows(result_df, "name", "hires"))
    assert set(rows(result_df, "total")) == {(total,)}
    assert {
        name for name, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert (
            exact_counts[name] >= 0.0008 * total
            and abs(estimate - exact_counts[name]) <= 0.0002 * total
        )


def test_frequent_names_on_sample_data(spark, larger_data_dir):
    exact_counts = Counter(dict(sql_rows(larger_data_dir, duckdb_sql.NAME_COUNTS)))
    assert_finds_frequent_names(
        queries.approx_frequent_names(spark, larger_data_dir), exact_counts
    )


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    placeholder = (
        F.when(id_col % 1000 == 0, "  ")
        .when(id_col % 1300 == 1, "rare")
        .when(id_col % 3 == 0, "tbd")
    )
    names_df = spark.range(1_000_000, numPartitions=3).select(
        placeholder.otherwise(id_col.cast("string")).alias("name")
    )
    exact_counts = Counter(
        value.strip() for value in names_df.toArrow()["name"].to_pylist()
    )
    assert_finds_frequent_names(find_frequent_names(names_df), exact_counts)
