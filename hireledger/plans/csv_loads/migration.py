"""Migrate all three tables from CSV files into a warehouse in a single commit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.csv_fields import parse_integer
from hireledger.operators.lookups import broadcast_if_small
from hireledger.operators.numbering import assign_ids
from hireledger.operators.shaping import foreign_key_map, union_all
from hireledger.plans.csv_loads.loader import Loaded, append_files
from hireledger.plans.csv_loads.merging import quarantine_unusable, usable
from hireledger.plans.csv_loads.records import (
    STANDARD_LOADS,
    CsvLoad,
    preparse_source,
    read_records,
    get_field_text,
    with_rejection_flags,
)
from hireledger.plans.csv_loads.screening import (
    BLOCK,
    reserve_ids,
    screen_files,
    with_blocks,
)
from hireledger.plans.reports.counting import require_year
from hireledger.plans.reports.departments import departments_above_mean
from hireledger.plans.reports.quarterly import export_quarter_report, hires_by_quarter
from hireledger.runtime.scratch import checkpoint, materialize
from hireledger.runtime.session import run_concurrently
from hireledger.sources.csv_files import CsvSource
from hireledger.sources.json_records import write_json_records
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import (
    DIMENSIONS,
    HIRES,
    KEY,
    KEY_FIELD,
    Table,
    get_foreign_key_column,
)

_LINEAGE_COLUMNS = ["file_id", "line_no"]


def id_map_table_name(table: Table) -> str:
    """Return the name of the `source_id` to `new_id` mapping table written by `migrate_with_key_remap`."""
    return f"id_map_{table.name}"


def migrate(
    warehouse: Warehouse, source: CsvSource, loads: Sequence[CsvLoad] = STANDARD_LOADS
) -> dict[CsvLoad, Loaded]:
    """Run all `loads`, loading departments and jobs before hires regardless of the order given.

    When new ids are generated, hires keep their original foreign keys, which may now reference different rows.
    Use `preview_id_drift` to detect this and `migrate_with_key_remap` to avoid it.
    """
    source = preparse_source(source, loads)

    def load_table(change: Transaction, table: Table) -> dict[CsvLoad, Loaded]:
        table_loads = sorted((load for load in loads if load.table == table), key=repr)
        return {load: append_files(change, source, load) for load in table_loads}

    def load_all_tables(change: Transaction) -> dict[CsvLoad, Loaded]:
        dimension_results = run_concurrently(
            change.spark, *[partial(load_table, change, table) for table in DIMENSIONS]
        )
        return {
            load: loaded
            for results in (*dimension_results, load_table(change, HIRES))
            for load, loaded in results.items()
        }

    return warehouse.write(load_all_tables)


def migrate_then_report(
    warehouse: Warehouse, source: CsvSource, year: int, report_folder: str
) -> DataFrame:
    """Migrate, export both reports for `year` as JSON records, and return the quarterly report."""
    require_year(year)
    migrate(warehouse, source)
    tables = warehouse.current()

    def export_quarters() -> DataFrame:
        report = checkpoint(hires_by_quarter(tables, year))
        export_quarter_report(report, f"{report_folder}/hires_by_quarter")
        return report

    def export_above_mean() -> None:
        write_json_records(
            departments_above_mean(tables, year),
            f"{report_folder}/departments_above_mean",
        )

    return run_concurrently(warehouse.spark, export_quarters, export_above_mean)[0]


def migrate_with_key_remap(warehouse: Warehouse, source: CsvSource) -> DataFrame:
    """Migrate with new ids and remap foreign keys so that each hire keeps its original department and job.

    A duplicate source id maps to its first new id. Hires with missing values, values that are too long or unmapped
    foreign keys are quarantined individually. Returns the written hires.
    """
    load, source = CsvLoad.into(HIRES.name), preparse_source(source)
    files = source.files_named(load.file_name)

    def load_and_remap(change: Transaction) -> DataFrame:
        id_maps = run_concurrently(
            change.spark,
            *[
                partial(_load_dimension_with_id_map, change, source, table)
                for table in DIMENSIONS
            ],
        )
        source_ids = {
            table.name: id_map.select(F.col("source_id").alias(KEY))
            for table, id_map in zip(DIMENSIONS, id_maps)
        }
        flagged_records = with_rejection_flags(
            with_blocks(read_records(source, load, files)), load, source_ids
        )
        hires = usable(flagged_records)
        block_sizes = (
            hires.groupBy(*BLOCK).agg(F.count("*").alias("size")).join(files, "file_id")
        )
        blocks = reserve_ids(block_sizes, change.last_id(HIRES.name))
        for table, id_map in zip(DIMENSIONS, id_maps):
            foreign_key = get_foreign_key_column(table)
            hires = hires.join(
                broadcast_if_small(id_map), F.col(foreign_key) == F.col("source_id")
            )
            hires = hires.withColumn(foreign_key, F.col("new_id")).drop(
                "source_id", "new_id"
            )
        rows = assign_ids(hires, blocks, BLOCK, "line_no").select(
            *HIRES.columns, *_LINEAGE_COLUMNS
        )
        written, _ = run_concurrently(
            change.spark,
            partial(change.append, HIRES.name, rows),
            partial(quarantine_unusable, change, files, flagged_records, load),
        )
        return written

    return warehouse.write(load_and_remap)


def preview_id_drift(source: CsvSource) -> DataFrame:
    """Dry-run `migrate` against empty tables to show which department and job ids would change.

    Returns one row per record of a loadable file: its `source_id` and `new_id`, whether it `drifted`, the name the
    source id would resolve to (`now_named`), and the number of migrated `hires` that reference that id.
    """
    spark, source = source.listing.sparkSession, preparse_source(source)
    renumbered = run_concurrently(
        spark, *[partial(_assign_new_ids, source, table) for table in DIMENSIONS]
    )
    migrated_ids = {
        table.name: records.select(F.col("new_id").alias(KEY)).dropna()
        for table, records in zip(DIMENSIONS, renumbered)
    }
    screening = screen_files(source, CsvLoad.into(HIRES.name), migrated_ids)
    reference_counts = (
        screening.records.filter(~F.col("rejected"))
        .join(broadcast_if_small(screening.processed_files), "file_id", "left_semi")
        .select(F.explode(foreign_key_map()).alias("table_name", "source_id"))
        .groupBy("table_name", "source_id")
        .agg(F.count("*").alias("hires"))
    )
    records = union_all(renumbered)
    names = records.select(
        "table_name",
        F.col("new_id").alias("source_id"),
        F.col("name").alias("now_named"),
    )
    drifted = F.col("source_id").isNotNull() & ~F.col("source_id").eqNullSafe(
        F.col("new_id")
    )
    return (
        records.join(names, ["table_name", "source_id"], "left")
        .join(reference_counts, ["table_name", "source_id"], "left")
        .select(
            *(
                "table_name",
                *_LINEAGE_COLUMNS,
                "source_id",
                "name",
                "new_id",
                "now_named",
            ),
            drifted.alias("drifted"),
            F.coalesce("hires", F.lit(0)).alias("hires"),
        )
    )


def _assign_new_ids(source: CsvSource, dimension: Table) -> DataFrame:
    """Return the records of a dimension's loadable files with the id each would get in an empty table."""
    screening = screen_files(source, CsvLoad.into(dimension.name), {})
    records = screening.records.join(screening.processed_files, "file_id", "left_semi")
    blocks = reserve_ids(
        screening.blocks.join(screening.processed_files, "file_id"), last_id=0
    )
    records_with_ids = assign_ids(
        screening.records.filter(~F.col("rejected")), blocks, BLOCK, "line_no"
    )
    return materialize(
        records_with_ids.unionByName(records.filter("rejected")).select(
            F.lit(dimension.name).alias("table_name"),
            *_LINEAGE_COLUMNS,
            parse_integer(get_field_text(KEY_FIELD)).alias("source_id"),
            F.col(dimension.name_column).alias("name"),
            F.col(KEY).alias("new_id"),
        )
    )


def _load_dimension_with_id_map(
    change: Transaction, source: CsvSource, dimension: Table
) -> DataFrame:
    """Load a dimension with new ids, then write and return its id map."""
    load = CsvLoad.into(dimension.name)
    source_ids = read_records(source, load).select(
        *_LINEAGE_COLUMNS, parse_integer(get_field_text(KEY_FIELD)).alias("source_id")
    )
    inserted = append_files(change, source, load).rows.join(
        source_ids.dropna(), _LINEAGE_COLUMNS
    )
    return change.replace(
        id_map_table_name(dimension),
        inserted.groupBy("source_id").agg(F.min(KEY).alias("new_id")),
    )
