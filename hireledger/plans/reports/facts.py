"""A denormalized fact table with one row per hire, so ad-hoc queries need no date parsing or dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.dates import parse_date_text
from hireledger.plans.reports.counting import join_dimension_names
from hireledger.sources.warehouse import Transaction, Warehouse
from hireledger.tables import HIRES, KEY, TableProvider

HIRE_FACTS = "hire_facts"


def hire_facts(tables: TableProvider) -> DataFrame:
    """Return every hire with its dimension names and parsed date. The date columns are null if parsing fails."""
    hires = tables[HIRES.name].withColumn("hired_at", parse_date_text("datetime"))
    return join_dimension_names(hires, tables).select(
        KEY,
        "name",
        "hired_at",
        F.year("hired_at").alias("hire_year"),
        F.quarter("hired_at").alias("hire_quarter"),
        "department_id",
        "department",
        "job_id",
        "job",
    )


def build_hire_facts(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the `hire_facts` table, partitioned by year to allow partition pruning."""

    def build(transaction: Transaction) -> DataFrame:
        facts = hire_facts(transaction)
        return transaction.replace(
            HIRE_FACTS, facts, partition_by=["hire_year"]
        ).select(facts.columns)

    return warehouse.write(build)
