"""Entry points that run the batch request jobs on a dataset directory, writing to `output_dir` or scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.shaping import stack_tables
from hireledger.plans.batches import anomalies, envelopes, monitoring, outcomes, rejects
from hireledger.plans.batches.ingest import ingest_requests
from hireledger.plans.batches.validation import validate_requests, format_reasons
from hireledger.sources.dataset import Dataset
from hireledger.tables import DIMENSIONS, HIRES


def check_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's envelope and resolve its target table."""
    return envelopes.check_envelopes(_read_requests(spark, data_dir))


def validate_hire_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted hire and list all its rejection reasons."""
    validated = validate_requests(_read_requests(spark, data_dir), HIRES)
    return validated.select(
        "request_id", "row_index", "accepted", format_reasons().alias("reasons")
    )


def validate_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted department and job, returning its name if accepted or all its rejection reasons."""
    name = F.when(
        F.col("accepted"), F.coalesce(*[table.name_column for table in DIMENSIONS])
    )
    return validate_requests(_read_requests(spark, data_dir), *DIMENSIONS).select(
        "request_id",
        "row_index",
        "table_name",
        "accepted",
        format_reasons().alias("reasons"),
        name.alias("name"),
    )


def ingest_json_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all requests to the stored tables and return each request's outcome."""
    result = ingest_requests(
        Dataset(spark, data_dir).fork(output_dir), _read_requests(spark, data_dir)
    )
    return result.outcomes.select(
        "request_id", "table_name", "status", "inserted", "rejected"
    )


def batch_appended_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all requests to the stored tables and return the new rows with their source request ids."""
    result = ingest_requests(
        Dataset(spark, data_dir).fork(output_dir), _read_requests(spark, data_dir)
    )
    return stack_tables(
        lambda table: result.rows[table.name], "request_id", "row_index"
    )


def batch_refused_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constraint violations that fail entire requests, so senders can fix them."""
    return outcomes.find_constraint_violations(
        _read_requests(spark, data_dir), Dataset(spark, data_dir)
    )


def batch_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log every rejected element and return the records read back from the logs."""
    logged = rejects.quarantine_rejects(
        Dataset(spark, data_dir).fork(output_dir), _read_requests(spark, data_dir)
    )
    return logged.drop("logged_at", "file_path").withColumn("reasons", format_reasons())


def repair_rejected_hires(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply safe repairs to rejected hires and return the recovered rows."""
    return rejects.repair_rejected_hires(
        Dataset(spark, data_dir).fork(output_dir), _read_requests(spark, data_dir)
    )


def reject_reasons_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by day, table and reason."""
    return monitoring.reject_reasons_by_day(_read_requests(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and value types found in payloads, and when each was first seen."""
    return monitoring.payload_schema_drift(_read_requests(spark, data_dir))


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches resent under a new request id, with the number of rows each resend inserted."""
    return monitoring.resent_batches(
        _read_requests(spark, data_dir), Dataset(spark, data_dir)
    )


def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's hire reporting lag, which indicates when quarterly figures stabilize."""
    return monitoring.reporting_lag(
        _read_requests(spark, data_dir), Dataset(spark, data_dir)
    )


def unusual_intake_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with its weekday baseline and flag sender errors, volume spikes and volume drops."""
    return anomalies.detect_daily_anomalies(_read_requests(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["batch_requests"]
