import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hireledger import HIRES, TABLES
from hireledger.plans.backups.drill import backup_and_verify
from hireledger.plans.batches.ingest import REQUEST_LOG
from hireledger.plans.batches.rejects import reject_log
from hireledger.plans.csv_loads.queries import HIRE_LOAD
from hireledger.runtime.literals import create_local_df
from hireledger.sources.request_files import REQUEST_SCHEMA, stream_request_files
from hireledger.sources.warehouse import Transaction
from hireledger.streaming import intake, live_reports
from hireledger.streaming.commits import read_parquet_stream
from hireledger.streaming.retry_bursts import get_current_bursts, track_retry_bursts
from tests.support import (
    START_TIME,
    make_request_body,
    write_parquet_atomically,
    make_hire,
    rows,
    sorted_rows,
    write_files,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes a batch of rows to the inbox and returns a streaming DataFrame over the inbox."""
    inbox = tmp_path / "inbox"

    def write_batch(records, schema=REQUEST_SCHEMA):
        write_parquet_atomically(
            create_local_df(spark, records, schema),
            inbox / f"{len(list(inbox.glob('*')))}.parquet",
        )
        return read_parquet_stream(spark, str(inbox), schema)

    return write_batch


def run_stream_until_crash(start_query, monkeypatch, committed):
    """Run a stream that fails just before or just after its first commit, so Spark will replay the micro-batch."""
    original_commit = Transaction.commit

    def crash_on_commit(txn):
        if committed:
            original_commit(txn)
        raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Transaction, "commit", crash_on_commit)
        start_query().awaitTermination()


@pytest.mark.parametrize("committed", [False, True])
def test_requests_apply_exactly_once_across_a_crash(
    warehouse, deliver, monkeypatch, committed
):
    first_batch = [
        (1, START_TIME, make_request_body("jobs", {"job": "Fitter"})),
        (2, START_TIME, make_request_body(HIRES.name, make_hire(), {})),
    ]
    stream = deliver(first_batch)
    run_stream_until_crash(
        lambda: intake.ingest_request_stream(stream, warehouse), monkeypatch, committed
    )

    late_time = START_TIME - timedelta(days=400)
    second_batch = [
        first_batch[1],
        (3, late_time, make_request_body(HIRES.name, make_hire(name="Bo"))),
        (4, late_time, make_request_body(HIRES.name, make_hire(job_id=3))),
    ]
    stream = deliver(second_batch)
    intake.ingest_request_stream(stream, warehouse).awaitTermination()
    tables = warehouse.current()
    assert sorted_rows(tables[REQUEST_LOG], "request_id", "status") == [
        (1, "ok"),
        (2, "ok"),
        (3, "ok"),
        (4, "failed"),
    ]
    assert sorted_rows(tables[HIRES.name], "id", "name") == [(1, "Ana"), (2, "Bo")]
    assert (tables["jobs"].count(), tables[reject_log(HIRES)].count()) == (3, 1)


def test_request_files_can_reference_ids_inserted_by_stream(spark, warehouse, tmp_path):
    for name, body in {
        "a.json": make_request_body("jobs", {"job": "Fitter"}),
        "b.json": make_request_body(HIRES.name, make_hire(job_id=3)),
    }.items():
        stream = stream_request_files(
            spark, write_files(tmp_path / "in", {name: [body]})
        )
        intake.ingest_request_stream(
            stream, warehouse, cite_new_ids=True
        ).awaitTermination()
    assert rows(warehouse.current()[HIRES.name], "job_id") == [(3,)]


def test_stream_fails_after_checkpoint_reset(warehouse, deliver):
    with warehouse.transaction() as txn:
        txn.marks["_streams/requests"] = {
            "query_id": "an earlier checkpoint",
            "batch_no": 0,
        }
    with pytest.raises(StreamingQueryException, match="was reset"):
        intake.ingest_request_stream(
            deliver([(1, START_TIME, "{")]), warehouse
        ).awaitTermination()


def test_live_quarter_report_counts_late_hires_once(warehouse, deliver, monkeypatch):
    stream = deliver(
        [(1, "x", "2021-01-01", 1, 1), (2, "x", "junk", 1, 1)], HIRES.schema
    )
    run_stream_until_crash(
        lambda: live_reports.publish_quarter_report(stream, warehouse),
        monkeypatch,
        committed=True,
    )
    stream = deliver(
        [(3, "x", "2021-02-01", 5, 1), (4, "x", "1999-12-31", 99, None)], HIRES.schema
    )
    live_reports.publish_quarter_report(stream, warehouse).awaitTermination()
    assert sorted_rows(warehouse.current()[live_reports.LIVE_QUARTER_REPORT]) == [
        (1999, None, None, 0, 0, 0, 1),
        (2021, "Sales", "Analyst", 2, 0, 0, 0),
    ]


def test_live_report_removes_department_that_falls_below_mean(warehouse, deliver):
    def process_hires_and_read_report(department_ids):
        deliver(
            [(0, "x", "2021-01-01", dept_id, 1) for dept_id in department_ids],
            HIRES.schema,
        )
        query.processAllAvailable()
        return rows(warehouse.current()[live_reports.live_above_mean_table_name(2021)])

    query = live_reports.publish_above_mean(
        deliver([], HIRES.schema), warehouse, 2021, interval="100 milliseconds"
    )
    try:
        assert process_hires_and_read_report([1, 1, 2]) == [(1, "Sales", 2)]
        assert process_hires_and_read_report([2, 2, 2, 2]) == [(2, "Legal", 5)]
    finally:
        query.stop()


def test_late_request_updates_its_hourly_window(warehouse, deliver):
    # This hour falls in a DST gap in the session time zone.
    hour = START_TIME.replace(hour=2)
    first_request = (
        1,
        hour,
        make_request_body(HIRES.name, make_hire(), make_hire(), make_hire(), {}),
    )
    for batch in (
        [first_request, (2, hour + timedelta(hours=1), None)],
        [first_request, (3, hour + timedelta(minutes=59), "[]")],
    ):
        live_reports.publish_intake_monitor(
            deliver(batch), warehouse
        ).awaitTermination()
    assert sorted_rows(warehouse.current()[live_reports.INTAKE_MONITOR]) == [
        (hour, 2, 1, 3, 1, 0.25),
        (hour + timedelta(hours=1), 1, 1, 0, 0, None),
    ]


def test_retry_bursts_are_independent_of_arrival_order(warehouse, deliver):
    rng = random.Random(8)
    # Half-hour timestamps, some offset by a microsecond, produce gaps of exactly one hour and just over one hour.
    timestamps = [
        START_TIME
        + timedelta(minutes=30 * rng.randrange(120), microseconds=request_id % 2)
        for request_id in range(160)
    ]
    requests = [
        (request_id, timestamp, rng.choice(["a", "a", "A", None]))
        for request_id, timestamp in enumerate(timestamps)
    ]
    expected = []
    for target_body in ("a", "A"):
        attempts = sorted(
            (timestamp, request_id)
            for request_id, timestamp, body in requests
            if body == target_body
        )
        burst_starts = [
            0,
            *[
                n
                for n in range(1, len(attempts))
                if attempts[n][0] - attempts[n - 1][0] > timedelta(hours=1)
            ],
        ]
        for start, end in zip(burst_starts, [*burst_starts[1:], len(attempts)]):
            expected.append(
                (
                    attempts[start][1],
                    attempts[start][0],
                    attempts[end - 1][0],
                    end - start,
                )
            )

    for batch in (requests[:40], requests[30:80], requests[:10], requests[80:]):
        track_retry_bursts(deliver(batch), warehouse).awaitTermination()
    bursts = sorted_rows(
        get_current_bursts(warehouse.current()),
        "request_id",
        "first_at",
        "last_at",
        "attempts",
    )
    assert bursts == sorted(expected)


def test_backups_are_usable_while_two_streams_append(
    spark, warehouse, deliver, tmp_path
):
    csv_dir = write_files(tmp_path / "in", {"hired_employees.csv": ["1,Ana,x,1,1"] * 5})
    stream = deliver(
        [
            (1, START_TIME, make_request_body("jobs", {"job": "Fitter"})),
            (2, START_TIME, make_request_body(HIRES.name, *[make_hire(job_id=3)] * 2)),
        ]
    )
    queries = [
        intake.load_csv_stream(csv_dir, warehouse, HIRE_LOAD),
        intake.ingest_request_stream(stream, warehouse, cite_new_ids=True),
    ]
    backup_results, any_active = [], True
    while any_active:
        any_active = any(query.isActive for query in queries)
        taken_at = START_TIME + timedelta(seconds=len(backup_results))
        backup_results += backup_and_verify(
            warehouse.current(), str(tmp_path / "backups"), taken_at
        ).collect()

    assert [query.exception() for query in queries] == [None, None]
    assert all(result.usable for result in backup_results)
    assert {
        result.saved_rows
        for result in backup_results
        if result.table_name == HIRES.name
    } <= {0, 2, 5, 7}
    assert [result.saved_rows for result in backup_results[-len(TABLES) :]] == [5, 3, 7]
