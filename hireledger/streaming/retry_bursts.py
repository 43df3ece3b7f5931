"""Sessionize rapid retries of the same request body into bursts.

Spark's session windows either need a watermark or re-emit every session in every batch. Here a late request may
merge two old bursts at any time, so state is stored in two append-only tables: detected bursts, and tombstones
for those superseded by a longer burst. Each micro-batch writes only the bursts it affects.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireledger.functions.dates import timestamp_ntz_literal
from hireledger.functions.text import digest
from hireledger.runtime.scratch import materialize
from hireledger.runtime.session import run_concurrently
from hireledger.sources.warehouse import Transaction, Version, Warehouse
from hireledger.streaming.commits import commit_each_batch
from hireledger.streaming.intake import deduplicate_requests

_FOUND = "retry_bursts_found"
_WITHDRAWN = "retry_bursts_withdrawn"
# A burst only ever grows, so its first request ID and attempt count uniquely identify a version of it.
_BURST_STATE_COLUMNS = ["request_id", "attempts"]
_MAX_DATE_RANGES = 32


def track_retry_bursts(
    requests: DataFrame,
    warehouse: Warehouse,
    max_gap: timedelta = timedelta(hours=1),
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the burst tables. A burst is a sequence of requests with the same body and no gap over `max_gap`."""
    hashed_requests = requests.dropna(subset="body").select(
        "request_id", "received_at", digest("body").alias("body_digest")
    )
    merge_batch = partial(_merge_requests_into_bursts, max_gap=max_gap)
    return commit_each_batch(
        deduplicate_requests(hashed_requests),
        warehouse,
        "retry_bursts",
        merge_batch,
        interval=interval,
    )


def get_current_bursts(tables: Version) -> DataFrame:
    """Return one row per current burst, including single-request bursts.

    The columns are `request_id` (of the first request), `first_at`, `last_at`, `attempts` and `body_digest`.
    """
    return tables[_FOUND].join(tables[_WITHDRAWN], _BURST_STATE_COLUMNS, "left_anti")


def _merge_requests_into_bursts(
    change: Transaction, requests: DataFrame, max_gap: timedelta
) -> None:
    # Retries within one tumbling window of `max_gap` always belong to the same burst. Pre-aggregating them leaves
    # at most one new row per body and window, regardless of retry count, which bounds the window partitions below.
    tumbling_window = F.window(
        "first_at", f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    received_at = F.col("received_at")
    partial_bursts = (
        requests.withColumns(
            {"first_at": received_at, "last_at": received_at, "attempts": F.lit(1)}
        )
        .groupBy("body_digest", tumbling_window)
        .agg(*_build_burst_aggregates())
        .drop("window")
        .withColumn("is_new", F.lit(True))
    )
    if _FOUND in change:
        partial_bursts = partial_bursts.unionByName(
            _find_adjacent_bursts(change, requests, max_gap).withColumn(
                "is_new", F.lit(False)
            )
        )

    body_window = Window.partitionBy("body_digest").orderBy("first_at", "request_id")
    previous_end = F.max("last_at").over(
        body_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    affected_bursts = materialize(
        partial_bursts.withColumn(
            "after_pause", F.col("first_at") - previous_end > F.lit(max_gap)
        )
        .withColumn("burst_no", F.count_if("after_pause").over(body_window))
        .withColumn(
            "is_touched",
            F.bool_or("is_new").over(Window.partitionBy("body_digest", "burst_no")),
        )
        .filter("is_touched")
    )
    run_concurrently(
        change.spark,
        partial(
            change.append,
            _FOUND,
            affected_bursts.groupBy("body_digest", "burst_no")
            .agg(*_build_burst_aggregates())
            .drop("burst_no"),
        ),
        partial(
            change.append,
            _WITHDRAWN,
            affected_bursts.filter(~F.col("is_new")).select(
                *_BURST_STATE_COLUMNS, "first_at", "last_at"
            ),
        ),
    )


def _find_adjacent_bursts(
    tables: Version, requests: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the current bursts that `requests` could extend, scanning both tables only around the request dates."""
    daily_bounds_df = requests.groupBy(F.to_date("received_at")).agg(
        F.min("received_at"), F.max("received_at")
    )
    daily_bounds = sorted(
        (first, last) for _, first, last in daily_bounds_df.dropna().collect()
    )
    # Split at the largest gaps, so that one late request does not widen the filter to every date since.
    split_indices = sorted(
        range(1, len(daily_bounds)),
        key=lambda i: daily_bounds[i - 1][1] - daily_bounds[i][0],
    )[: _MAX_DATE_RANGES - 1]
    range_predicates = [
        (
            F.col("last_at")
            >= timestamp_ntz_literal(daily_bounds[start][0]) - F.lit(max_gap)
        )
        & (
            F.col("first_at")
            <= timestamp_ntz_literal(daily_bounds[end - 1][1]) + F.lit(max_gap)
        )
        for start, end in pairwise(sorted({0, *split_indices, len(daily_bounds)}))
    ]
    time_filter = reduce(or_, range_predicates, F.lit(False))
    return (
        tables[_FOUND]
        .filter(time_filter)
        .join(requests.select("body_digest").distinct(), "body_digest", "left_semi")
        .join(tables[_WITHDRAWN].filter(time_filter), _BURST_STATE_COLUMNS, "left_anti")
    )


def _build_burst_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial bursts into one."""
    return [
        F.min_by("request_id", F.struct("first_at", "request_id")).alias("request_id"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("attempts").alias("attempts"),
    ]
