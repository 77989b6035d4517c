"""Tests for the streaming jobs across micro-batches, shutdowns and restarts."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablesweep import Warehouse, streaming
from tablesweep.streaming import runtime
from tablesweep.streaming.hourly_requests import (
    get_hourly_counts_table,
    stream_hourly_requests,
)
from tablesweep.streaming.inventory import stream_inventory, get_streamed_inventory
from tablesweep.streaming.live_drops import stream_apply_drops
from tablesweep.streaming.not_rebuilt import (
    RebuildAlerts,
    prune_redundant_events,
    stream_drops_not_rebuilt,
)
from tablesweep.streaming.pending_drops import get_pending_drops_table, stream_drop_plan
from tablesweep.streaming.runtime import (
    deduplicate_requests,
    read_log_stream,
    replay_log,
    start_job,
)
from tests.support import (
    after_start,
    to_multiset,
    make_change,
    create_tables,
    make_df,
    list_live_tables,
    get_physical_plan,
    make_request,
    table,
    to_arrow,
)

# Maps each job name to (start function, result reader).
JOBS = {
    "stream_drop_plan": (
        lambda tables_df, requests_df, _, job_dir: stream_drop_plan(
            tables_df, requests_df, job_dir
        ),
        lambda spark, job_dir: get_pending_drops_table(spark, job_dir).read(),
    ),
    "stream_hourly_requests": (
        lambda tables_df, requests_df, _, job_dir: stream_hourly_requests(
            tables_df, requests_df, job_dir
        ),
        lambda spark, job_dir: get_hourly_counts_table(spark, job_dir).read(),
    ),
    "stream_inventory": (
        stream_inventory,
        lambda spark, job_dir: get_streamed_inventory(spark, job_dir).status(),
    ),
    "stream_drops_not_rebuilt": (
        stream_drops_not_rebuilt,
        lambda spark, job_dir: RebuildAlerts(spark, job_dir).unanswered(),
    ),
}


class FileStreamSource:
    """A directory of Parquet log files, streamed one file per micro-batch."""

    def __init__(self, spark, tmp_path, log_name):
        self.spark = spark
        self.log = log_name
        self.folder = tmp_path / log_name
        self.folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(to_arrow(rows, self.log), self.folder / f"{file_index}.parquet")

    def stream(self):
        return read_log_stream(
            self.spark, self.log, str(self.folder), files_per_batch=1
        )


@pytest.fixture
def requests(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "drop_requests")


@pytest.fixture
def changes(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "catalog_changes")


@pytest.fixture
def job_dir(tmp_path):
    return str(tmp_path / "job")


def test_late_create_resolves_alert_and_redelivery_does_not_reopen_it(
    spark, requests, changes, job_dir
):
    tables_df = make_df(spark, [table(1, "A"), table(2, "B")], "all_tables")
    before_midnight = after_start(hours=22, minutes=30)
    request_rows = [
        make_request(1, "a", before_midnight),
        make_request(2, "b", after_start(days=9)),
    ]

    def run_and_get_alerts(due_by=None):
        query = stream_drops_not_rebuilt(
            tables_df, requests.stream(), changes.stream(), job_dir
        )
        query.awaitTermination()
        return sorted(
            row[0] for row in RebuildAlerts(spark, job_dir).unanswered(due_by).collect()
        )

    requests.deliver(request_rows)
    assert run_and_get_alerts() == [1, 2]
    assert run_and_get_alerts(due_by=after_start(days=9, minutes=59)) == [1]
    changes.deliver(
        [make_change(1, "CREATE", "A", before_midnight + timedelta(hours=1))]
    )
    assert run_and_get_alerts() == [2]
    for _ in range(2):
        requests.deliver(request_rows)
    assert run_and_get_alerts() == [2]


def test_alert_job_reads_each_log_row_once(
    spark, requests, changes, job_dir, as_if_huge
):
    spark.catalog.clearCache()
    tables_df = make_df(spark, [table(1, "A"), table(2, "B")], "all_tables")
    requests.deliver([make_request(i, "ab"[i % 2]) for i in range(40)])
    changes.deliver([make_change(1, "CREATE", "A")])
    original_conf = spark.conf.getAll
    query = stream_drops_not_rebuilt(
        tables_df, requests.stream(), changes.stream(), job_dir
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 41
    assert RebuildAlerts(spark, job_dir).unanswered().count() == 20
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert spark.conf.getAll == original_conf


def test_alert_job_handles_nulls_duplicate_ids_and_empty_batches(
    spark, requests, changes, job_dir, as_if_huge
):
    tables_df = make_df(spark, [table(1, "A"), table(2, "B")], "all_tables")
    next_day = after_start(days=1)
    invalid_rows = [
        make_request(1, None),
        make_request(2, ""),
        make_request(3, "a", None),
    ]
    request_rows = [
        make_request(4, "a", caller=None),
        make_request(5, "b"),
        make_request(5, "b", next_day),
    ]
    for rows in (
        invalid_rows,
        [*request_rows, *request_rows, make_request(None, "a")],
        [],
    ):
        requests.deliver(rows)

    def run_and_get_alerts():
        query = stream_drops_not_rebuilt(
            tables_df, requests.stream(), changes.stream(), job_dir
        )
        query.awaitTermination()
        return to_multiset(RebuildAlerts(spark, job_dir).unanswered())

    unresolved_alerts = {
        (4, 1, None, after_start()): 1,
        (5, 2, "ETL", after_start()): 1,
    }
    assert run_and_get_alerts() == {**unresolved_alerts, (5, 2, "ETL", next_day): 1}
    create_events = [(None, after_start()), ("A", None), ("B", next_day)]
    changes.deliver(
        [
            make_change(1, "CREATE", name, changed_at)
            for name, changed_at in create_events
        ]
    )
    assert run_and_get_alerts() == unresolved_alerts


def test_pruning_keeps_distinct_requests_and_first_and_last_create_per_hour(spark):
    request_rows = [
        (1, 7, "app", after_start(minutes=5), None),
        (2, 7, None, after_start(minutes=5), None),
    ]
    creates_by_minute = {
        minute: (None, 7, None, None, after_start(minutes=minute))
        for minute in range(61)
    }
    events_df = spark.createDataFrame(
        request_rows * 50 + list(creates_by_minute.values()),
        "request_id long, table_id long, caller string,"
        " requested_at timestamp_ntz, changed_at timestamp_ntz",
    )
    expected = [
        *request_rows,
        creates_by_minute[0],
        creates_by_minute[59],
        creates_by_minute[60],
    ]
    assert to_multiset(prune_redundant_events(events_df)) == dict.fromkeys(expected, 1)


def test_stored_alerts_are_sorted_by_day_and_support_filter_pushdown(spark, job_dir):
    alerts_table = RebuildAlerts(spark, job_dir).alerts
    day_expr = "DATE '2025-03-01' + int(id % 28) AS day"
    for n_rows in (5000, 10):
        alerts_table.upsert(
            spark.range(n_rows).selectExpr(
                day_expr, "id AS request_id", "false AS answered"
            )
        )
    files = list(Path(job_dir).rglob("*.parquet"))
    for file in files:
        days = pq.read_table(file)["day"].to_pylist()
        assert days == sorted(days)
    assert len({file.parent for file in files}) == 2
    assert "EqualTo(day,2025-03-09)" in get_physical_plan(
        alerts_table.read().filter("day = DATE '2025-03-09'")
    )


def test_out_of_order_requests_are_counted_exactly_once(spark, requests, job_dir):
    first_request = make_request(1, "a")
    late_request = make_request(3, "a", after_start(days=-30))
    for rows in (
        [first_request],
        [make_request(2, "a", after_start(days=5))],
        [late_request, first_request],
    ):
        requests.deliver(rows)
        tables_df = make_df(spark, [table(1, "A")], "all_tables")
        stream_drop_plan(tables_df, requests.stream(), job_dir).awaitTermination()
    expected = (1, "A", 3, after_start(days=-30), after_start(days=5))
    assert to_multiset(get_pending_drops_table(spark, job_dir).read()) == {expected: 1}


def test_most_duplicates_are_removed_before_reaching_state_store(requests, job_dir):
    requests.deliver([make_request(i if i % 3 else 0, "a") for i in range(30_000)])
    stream_df = deduplicate_requests(requests.stream())
    batch_sizes = []
    query = start_job(
        stream_df, job_dir, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query.awaitTermination()
    assert batch_sizes == [20_001]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_redelivered_request_does_not_drop_rebuilt_table(
    spark, new_schema, requests, job_dir
):
    schema = new_schema()
    for request_id, expected_tables in [(1, set()), (1, {"A"}), (2, set())]:
        if not list_live_tables(spark, schema):
            create_tables(spark, schema, "a")
        requests.deliver([make_request(request_id, "a")])
        stream_apply_drops(requests.stream(), job_dir, schema).awaitTermination()
        assert list_live_tables(spark, schema) == expected_tables


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_delivers_full_log_in_multiple_batches(
    spark, tmp_path, job_dir, n_files
):
    log_df = make_df(
        spark, [make_request(i % 90, "a") for i in range(100)], "drop_requests"
    )
    log_df.repartition(n_files).write.parquet(str(tmp_path / "drop_requests.parquet"))
    stream_df = replay_log(Warehouse(spark, str(tmp_path)), "drop_requests")
    batches = []
    original_conf = spark.conf.getAll
    start_job(
        stream_df, job_dir, lambda batch_df, _: batches.append(to_multiset(batch_df))
    ).awaitTermination()
    assert len(batches) == 3
    assert sum(batches[1:], batches[0]) == to_multiset(log_df)
    assert spark.conf.getAll == original_conf


def test_replay_of_large_log_respects_max_batch_bytes(
    spark, tmp_path, job_dir, monkeypatch
):
    log_df = make_df(spark, [make_request(i, "a") for i in range(100)], "drop_requests")
    log_df.repartition(10).write.parquet(str(tmp_path / "drop_requests.parquet"))
    max_file_bytes = max(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
    monkeypatch.setattr(runtime, "MAX_BATCH_BYTES", 2 * max_file_bytes)
    stream_df = replay_log(Warehouse(spark, str(tmp_path)), "drop_requests")
    batches = []
    start_job(
        stream_df, job_dir, lambda batch_df, _: batches.append(to_multiset(batch_df))
    ).awaitTermination()
    assert len(batches) == 5
    assert sum(batches[1:], batches[0]) == to_multiset(log_df)
