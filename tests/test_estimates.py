"""Test that approximate jobs stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesweep.audits.volume import (
    distinct_names_per_day,
    frequent_names,
    run_distinct_names_per_day,
    run_frequent_names,
)
from tablesweep.operators.prescreen import run_prescreen_requests
from tests.awkward_warehouse import generate_edge_case_tables
from tests.support import (
    OWNER,
    after_start,
    to_multiset,
    make_df,
    expected_name_key,
    make_request,
    write_warehouse,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path):
    if request.param == "sample":
        return data_root / "sf0.1"
    return write_warehouse(
        tmp_path, **(generate_edge_case_tables(4) if request.param == "awkward" else {})
    )


def read(data_dir, table_name, *columns):
    return list(
        to_multiset(
            pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
        ).elements()
    )


def read_table_names(data_dir):
    tables = read(data_dir, "all_tables", "owner", "table_name")
    return {name for owner, name in tables if owner == OWNER}


def test_prescreen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    table_names = read_table_names(data_dir)
    screened_rows = to_multiset(run_prescreen_requests(spark, str(data_dir)))
    requests = read(data_dir, "drop_requests", "request_id", "requested_name")
    assert Counter(row[:2] for row in screened_rows.elements()) == Counter(
        (request_id, expected_name_key(name)) for request_id, name in requests
    )
    accepted_keys = {
        key for _, key, maybe_exists in screened_rows if maybe_exists is True
    }
    rejected_keys = {
        key for _, key, maybe_exists in screened_rows if maybe_exists is False
    }
    assert accepted_keys | rejected_keys == {
        expected_name_key(name) for _, name in requests
    }
    assert not rejected_keys & (table_names | accepted_keys)
    assert None not in accepted_keys
    assert len(accepted_keys - table_names) <= 0.01 * len(rejected_keys) + 1


def test_stored_summary_is_much_smaller_than_raw_names(spark, data_root, tmp_path):
    run_prescreen_requests(
        spark, str(data_root / "sf0.1"), summary_dir=str(tmp_path / "summary")
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < sum(map(len, read_table_names(data_root / "sf0.1"))) / 10


def test_reports_all_frequent_names_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        expected_name_key(n)
        for (n,) in read(data_dir, "drop_requests", "requested_name")
        if n
    )
    approx_counts = dict(run_frequent_names(spark, str(data_dir)).collect())
    total = exact_counts.total()
    assert approx_counts.keys() >= {
        key for key, n in exact_counts.items() if n >= 0.005 * total
    }
    assert approx_counts.keys() <= {
        key for key, n in exact_counts.items() if n >= 0.004 * total
    }
    assert all(
        abs(n - exact_counts[key]) <= 0.0005 * total for key, n in approx_counts.items()
    )


def test_detects_name_at_frequency_threshold_despite_long_tail(spark):
    row_id = F.col("id")
    name = (
        F.when(row_id % 200 == 0, "at")
        .when(row_id % 256 == 1, "below")
        .otherwise(row_id.cast("string"))
    )
    estimates = frequent_names(
        spark.range(1_000_000).select(name.alias("requested_name"))
    ).collect()
    assert [key for key, _ in estimates] == ["AT"]
    assert estimates[0].approx_rows == pytest.approx(5000, abs=500)


def test_frequent_names_handles_empty_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    requests_df = make_df(spark, [make_request(1, "a")], "drop_requests")
    assert frequent_names(requests_df).collect() == [("A", 1)]


def test_daily_and_weekly_distinct_counts_are_within_error_bounds(spark, data_dir):
    names_by_day = defaultdict(set)
    for name, requested_at in read(
        data_dir, "drop_requests", "requested_name", "requested_at"
    ):
        if name:
            names_by_day[requested_at.date()].add(expected_name_key(name))
    estimates = run_distinct_names_per_day(spark, str(data_dir)).collect()
    assert sorted(row.request_date for row in estimates) == sorted(names_by_day)
    for day, daily_estimate, weekly_estimate in estimates:
        weekly_names = set().union(
            *(names_by_day[day - timedelta(offset)] for offset in range(7))
        )
        assert daily_estimate == pytest.approx(len(names_by_day[day]), rel=0.03)
        assert weekly_estimate == pytest.approx(len(weekly_names), rel=0.03)


def test_rolling_window_spans_seven_calendar_days_and_omits_empty_days(spark):
    rows = [
        make_request(day, f"t{day}", after_start(days=day)) for day in (0, 6, 7, 20)
    ]
    requests_df = make_df(
        spark, [*rows, make_request(3, "", after_start(days=3))], "drop_requests"
    )
    expected = {
        (after_start(days=day).date(), 1, n)
        for day, n in [(0, 1), (6, 2), (7, 2), (20, 1)]
    }
    assert set(to_multiset(distinct_names_per_day(requests_df))) == expected
