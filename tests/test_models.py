"""Test the models on held-out data and synthetic cases."""

import random
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tablesweep.models import unusual_runs
from tablesweep.models.forgotten_tables import (
    find_forgotten_scratch_tables,
    run_forgotten_scratch_tables,
)
from tablesweep.models.short_lived import (
    DEFAULT_CUTOFF,
    SHORT_LIVED_THRESHOLD,
    predict_short_lived_tables,
    run_predict_short_lived_tables,
    train_short_lived,
)
from tablesweep.models.unusual_runs import (
    run_unusual_cleanup_runs,
    detect_unusual_cleanup_runs,
)
from tests.awkward_warehouse import generate_edge_case_tables
from tests.support import (
    OWNER,
    after_start,
    to_multiset,
    make_change,
    make_df,
    expected_name_key,
    make_request,
    table,
    write_warehouse,
)


def expected_outcomes(data_dir):
    """Map each CREATE's change ID to ``(is_held_out, is_short_lived)``, computed by brute force."""
    request_times = defaultdict(list)
    for row in pq.read_table(data_dir / "drop_requests.parquet").to_pylist():
        request_times[expected_name_key(row["requested_name"])].append(
            row["requested_at"]
        )
    return {
        row["change_id"]: (
            (created_at := row["changed_at"]) >= DEFAULT_CUTOFF,
            any(
                created_at < ts <= created_at + SHORT_LIVED_THRESHOLD
                for ts in request_times[row["table_name"]]
            ),
        )
        for row in pq.read_table(data_dir / "catalog_changes.parquet").to_pylist()
        if (row["change_type"], row["owner"]) == ("CREATE", OWNER)
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_short_lived_model_outperforms_base_rate(spark, data_root, scale):
    outcomes = expected_outcomes(data_root / scale)
    base_rate = fmean(
        label for is_held_out, label in outcomes.values() if not is_held_out
    )
    labels = {
        change_id: label
        for change_id, (is_held_out, label) in outcomes.items()
        if is_held_out
    }
    predictions = run_predict_short_lived_tables(
        spark, str(data_root / scale)
    ).collect()
    assert sorted(row.change_id for row in predictions) == sorted(labels)
    assert all(0 < row.p_short_lived < 1 for row in predictions)
    brier_score = fmean(
        (row.p_short_lived - labels[row.change_id]) ** 2 for row in predictions
    )
    assert brier_score < 0.7 * fmean(
        (base_rate - label) ** 2 for label in labels.values()
    )


def test_training_ignores_data_at_or_after_cutoff(spark):
    data = generate_edge_case_tables(5)
    cutoff = after_start(hours=24)

    def train_model(changes, requests):
        log_dfs = make_df(spark, changes, "catalog_changes"), make_df(
            spark, requests, "drop_requests"
        )
        return to_multiset(train_short_lived(*log_dfs, cutoff))

    full_data_model = train_model(data["catalog_changes"], data["drop_requests"])
    assert full_data_model
    assert full_data_model == train_model(
        [row for row in data["catalog_changes"] if row["changed_at"] < cutoff],
        [row for row in data["drop_requests"] if row["requested_at"] < cutoff],
    )


def test_unseen_name_is_scored_by_prefix(spark):
    def make_create_events(names):
        rows = [make_change(i, "CREATE", name) for i, name in enumerate(names)]
        return make_df(spark, rows * 2, "catalog_changes")

    def train_and_predict(cutoff):
        model = train_short_lived(
            history_df, make_df(spark, requests, "drop_requests"), cutoff
        )
        predictions_df = predict_short_lived_tables(
            model, make_create_events(["TMP_NEW", "DIM_NEW", ""])
        )
        return {name: p for _, name, p in predictions_df.collect()}

    history_df = make_create_events(
        [f"{prefix}_{i}" for prefix in ("TMP", "DIM") for i in range(30)]
    )
    requests = [make_request(i, f"tmp_{i}", after_start(hours=6)) for i in range(30)]
    scores = train_and_predict(after_start(days=1))
    assert scores["DIM_NEW"] < 0.1 < scores[""] < 0.9 < scores["TMP_NEW"]
    assert set(train_and_predict(after_start(days=-1)).values()) == {0.5}


def collect_forgotten_tables(spark, requests, changes):
    log_dfs = make_df(spark, requests, "drop_requests"), make_df(
        spark, changes * 2, "catalog_changes"
    )
    return to_multiset(find_forgotten_scratch_tables(*log_dfs).drop("p_short_lived"))


def test_flags_only_overdue_likely_scratch_tables_as_forgotten(spark):
    names = ["TMP_LEFT", "TMP_REQUESTED", "TMP_DROPPED", "TMP_REPLACED"]
    names += [f"DIM_{i}" for i in range(20)]
    changes = [make_change(i, "CREATE", name) for i, name in enumerate(names)]
    changes += [
        make_change(50, "CREATE", "TMP_REPLACED", after_start(days=27)),
        make_change(51, "DROP", names[2]),
    ]
    changes += [
        make_change(100 + i, "CREATE", f"TMP_{i}", after_start(days=i))
        for i in range(28)
    ]
    requests = [
        make_request(100 + i, f"tmp_{i}", after_start(days=i, hours=1))
        for i in range(28)
    ]
    requests += [
        make_request(1, "tmp_left", after_start(hours=-1)),
        make_request(2, "tmp_requested", after_start(days=9)),
    ]
    assert collect_forgotten_tables(
        spark, [*requests, make_request(3, None)], changes
    ) == {(0, "TMP_LEFT", after_start()): 1}


@pytest.mark.parametrize("n_tables", [1, 5])
def test_flags_no_tables_as_forgotten_without_evidence(spark, n_tables):
    changes = [
        make_change(i, "CREATE", f"DIM_{i}", after_start(days=365))
        for i in range(n_tables)
    ]
    assert not collect_forgotten_tables(
        spark, [make_request(1, "other", after_start(days=366))], changes
    )


def test_forgotten_tables_in_sample_data_are_not_short_lived(spark, data_root):
    outcomes = expected_outcomes(data_root / "sf0.01")
    report = run_forgotten_scratch_tables(spark, str(data_root / "sf0.01")).collect()
    assert {outcomes[row.change_id] for row in report} == {
        (False, False),
        (True, False),
    }
    assert len({row.table_name for row in report}) == len(report)


def test_flags_injected_anomalies_but_not_recurring_patterns(spark):
    rng = random.Random(0)
    baseline_names = [f"tmp_{i}" for i in range(40)]
    runs = {
        run_id: ("build.sql", rng.sample(baseline_names, rng.randint(3, 5)))
        for run_id in range(60)
    }
    # sweep.sql requests many new names on every run, so these runs are not anomalous.
    runs |= {
        run_id: ("sweep.sql", [f"x{run_id}_{i}" for i in range(50)])
        for run_id in range(60, 70)
    }
    runs[100] = ("build.sql", ["gold_0", "gold_1", "gold_2", "gold_3"])
    runs[101] = ("build.sql", baseline_names)
    runs[102] = ("build.sql", ["no_0", "no_1", "no_2", "no_3"])
    runs[103] = ("first_run.sql", [f"gold_{i}" for i in range(9)])
    runs[104] = ("build.sql", [None, ""])
    runs[105] = runs[100]
    request_specs = [
        (run_id, script, name)
        for run_id, (script, names) in runs.items()
        for name in names
    ]
    requests = [
        make_request(i, name, run_id=run_id, script=s)
        for i, (run_id, s, name) in enumerate(request_specs)
    ]
    gold_tables = [table(i, f"GOLD_{i}", num_rows=i or None) for i in range(9)]
    tables_df = make_df(spark, gold_tables, "all_tables")

    report = detect_unusual_cleanup_runs(
        tables_df, make_df(spark, requests * 2, "drop_requests")
    ).collect()
    assert sorted(row.run_id for row in report) == sorted(runs)
    assert {
        row.run_id: (row.reasons, row.rows_at_risk) for row in report if row.is_unusual
    } == {
        100: ("new_names,new_tables", 6),
        101: ("many_names", 0),
        102: ("new_names", 0),
    }
    unscored_runs = {row.run_id: row for row in report if row.is_unusual is None}
    assert unscored_runs.keys() == {0, 1, 2, 60, 61, 62, 103}
    assert (unscored_runs[103].reasons, unscored_runs[103].rows_at_risk) == (
        "no_history",
        36,
    )


def test_anomaly_rate_is_low_on_sample_data(spark, data_root):
    report = run_unusual_cleanup_runs(spark, str(data_root / "sf0.01")).collect()
    assert 0 < fmean(row.is_unusual for row in report if row.score is not None) < 0.03


def test_edge_case_runs_with_history_have_finite_scores(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(unusual_runs, "MIN_EARLIER_RUNS", 1)
    data_dir = write_warehouse(tmp_path, **generate_edge_case_tables(6))
    report = run_unusual_cleanup_runs(spark, str(data_dir)).collect()
    assert sorted(row.n_earlier_runs for row in report) == [0, 0, 1, 1, 2, 2]
    assert all(
        None not in row and 0 <= row.score < 100 for row in report if row.n_earlier_runs
    )
