"""Report tests with small hand-written inputs, one row per rule, and explicit expected results.

All names are fictional, including those that look like SQL.
"""

from collections import Counter
from datetime import datetime

import pytest

from tablesweep.jobs import JOBS
from tests.support import (
    OWNER,
    START,
    after_start,
    to_multiset,
    make_change,
    make_request,
    table,
    write_warehouse,
)

MICROS_PER_HOUR = 3_600_000_000


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **input_tables):
        assert to_multiset(
            JOBS[job_name](spark, str(write_warehouse(tmp_path, **input_tables)))
        ) == Counter(expected)

    return assert_job_output


def tables(*names):
    return [table(table_id, name) for table_id, name in enumerate(names, 1)]


def make_duplicated_requests(*names):
    """Return two copies of a request for each name to simulate duplicate delivery."""
    return [
        make_request(request_id, name) for request_id, name in enumerate(names, 1)
    ] * 2


def view(view_id, name, *sources):
    return (
        view_id,
        OWNER,
        name,
        [{"owner": OWNER, "object_name": s} for s in sources],
        None,
    )


def keys(*child_parent_pairs):
    return [
        (fk_id, "FK", child, parent)
        for fk_id, (child, parent) in enumerate(child_parent_pairs, 1)
    ]


def test_missed_request_reports_first_matching_reason(check):
    reasons = {
        None: "blank",
        "": "blank",
        " \t": "blank",
        "v": "view",
        "lower": "stored_case",
        " b": "other_owner",
        " x.a": "padded",
        "x.y.a": "qualified",
        '"a"': "quoted",
        ' "a"': "absent",
        " v": "absent",
    }
    other_owner_tables = [
        table(10 + i, n, owner="X") for i, n in enumerate([" \t", "V", "LOWER", " B"])
    ]
    check(
        "explain_missed_requests",
        [
            (request_id, *name_and_reason)
            for request_id, name_and_reason in enumerate(reasons.items(), 1)
        ],
        all_tables=tables("A", "B", "X.A", "v", "Lower") + other_owner_tables,
        all_views=[view(1, "V"), view(2, "A")],
        drop_requests=make_duplicated_requests(*reasons, "a", "x.a"),
    )


PERMISSION_TABLES = {
    "all_tables": tables("BY_ROLE", "OPEN", "PRIVATE"),
    "table_grants": [
        (1, "TOP", "SELECT"),
        (2, "ANYONE", "INSERT"),
        (3, "ann", "SELECT"),
    ],
    "role_members": [
        ("LOW", "ANN"),
        ("TOP", "LOW"),
        ("LOW", "TOP"),
        ("ANYONE", "PUBLIC"),
    ]
    + [("ADMINS", "CY"), ("DROPPERS", "ADMINS")],
    "system_privileges": [("DROPPERS", "DROP ANY TABLE"), ("BOB", "DROP ANY VIEW")],
    "drop_requests": [
        make_request(1, "by_role", caller="ANN", script="a.sql"),
        make_request(2, "by_role", caller="CY"),
        *[make_request(3, "open", caller="BOB")] * 2,
        make_request(4, "private", caller="ANN"),
        make_request(5, "private", caller=OWNER),
        make_request(6, None, caller=OWNER),
        make_request(7, "open", caller="CY"),
    ],
}


def test_visibility_is_inherited_through_nested_roles_and_public(check):
    expected = [
        (1, "ANN", 1, "visible"),
        (2, "CY", 1, "hidden"),
        (3, "BOB", 2, "visible"),
    ]
    expected += [
        (4, "ANN", 3, "hidden"),
        (5, OWNER, 3, "visible"),
        (6, OWNER, None, "missing"),
    ]
    check(
        "tables_exist_for_caller",
        [*expected, (7, "CY", 2, "visible")],
        **PERMISSION_TABLES,
    )


def test_drop_of_visible_table_is_refused_without_drop_privilege(check):
    expected = [(1, "ANN", "a.sql", 1, "BY_ROLE"), (3, "BOB", None, 2, "OPEN")]
    check("drops_refused_for_caller", expected, **PERMISSION_TABLES)


def test_lost_grants_on_requested_tables_are_deduplicated(check):
    check(
        "grants_lost_by_plan",
        [(1, OWNER, "A", "PUBLIC", "SELECT"), (1, OWNER, "A", "PUBLIC", "select")],
        all_tables=[*tables("A", "B", "C"), table(4, "A", owner="X")],
        table_grants=[(i, "PUBLIC", "SELECT") for i in (1, 1, 3, 4, 9)]
        + [(1, "PUBLIC", "select")],
        drop_requests=make_duplicated_requests("a", "A", "b", None),
    )


def test_approval_reports_first_hold_reason_and_ignores_foreign_keys_of_dropped_tables(
    check,
):
    outcomes = {
        "REBUILT": ("recreated", None),
        "GONE": ("gone", None),
        "VIEWED": ("read_by_view", None),
        "OF_GONE": (None, 1),
        "OF_UNASKED_GONE": (None, 1),
        "OF_REBUILT": ("foreign_key", None),
        "OF_APPROVED": (None, 2),
    }
    shared_folder_tables = [
        table(8, "SHARED", folder="/w/s"),
        table(9, "OTHER", owner="X", folder="/w/s/x"),
    ]
    check(
        "approve_drop_plan",
        [(i, name, *outcomes[name]) for i, name in enumerate(outcomes, 1)]
        + [(8, "SHARED", "shared_folder", None)],
        all_tables=[
            *tables(*outcomes),
            *shared_folder_tables,
            table(10, "UNASKED", owner="X"),
        ],
        drop_requests=make_duplicated_requests(*outcomes, "shared"),
        catalog_changes=[
            *(make_change(1, "DROP", "REBUILT"), make_change(2, "CREATE", "REBUILT")),
            *(
                make_change(3, "DROP", "GONE"),
                make_change(4, "DROP", "UNASKED", owner="X"),
            ),
        ],
        all_views=[view(1, "V", "VIEWED", "REBUILT")],
        foreign_keys=keys((2, 4), (10, 5), (1, 6), (4, 7)),
    )


def test_cleanup_candidates_exclude_referenced_or_recently_used_tables(check):
    cutoff = datetime(2024, 12, 1)
    before_cutoff = datetime(2024, 11, 30)
    check(
        "cleanup_candidates",
        [
            (1, "IDLE", datetime(2024, 1, 1), None),
            (6, "READ_LONG_AGO", before_cutoff, 5),
        ],
        all_tables=[
            *tables("IDLE", "ASKED", "ALTERED", "VIEWED", "PARENT"),
            table(6, "READ_LONG_AGO", last_read_at=before_cutoff, num_rows=5),
            table(7, "READ", last_read_at=cutoff),
            table(8, "NEW", created_at=cutoff),
            table(9, "FOREIGN", owner="X"),
        ],
        drop_requests=make_duplicated_requests("asked", " idle"),
        catalog_changes=[
            make_change(1, "ALTER", "ALTERED"),
            make_change(2, "DROP", "IDLE", owner="X"),
        ],
        all_views=[view(1, "V", "VIEWED")],
        foreign_keys=keys((1, 5), (1, 1)),
    )


def test_run_report_counts_blank_matched_and_missed_requests(check):
    names = ["a", "A", "b", "nothing", "", None]
    requests = [
        make_request(i, name, after_start(hours=i), run_id=7)
        for i, name in enumerate(names)
    ]
    check(
        "cleanup_run_report",
        [(7, 6, 2, 3, 1, 2, START, after_start(hours=5))],
        all_tables=tables("A", "B"),
        drop_requests=[*requests, *requests, make_request(9, "a")],
    )


def test_cleanup_call_is_dead_if_table_never_existed(check):
    name_run_pairs = [
        ("typo", 1),
        ("TYPO", 1),
        ("typo", None),
        ("a", 1),
        ("later", 1),
        ("", 1),
    ]
    requests = [
        make_request(i, name, after_start(hours=i), run_id=run_id, script="s")
        for i, (name, run_id) in enumerate(name_run_pairs)
    ]
    check(
        "dead_cleanup_calls",
        [("s", "TYPO", 3, 1, after_start(hours=2))],
        all_tables=[table(1, "A"), table(2, "TYPO", owner="X")],
        drop_requests=[*requests, *requests, make_request(9, "by_hand")],
        catalog_changes=[
            make_change(1, "CREATE", "LATER", after_start(days=1)),
            make_change(2, "DROP", "TYPO"),
        ],
    )


def test_suggestions_have_edit_distance_of_one(check):
    check(
        "suggest_intended_tables",
        [("USERS", 1, "USER", 2), ("USE", 1, "USER", 1), ("USE", 2, "USED", 1)]
        + [("UXER", 1, "USER", 1)],
        all_tables=[*tables("USER", "USED"), table(3, "USES", owner="X")],
        drop_requests=make_duplicated_requests(
            "users", "Users", "use", "uxer", "usre", "user"
        ),
    )


def test_unsafe_name_audit_reports_matched_and_at_risk_tables(check):
    check(
        "unsafe_name_audit",
        [(2, "a purge --", 2, 1), (3, "$b", 3, None)],
        all_tables=tables("A", "A PURGE --", "$B"),
        drop_requests=make_duplicated_requests(
            "a", "a purge --", "$b", "a; no such table"
        ),
    )


def test_names_with_lowercase_are_reported_unreachable_with_any_uppercase_match(check):
    check(
        "unreachable_tables",
        [(2, "Ab", 1), (3, "c", None)],
        all_tables=tables("AB", "Ab", "c", "é")
        + [table(ord(n), n, owner="X") for n in "Cd"],
    )


def test_create_is_guarded_only_by_previous_event_in_same_run(check):
    def make_create_event(change_id, hours, run_id):
        return make_change(
            change_id,
            "CREATE",
            "A",
            after_start(hours=hours),
            run_id=run_id,
            script="s",
        )

    check(
        "unguarded_creates",
        [("s", OWNER, "A", 4, 2, after_start(hours=2))],
        drop_requests=[make_request(1, "a", run_id=1), make_request(2, " a", run_id=2)],
        catalog_changes=[
            *(
                make_create_event(1, 0, 1),
                make_create_event(1, 0, 1),
                make_create_event(2, 1, 1),
                make_create_event(3, 2, 2),
            ),
            *(
                make_change(4, "DROP", "A", run_id=3),
                make_create_event(5, 3, 3),
                make_create_event(6, 4, None),
            ),
        ],
    )


def test_view_downtime_merges_overlapping_and_adjacent_intervals(check):
    outages = [
        ("A", 0, 1),
        ("A", 2, 3),
        ("A", 5, 7),
        ("B", 1, 2),
        ("B", 6, None),
        ("C", 4, 4),
    ]
    outages += [("UNKNOWN", 0, None)]
    check(
        "view_downtime",
        [
            (1, 3, 4 * MICROS_PER_HOUR, None),
            (2, 2, 3 * MICROS_PER_HOUR, after_start(hours=5)),
        ],
        all_tables=tables("A", "B", "C"),
        all_views=[
            view(1, "V", "A", "V"),
            view(2, "W", "V", "B"),
            view(3, "X", "C", "UNKNOWN"),
        ],
        drop_requests=[
            make_request(i, n, after_start(hours=h))
            for i, (n, h, _) in enumerate(outages)
        ],
        catalog_changes=[
            make_change(i, "CREATE", n, after_start(hours=h))
            for i, (n, _, h) in enumerate(outages)
            if h
        ],
    )
