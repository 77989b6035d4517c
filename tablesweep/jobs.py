"""Registry of jobs that run on a folder of input tables, keyed by name. None drops a live table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tablesweep.audits import (
    contention,
    downtime,
    history,
    misses,
    reruns,
    runs,
    typos,
    unsafe_names,
    visibility,
    volume,
)
from tablesweep.inventory import purge, tracking
from tablesweep.models import forgotten_tables, short_lived, unusual_runs
from tablesweep.operators import matching, prescreen
from tablesweep.plans import (
    approval,
    candidates,
    drop_plan,
    foreign_keys,
    grants,
    storage,
    views,
)
from tablesweep.streaming import hourly_requests, inventory, not_rebuilt, pending_drops

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__.removeprefix("run_"): job
    for job in (
        matching.run_normalize_names,
        matching.run_find_tables,
        matching.run_tables_exist,
        prescreen.run_prescreen_requests,
        drop_plan.run_plan_drops,
        drop_plan.run_namesakes_left_elsewhere,
        drop_plan.run_stale_plan_check,
        storage.run_space_freed_by_plan,
        storage.run_files_left_behind,
        storage.run_shared_folder_hazards,
        foreign_keys.run_drops_blocked_by_keys,
        foreign_keys.run_safe_drop_order,
        foreign_keys.run_foreign_key_cycles,
        views.run_views_broken_by_plan,
        grants.run_grants_lost_by_plan,
        approval.run_approve_drop_plan,
        candidates.run_cleanup_candidates,
        misses.run_explain_missed_requests,
        misses.run_unreachable_tables,
        misses.run_dead_cleanup_calls,
        typos.run_suggest_intended_tables,
        unsafe_names.run_unsafe_name_audit,
        runs.run_cleanup_run_report,
        contention.run_contested_drop_requests,
        visibility.run_tables_exist_for_caller,
        visibility.run_drops_refused_for_caller,
        history.run_call_outcomes,
        history.run_table_lifetimes,
        reruns.run_unguarded_creates,
        downtime.run_view_downtime,
        volume.run_frequent_names,
        volume.run_distinct_names_per_day,
        purge.run_purge_stored_inventory,
        tracking.run_refresh_inventory,
        short_lived.run_predict_short_lived_tables,
        forgotten_tables.run_forgotten_scratch_tables,
        unusual_runs.run_unusual_cleanup_runs,
        pending_drops.run_stream_drop_plan,
        hourly_requests.run_stream_hourly_requests,
        inventory.run_stream_inventory,
        not_rebuilt.run_stream_drops_not_rebuilt,
    )
}
