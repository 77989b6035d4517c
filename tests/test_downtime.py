"""Test view downtime when many views depend on the same frequently changed tables."""

import random
from pathlib import Path
from unittest.mock import Mock

from pyspark.sql import functions as F

from tablesweep.audits import downtime
from tablesweep.operators import timeline
from tests.support import (
    OWNER,
    after_start,
    assert_matches_sql,
    make_change,
    largest_partition_share,
    table,
    write_warehouse,
)

N_VIEWS, N_CHANGES = 300, 600


def view(view_id, *source_names):
    sources = [{"owner": OWNER, "object_name": name} for name in source_names]
    return {
        "view_id": view_id,
        "owner": OWNER,
        "view_name": f"V{view_id}",
        "sources": sources,
    }


def test_hot_table_history_is_not_replicated_per_view(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    cold_tables = [f"Q{i}" for i in range(N_VIEWS)]
    changed_tables = ["A", "B"] * N_CHANGES + cold_tables * 2
    write_warehouse(
        tmp_path,
        all_tables=[table(i, name) for i, name in enumerate(["A", "B", *cold_tables])],
        all_views=[
            *(view(i, "A", "B", name) for i, name in enumerate(cold_tables)),
            view(-1, "B"),
        ],
        catalog_changes=[
            make_change(
                i,
                rng.choice(["CREATE", "DROP"]),
                name,
                after_start(seconds=rng.randrange(3000)),
            )
            for i, name in enumerate(changed_tables)
        ],
    )
    totals_spy = Mock(wraps=downtime.with_earlier_totals)
    monkeypatch.setattr(downtime, "with_earlier_totals", totals_spy)
    sql = (
        Path(downtime.__file__)
        .with_name("view_downtime.sql")
        .read_text(encoding="utf-8")
    )
    result_df = downtime.run_view_downtime(spark, str(tmp_path))
    assert assert_matches_sql(result_df, sql, tmp_path) == N_VIEWS + 1
    for df, key, *_ in (call.args for call in totals_spy.call_args_list):
        assert df.count() < len(changed_tables)
        assert df.groupBy(key, "at").count().agg(F.max("count")).first()[0] <= 3


def test_running_totals_distribute_subsecond_burst_across_partitions(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(timeline, "SLICE_ROWS", 200)
    timestamp_expr = "CAST(timestamp_micros(id) AS timestamp_ntz) AS at"
    df = spark.range(20_000).selectExpr(
        "'hot' AS key", timestamp_expr, "id", "0 AS slice"
    )
    totals_df = timeline.with_earlier_totals(
        df, "key", ["at"], {"n": (F.sum, F.lit(1))}
    )
    assert totals_df.filter(F.zeroifnull("n") == F.col("id")).count() == 20_000
    assert largest_partition_share(totals_df.filter("n > 0")) < 0.35
