"""Test name normalization, table lookups and their query plans."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesweep import Warehouse, count_tables, find_tables, normalize_names
from tablesweep.functions.names import is_plain_name
from tablesweep.operators.matching import run_tables_exist, tables_exist
from tests.support import (
    OWNER,
    to_multiset,
    make_df,
    expected_name_key,
    get_physical_plan,
    table,
)

TABLES = [
    table(1, "SCORES"),
    table(2, "SCORES", owner="STAGING"),
    table(3, "scores"),
    table(4, "SCORES_OLD"),
    table(5, "STRASSE"),
    table(6, ""),
    table(7, "VISITS", owner="recommendation"),
]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text("azAZ09_ \nßıé"), min_size=20, max_size=60)
)
def test_normalization_only_changes_ascii_case(spark, names):
    normalized_df = normalize_names(
        make_df(spark, [(name,) for name in names], "name string"), "name"
    )
    assert normalized_df.collect() == [
        (name, expected_name_key(name), is_plain_name(name)) for name in names
    ]


def test_plain_names_allow_only_ascii_letters_digits_and_underscores():
    assert all(map(is_plain_name, ["a", "_", "9", "Tmp_2"]))
    assert not any(map(is_plain_name, [None, "", "a\n", "\na", "a b", "a$", "é", "٣"]))


@pytest.mark.parametrize(
    "name, schema, found",
    [
        ("sCores", "recommendation", [1]),
        ("scores", "staging", [2]),
        *(
            (name, OWNER, [])
            for name in (" scores", "score_", "s%", "straße", "visits", "", None)
        ),
    ],
)
def test_lookup_uses_exact_key_match_and_always_returns_count(
    spark, name, schema, found
):
    tables_df = make_df(spark, TABLES, "all_tables")
    assert [
        row.table_id for row in find_tables(tables_df, name, schema).collect()
    ] == found
    assert count_tables(tables_df, name, schema).collect() == [(len(found),)]


def test_duplicate_catalog_entries_do_not_duplicate_requests(spark):
    tables_df = make_df(spark, [table(1, "A"), table(2, "A")], "all_tables")
    requests_df = make_df(spark, [("a",), ("a",), ("b",)], "requested_name string")
    assert to_multiset(tables_exist(tables_df, requests_df)) == {
        ("a", True): 2,
        ("b", False): 1,
    }


short_names = st.text("aAß _", max_size=2)


def test_single_lookup_uses_predicate_pushdown(spark, data_root):
    plan = get_physical_plan(
        find_tables(Warehouse(spark, str(data_root / "sf0.001")).tables, "Scores")
    )
    assert "EqualTo(owner,RECOMMENDATION)" in plan
    assert "EqualTo(table_name,SCORES)" in plan


def test_small_catalog_uses_broadcast_join_and_column_pruning(spark, data_root):
    plan = get_physical_plan(run_tables_exist(spark, str(data_root / "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<request_id:bigint,requested_name:string>" in plan
    assert "ReadSchema: struct<owner:string,table_name:string>" in plan
