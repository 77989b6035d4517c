"""Audit table visibility per caller. Drops run with the caller's privileges, so a hidden table is
treated as missing, and dropping a visible table without the drop privilege fails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA, name_key, schema_to_owner
from tablesweep.operators.graphs import fewest_links
from tablesweep.operators.joins import lookup_join
from tablesweep.operators.matching import select_keyed_requests, table_ids_by_key
from tablesweep.sources.scratch import materialize
from tablesweep.sources.warehouse import Warehouse

PUBLIC_GRANTEE = "PUBLIC"
DROP_PRIVILEGE = "DROP ANY TABLE"


def tables_exist_for_caller(
    tables: DataFrame,
    grants: DataFrame,
    role_members: DataFrame,
    requests: DataFrame,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Classify the table of each distinct request as ``visible``, ``hidden`` or ``missing``.

    A table is visible if the caller owns it or any of its effective grantees has a grant on it.
    """
    keyed_requests = requests.select(
        "request_id", "caller", name_key().alias("name_key")
    )
    matched = lookup_join(
        keyed_requests, table_ids_by_key(tables, schema), "name_key", "left"
    )
    matched = materialize(matched.drop("name_key").distinct())
    is_owner = F.col("caller") == schema_to_owner(schema)

    non_owner_requests = matched.filter(F.col("table_id").isNotNull() & ~is_owner)
    granted = _find_granted_tables(
        non_owner_requests,
        resolve_effective_grantees(
            non_owner_requests.select("caller").distinct(), role_members
        ),
        grants,
    )
    visibility = (
        F.when(F.col("table_id").isNull(), "missing")
        .when(is_owner | F.col("granted"), "visible")
        .otherwise("hidden")
    )
    return lookup_join(matched, granted, ["caller", "table_id"], "left").select(
        "request_id", "caller", "table_id", visibility.alias("visibility")
    )


def drops_refused_for_caller(
    tables: DataFrame,
    grants: DataFrame,
    role_members: DataFrame,
    system_privileges: DataFrame,
    requests: DataFrame,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return the distinct requests that fail because the caller can see but not drop the table.

    Drops are allowed for the schema owner and for callers granted ``DROP ANY TABLE`` through any
    effective grantee.
    """
    keyed_requests = select_keyed_requests(
        requests.filter(F.col("caller") != schema_to_owner(schema)),
        "request_id",
        "caller",
        "script",
    )
    matched = materialize(
        lookup_join(
            keyed_requests, table_ids_by_key(tables, schema), "name_key"
        ).distinct()
    )
    effective_grantees = materialize(
        resolve_effective_grantees(matched.select("caller").distinct(), role_members)
    )
    drop_privileges = system_privileges.filter(
        F.col("privilege") == DROP_PRIVILEGE
    ).distinct()
    authorized_callers = (
        lookup_join(effective_grantees, drop_privileges, "grantee", "left_semi")
        .select("caller")
        .distinct()
    )
    visible_tables = _find_granted_tables(
        matched,
        effective_grantees.join(authorized_callers, "caller", "left_anti"),
        grants,
    )
    return lookup_join(
        matched, visible_tables, ["caller", "table_id"], "left_semi"
    ).select(
        "request_id",
        "caller",
        "script",
        "table_id",
        F.col("name_key").alias("table_name"),
    )


def _find_granted_tables(
    requests: DataFrame, effective_grantees: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the requested (``caller``, ``table_id``) pairs granted to an effective grantee."""
    # Start from the requested pairs. Expanding a broad role's grants to all of its members instead
    # would produce nearly a cross join of accounts and tables.
    requested_pairs = requests.select("caller", "table_id")
    # Force a sort-merge join: grants compress so well that their size on disk could trigger a very
    # large broadcast.
    table_grantees = grants.select("table_id", "grantee").distinct().hint("merge")
    return (
        lookup_join(
            requested_pairs.distinct(),
            effective_grantees,
            "caller",
            sample_from=requested_pairs,
        )
        .join(table_grantees, ["table_id", "grantee"], "left_semi")
        .select("caller", "table_id", F.lit(True).alias("granted"))
        .distinct()
    )


def resolve_effective_grantees(
    callers: DataFrame, role_members: DataFrame
) -> DataFrame:
    """Map each ``caller`` to every ``grantee`` whose grants apply to it.

    These are the caller itself, ``PUBLIC``, and all direct and transitive roles of either.
    """
    direct_grantees = F.explode(F.array("caller", F.lit(PUBLIC_GRANTEE)))
    reachable = fewest_links(
        starts=callers.select(
            direct_grantees.alias("node"), F.col("caller").alias("origin")
        ),
        links=role_members.select("role_name", "member_name").toDF("node", "via"),
    )
    return reachable.select("origin", "node").toDF("caller", "grantee")


def run_tables_exist_for_caller(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Flag the logged requests that are no-ops only because the caller cannot see the table."""
    warehouse = Warehouse(spark, data_dir)
    return tables_exist_for_caller(
        warehouse.tables,
        warehouse.grants,
        warehouse.role_members,
        warehouse.requests,
        schema,
    )


def run_drops_refused_for_caller(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Find the logged requests that fail because the caller lacks the drop privilege."""
    warehouse = Warehouse(spark, data_dir)
    privilege_dfs = (
        warehouse.grants,
        warehouse.role_members,
        warehouse.system_privileges,
    )
    return drops_refused_for_caller(
        warehouse.tables, *privilege_dfs, warehouse.requests, schema
    )
