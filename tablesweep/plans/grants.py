"""Find the grants that a plan would remove. A recreated table starts with no grants."""

from pyspark.sql import DataFrame, SparkSession

from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.operators.joins import lookup_join
from tablesweep.plans.drop_plan import logged_plan
from tablesweep.sources.scratch import materialize, new_scratch_path
from tablesweep.sources.warehouse import Warehouse


def grants_lost_by_plan(plan: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the distinct grants on planned tables. Roles and ``PUBLIC`` are not expanded."""
    planned = plan.filter("planned").select("table_id", "owner", "table_name")
    lost_grants = lookup_join(
        grants.select("table_id", "grantee", "privilege"), planned, "table_id"
    )
    return lost_grants.select(*planned.columns, "grantee", "privilege").distinct()


def run_grants_lost_by_plan(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    record_dir: str | None = None,
) -> DataFrame:
    """Back up the requested tables' grants to a folder so they can be restored after a rebuild."""
    warehouse = Warehouse(spark, data_dir)
    plan = logged_plan(warehouse, schema, "owner", "table_name")
    lost_grants = grants_lost_by_plan(plan, warehouse.grants)
    return materialize(
        lost_grants, record_dir or new_scratch_path(spark, "lost-grants")
    )
