"""Find views a plan would break. A view on a dropped table still exists but fails when queried."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA, in_schema
from tablesweep.operators.graphs import fewest_links
from tablesweep.operators.joins import lookup_join
from tablesweep.plans.drop_plan import logged_plan
from tablesweep.sources.warehouse import Warehouse


def explode_view_sources(views: DataFrame) -> DataFrame:
    """Return one row per view source, with ``view_id``, ``owner`` and ``object_name``."""
    return views.select("view_id", F.inline("sources")).dropna()


def get_names_read_by_views(views: DataFrame, schema: str) -> DataFrame:
    """Return one ``table_name`` row per direct view reference to an object in ``schema``."""
    sources = explode_view_sources(views).filter(in_schema(schema))
    return sources.select(F.col("object_name").alias("table_name"))


def find_views_broken_by_plan(plan: DataFrame, views: DataFrame) -> DataFrame:
    """Pair each planned table with every view that depends on it, directly or transitively.

    ``depth`` is the length of the shortest dependency path, 1 for a direct dependency.
    """
    keys = ["owner", "object_name"]
    sources = explode_view_sources(views).withColumnRenamed("view_id", "node")
    planned = (
        plan.filter("planned")
        .select("owner", "table_name", "table_id")
        .toDF(*keys, "origin")
    )
    view_names = views.select("owner", "view_name", "view_id")
    broken = fewest_links(
        starts=lookup_join(sources, planned, keys).drop(*keys),
        links=lookup_join(sources, view_names.toDF(*keys, "via"), keys).drop(*keys),
    )
    return lookup_join(
        broken.toDF("view_id", "table_id", "depth"), view_names, "view_id"
    ).select(
        "table_id", "view_id", F.col("owner").alias("view_owner"), "view_name", "depth"
    )


def run_views_broken_by_plan(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Report which views each requested drop would break."""
    warehouse = Warehouse(spark, data_dir)
    plan = logged_plan(warehouse, schema, "owner", "table_name")
    return find_views_broken_by_plan(plan, warehouse.views)
