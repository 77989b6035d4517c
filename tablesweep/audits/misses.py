"""Find requests that are silent no-ops and tables that no request can match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import (
    DEFAULT_SCHEMA,
    ascii_upper,
    has_name,
    in_schema,
    is_plain_identifier,
    name_key,
)
from tablesweep.operators.events import filter_creates
from tablesweep.operators.joins import lookup_join
from tablesweep.operators.matching import (
    select_keyed_requests,
    select_keyed_tables,
    table_ids_by_key,
)
from tablesweep.sources.warehouse import Warehouse

# Request classifications in priority order. The first that applies is reported.
FINDINGS = (
    "match",
    "blank",
    "view",
    "stored_case",
    "other_owner",
    "padded",
    "qualified",
    "quoted",
    "absent",
)
WHITESPACE = " \t\r\n"


def explain_missed_requests(
    tables: DataFrame,
    views: DataFrame,
    requests: DataFrame,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return each distinct request that matches no table, with the ``reason``.

    The name may be ``blank``, or refer to a ``view``, a table stored in a different case
    (``stored_case``) or another owner's table (``other_owner``). It may also fail to match only
    because it is ``padded``, ``qualified`` or ``quoted``. Otherwise the table is ``absent``.
    """
    fix_priority = F.col("repair")
    catalog_priority = F.col("found")
    name_variants = requests.withColumn("name_key", name_key()).select(
        "request_id",
        "requested_name",
        F.inline(_build_name_variants(F.col("name_key"))),
    )
    has_text = F.btrim("requested_name", F.lit(WHITESPACE)) != ""
    finding_priority = F.least(
        F.when(fix_priority.isNull(), catalog_priority).when(
            catalog_priority == _get_finding_priority("match"), fix_priority
        ),
        F.when(has_text, _get_finding_priority("absent")).otherwise(
            _get_finding_priority("blank")
        ),
    )
    return (
        lookup_join(
            name_variants, _build_catalog_lookup(tables, views, schema), "name", "left"
        )
        # A plain identifier has only one variant, so matches can be filtered out before the shuffle.
        .filter(
            ~(
                catalog_priority.eqNullSafe(_get_finding_priority("match"))
                & is_plain_identifier("requested_name")
            )
        )
        .groupBy("request_id", "requested_name")
        .agg(F.min(finding_priority).alias("finding"))
        .filter(F.col("finding") != _get_finding_priority("match"))
        .withColumn("reason", F.get(F.lit(list(FINDINGS)), "finding"))
        .drop("finding")
    )


def _build_name_variants(key: Column) -> Column:
    """Build an array of names to look up: the original key and each applicable correction."""
    trimmed = F.btrim(key, F.lit(WHITESPACE))
    fixes = {
        "padded": (trimmed != key, trimmed),
        "qualified": (key.contains("."), F.substring_index(key, ".", -1)),
        "quoted": (
            key.startswith('"') & key.endswith('"'),
            F.substring(key, 2, F.length(key) - 2),
        ),
    }
    variants = [
        F.array(F.struct(key.alias("name"), F.lit(None).cast("int").alias("repair")))
    ]
    for finding, (condition, name) in fixes.items():
        variant = F.struct(
            name.alias("name"), _get_finding_priority(finding).alias("repair")
        )
        variants.append(F.when(condition, F.array(variant)).otherwise(F.array()))
    return F.concat(*variants)


def _build_catalog_lookup(
    tables: DataFrame, views: DataFrame, schema: str
) -> DataFrame:
    """Map each catalog ``name`` to its highest-priority finding in the ``found`` column."""
    exact_name_priority = F.when(
        in_schema(schema), _get_finding_priority("match")
    ).otherwise(_get_finding_priority("other_owner"))
    return (
        tables.select("table_name", exact_name_priority)
        .union(
            _filter_unreachable_tables(tables, schema).select(
                "name_key", _get_finding_priority("stored_case")
            )
        )
        .union(
            views.filter(in_schema(schema)).select(
                "view_name", _get_finding_priority("view")
            )
        )
        .toDF("name", "found")
        .filter(has_name("name"))
        .groupBy("name")
        .agg(F.min("found").alias("found"))
    )


def _get_finding_priority(finding: str) -> Column:
    return F.lit(FINDINGS.index(finding))


def unreachable_tables(tables: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Return tables whose stored name contains a-z and so cannot match an uppercased request.

    ``twin_table_id`` is the table, if any, that a request for that name would drop instead.
    """
    table_ids = table_ids_by_key(tables, schema).toDF("name_key", "twin_table_id")
    return lookup_join(
        _filter_unreachable_tables(tables, schema), table_ids, "name_key", "left"
    ).drop("name_key")


def _filter_unreachable_tables(tables: DataFrame, schema: str) -> DataFrame:
    return (
        tables.filter(in_schema(schema))
        .select("table_id", "table_name", ascii_upper("table_name").alias("name_key"))
        .filter(F.col("name_key") != F.col("table_name"))
    )


def dead_cleanup_calls(
    tables: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return, per script, the requested names that match no inventory table or logged CREATE."""
    created_names = filter_creates(changes, schema).select("table_name")
    known_names = select_keyed_tables(tables, schema).union(created_names)
    script_requests = select_keyed_requests(
        requests, "script", "run_id", "request_id", "requested_at"
    ).filter(F.col("script").isNotNull())
    return (
        lookup_join(script_requests, known_names.distinct(), "name_key", "left_anti")
        .distinct()
        .groupBy("script", "name_key")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("run_id").alias("n_runs"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def run_explain_missed_requests(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Report the reason for each logged request that would be a silent no-op."""
    warehouse = Warehouse(spark, data_dir)
    return explain_missed_requests(
        warehouse.tables, warehouse.views, warehouse.requests, schema
    )


def run_unreachable_tables(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """List the tables that no request can drop because of their stored case."""
    return unreachable_tables(Warehouse(spark, data_dir).tables, schema)


def run_dead_cleanup_calls(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Find scripted drop requests for tables that were never known to exist."""
    warehouse = Warehouse(spark, data_dir)
    return dead_cleanup_calls(
        warehouse.tables, warehouse.requests, warehouse.changes, schema
    )
