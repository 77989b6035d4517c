"""Storage impact of a plan: space freed, leftover files and accidental data loss.

Dropping a MANAGED table deletes its entire folder; other table types keep their files. Folders
may be shared or nested, so a path is matched on each of its ancestors. Files are first aggregated
by directory, since there are far fewer directories than files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.functions.paths import depth, directory, folder_key, path_prefix, parent
from tablesweep.operators.joins import lookup_join, many_to_many_join
from tablesweep.plans.drop_plan import logged_plan
from tablesweep.sources.scratch import materialize
from tablesweep.sources.warehouse import Warehouse


def compute_space_freed_by_plan(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Compute ``n_files``, ``n_bytes`` and ``freed_bytes`` under each planned table's folder.

    A file under several tables' folders is counted for each of them.
    """
    dir_stats = (
        files.select("file_path", "size_bytes")
        .distinct()
        .groupBy(parent("file_path").alias("path"))
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
    )
    folder_totals = (
        with_ancestor_folders(dir_stats, get_folder_depths(plan))
        .groupBy("folder")
        .agg(F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
    )
    planned = plan.filter("planned").select(
        "table_id", "table_name", "table_type", folder_key().alias("folder")
    )
    return (
        lookup_join(planned, folder_totals, "folder", "left")
        .drop("folder")
        .withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in ("n_files", "n_bytes")}
        )
        .withColumn("freed_bytes", F.when(is_managed(), F.col("n_bytes")).otherwise(0))
    )


def find_leftover_files(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files that the plan does not purge and that no remaining table owns.

    Their ``cause`` is ``external`` if a planned table leaves them behind, and ``orphan`` if they
    already belonged to no table.
    """
    folders = (
        plan.filter(F.col("folder") != "")
        .groupBy(folder_key().alias("folder"))
        .agg(F.bool_or(~F.col("planned") | is_managed()).alias("accounted_for"))
    )
    listing = files.select(
        "file_path", "size_bytes", directory("file_path").alias("directory")
    )
    directories = materialize(listing.select("directory").distinct())
    paths = directories.withColumn("path", parent("directory"))
    matches = lookup_join(
        with_ancestor_folders(paths, get_folder_depths(plan)), folders, "folder"
    )
    # Null if the directory is not under any table's folder.
    accounted_for = F.bool_or("accounted_for")
    cause = F.when(accounted_for.isNull(), "orphan").when(~accounted_for, "external")
    leftover_dirs = materialize(
        directories.unionByName(matches, allowMissingColumns=True)
        .groupBy("directory")
        .agg(cause.alias("cause"))
        .dropna()
    )
    return lookup_join(listing, leftover_dirs, "directory").drop("directory").distinct()


def find_shared_folder_conflicts(plan: DataFrame) -> DataFrame:
    """Pair each planned purge with every retained table whose files it would also delete.

    ``overlap`` indicates whether the affected table's folder is the ``same`` as the purged folder
    or ``inside`` it.
    """
    purged = plan.filter(F.col("planned") & is_managed()).select(
        "table_id", folder_key().alias("folder")
    )
    retained = plan.filter(~F.col("planned")).select(
        *(
            F.col(name).alias(f"harmed_{name}")
            for name in ("table_id", "owner", "table_name")
        ),
        folder_key().alias("path"),
    )
    overlap = F.when(F.col("path") == F.col("folder"), "same").otherwise("inside")
    ancestors = with_ancestor_folders(retained, get_folder_depths(plan))
    return many_to_many_join(ancestors, purged, "folder").select(
        "table_id",
        "harmed_table_id",
        "harmed_owner",
        "harmed_table_name",
        overlap.alias("overlap"),
    )


def is_managed() -> Column:
    """Return a predicate for managed tables, whose folders are deleted on drop."""
    return F.col("table_type") == "MANAGED"


def get_folder_depths(tables: DataFrame) -> list[int]:
    """Return the distinct folder depths of ``tables`` in ascending order."""
    return sorted(tables.agg(F.collect_set(depth(folder_key()))).first()[0])


def with_ancestor_folders(df: DataFrame, depths: list[int]) -> DataFrame:
    """Explode each row into one per ``folder`` at ``depths`` that equals or contains its ``path``.

    Limiting this to the depths in use skips the few top-level folders, which contain every path.
    """
    return (
        df.withColumn("level", F.explode(F.lit(depths).cast("array<int>")))
        .filter(F.col("level") <= depth("path"))
        .select(*df.columns, path_prefix("path", F.col("level")).alias("folder"))
    )


def run_space_freed_by_plan(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Report the storage that each requested drop frees or, for external tables, leaves in use."""
    warehouse = Warehouse(spark, data_dir)
    plan = logged_plan(warehouse, schema, "table_name", "table_type", "folder")
    return compute_space_freed_by_plan(plan, warehouse.files)


def run_files_left_behind(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """List the files that no table would own after the requested drops."""
    warehouse = Warehouse(spark, data_dir)
    plan = logged_plan(warehouse, schema, "table_type", "folder")
    return find_leftover_files(plan, warehouse.files)


def run_shared_folder_hazards(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Report requested purges that would delete a retained table's files."""
    warehouse = Warehouse(spark, data_dir)
    plan = logged_plan(warehouse, schema, "owner", "table_name", "table_type", "folder")
    return find_shared_folder_conflicts(plan)
