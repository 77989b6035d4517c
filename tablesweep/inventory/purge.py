"""Remove requested tables from a stored inventory and record them in an audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.plans.drop_plan import mark_planned
from tablesweep.sources.job_folder import Claim, JobFolder
from tablesweep.sources.scratch import materialize_with_metric, new_scratch_path
from tablesweep.sources.stored_table import StoredTable
from tablesweep.sources.warehouse import SCHEMAS, Warehouse

_RECORD_COLUMNS = SCHEMAS["all_tables"] + ", removed_by string, holder_no bigint"


class PurgeableInventory:
    """An inventory stored in ``folder``, with its ``tables`` and an audit log of those ``removed``.

    Both are updated in one transaction, so each table appears exactly once across the two. The log
    also identifies the attempt that committed each removal, in ``removed_by`` and ``holder_no``.

    Every update takes a lease on the folder as configured by ``claim``; use ``with inventory.job:``
    to hold it across several. An update raises ``JobBusy`` while another attempt holds the lease,
    and ``JobLost`` if another has taken it over meanwhile. In both cases nothing is committed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, claim: Claim = Claim()
    ) -> None:
        self.job = JobFolder(spark, folder, claim)
        self.tables = StoredTable(
            spark, f"{folder}/tables", SCHEMAS["all_tables"], job=self.job
        )
        self.removed = StoredTable(
            spark,
            f"{folder}/removed",
            _RECORD_COLUMNS,
            merge=lambda df: df,
            job=self.job,
        )

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the inventory from ``snapshot``, unless it already exists."""
        with self.job.transaction():
            if not self.tables.exists():
                self.tables.replace(snapshot)

    def purge(self, requests: DataFrame, schema: str = DEFAULT_SCHEMA) -> int:
        """Move the requested tables from the inventory to the audit log and return their count.

        The move is atomic: after an interruption, either both are updated or neither is.
        """
        with self.job.transaction():
            tables, lease = self.tables.read(), self.job.lease
            planned, n_planned = materialize_with_metric(
                mark_planned(tables, requests, schema)
                .filter("planned")
                .drop("planned"),
                F.count("*"),
            )
            if n_planned:
                audit_columns = {
                    "removed_by": F.lit(lease.holder),
                    "holder_no": F.lit(lease.holder_no),
                }
                self.removed.upsert(planned.withColumns(audit_columns))
                self.tables.replace(tables.join(planned, "table_id", "left_anti"))
        return n_planned


def run_purge_stored_inventory(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    job_dir: str | None = None,
) -> DataFrame:
    """Store the snapshot, remove the requested tables from it and return the remaining tables.

    The purge runs a second time to confirm that reapplying the requests is a no-op.
    """
    warehouse = Warehouse(spark, data_dir)
    inventory = PurgeableInventory(
        spark, job_dir or new_scratch_path(spark, "purged-inventory")
    )
    with inventory.job:
        inventory.start_from(warehouse.tables)
        inventory.purge(warehouse.requests, schema)
        if inventory.purge(warehouse.requests, schema):
            raise RuntimeError("the requests changed while the purge was running")
    return inventory.tables.read().select(
        "table_id", "owner", "table_name", "table_type", "folder"
    )
