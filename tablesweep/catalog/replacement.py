"""Replace a managed table only after its new version is written and validated.

The new version is written to a staging table (a *draft*), a separate managed table in the same
schema. Its properties record the target table and whether validation passed. The catalog therefore
holds all the state needed for recovery, and no file is ever orphaned.

| Interrupted                  | Remaining tables            | On restart               |
| ---------------------------- | --------------------------- | ------------------------ |
| during write or validation   | old, unvalidated staging    | purge staging, rebuild   |
| after validation             | old, validated staging      | publish staging          |
| between purge and rename     | validated staging only      | publish staging          |
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesweep.catalog.drops import drop_table_if_present
from tablesweep.catalog.listing import qualified, table_is_present, table_properties
from tablesweep.functions.names import DEFAULT_SCHEMA, is_plain_name, quoted
from tablesweep.sources.job_folder import JobFolder

_REPLACES_PROPERTY = "tablesweep.replaces"
_RUN_ID_PROPERTY = "tablesweep.run_id"
_CHECKED_ROWS_PROPERTY = "tablesweep.checked_rows"


class VersionRejected(ValueError):
    """The new version failed validation and was dropped. The old table is unchanged."""


class DuplicateKeysError(VersionRejected):
    """``n_repeated`` keys occur more than once in the new version."""

    def __init__(self, keys: Sequence[str], n_repeated: int) -> None:
        super().__init__(
            f"{n_repeated} values of ({', '.join(keys)}) occur more than once"
        )
        self.n_repeated = n_repeated


class PublishResult(NamedTuple):
    """The published row count, and whether an earlier attempt wrote the data."""

    n_rows: int
    resumed: bool


def replace_table(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    schema: str = DEFAULT_SCHEMA,
    *,
    partition_by: Sequence[str] = (),
    checks: Sequence[Callable[[DataFrame], None]] = (),
    run_id: str | None = None,
    job: JobFolder | None = None,
    before_rename: Callable[[], None] | None = None,
) -> PublishResult:
    """Stage and validate ``df``, then purge the table ``name`` and publish the staging table.

    The staged data must be complete and unique on ``keys``, with nulls treated as equal. Each of
    ``checks`` is called with the staged data and may raise. Any write or validation error
    propagates, leaving the old table unchanged and the staging table dropped. The old table need
    not exist, and ``df`` may read from it. The name is absent only between two catalog commands.

    If an interrupted call left a validated version, it is published without computing ``df``. Pass
    a unique ``run_id`` per run to distinguish a restart from the next run, which goes on to write
    its own data. Calls that may run concurrently must each pass their handle on the same ``job``.

    ``before_rename`` is called after the purge, and may raise to abort the replacement.
    """
    if isinstance(keys, str):
        keys = [keys]
    target = _Target(df.sparkSession, name, schema, job, before_rename)
    with target:
        recovered = target.settle_drafts()
        current_run_id = run_id or ""
        properties = table_properties(target.spark, name, schema)
        if (recovered or run_id) and properties.get(_RUN_ID_PROPERTY) == current_run_id:
            return PublishResult(int(properties[_CHECKED_ROWS_PROPERTY]), resumed=True)
        staging_name = target.new_draft_name()
        try:
            n_rows = target.build(staging_name, df, partition_by, current_run_id)
            _validate_staged_table(
                target.spark.table(qualified(schema, staging_name)),
                n_rows,
                keys,
                checks,
            )
        except Exception:
            drop_table_if_present(target.spark, staging_name, schema)
            raise
        target.mark_checked(staging_name, n_rows)
        target.publish(staging_name)
        return PublishResult(n_rows, resumed=False)


def finish_replacement(
    spark: SparkSession,
    name: str,
    schema: str = DEFAULT_SCHEMA,
    job: JobFolder | None = None,
) -> bool:
    """Recover from an interrupted :func:`replace_table`; return whether a version was published."""
    with _Target(spark, name, schema, job) as target:
        return target.settle_drafts()


def _validate_staged_table(
    staged_df: DataFrame,
    n_written: int,
    keys: Sequence[str],
    checks: Sequence[Callable[[DataFrame], None]],
) -> None:
    """Validate the row count and key uniqueness, then run ``checks``.

    The key columns are scanned once, with partial aggregation before the shuffle.
    """
    key_count = F.col("times")
    per_key = staged_df.groupBy(
        *(F.col(quoted(key)).alias(f"key{i}") for i, key in enumerate(keys))
    )
    counts = per_key.agg(F.count("*").alias("times"))
    n_stored, n_duplicate_keys = counts.agg(
        F.zeroifnull(F.sum(key_count)), F.count_if(key_count > 1)
    ).first()
    if n_stored != n_written:
        raise VersionRejected(
            f"{n_written} rows were written, but {n_stored} are stored"
        )
    if keys and n_duplicate_keys:
        raise DuplicateKeysError(keys, n_duplicate_keys)
    for check in checks:
        check(staged_df)


@dataclass(frozen=True)
class _Target:
    """The table to replace, with the catalog operations on its staging tables."""

    spark: SparkSession
    name: str
    schema: str
    job: JobFolder | None
    before_rename: Callable[[], None] | None = None

    def __enter__(self) -> "_Target":
        if not is_plain_name(self.name):
            raise ValueError(f"{self.name!r} is not a plain table name")
        catalog = self.spark.catalog
        table = qualified(self.schema, self.name)
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "MANAGED"
        ):
            raise ValueError(
                f"{self.name} is not a managed table, so it cannot be purged"
            )
        if self.job:
            self.job.acquire()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if self.job:
            self.job.release()

    def new_draft_name(self) -> str:
        """Return a unique staging name, so a failed build's zombie tasks cannot write there."""
        return self._draft_prefix() + uuid.uuid4().hex[:12]

    def settle_drafts(self) -> bool:
        """Publish any validated staging table that is still complete, and purge the others."""
        pattern = f"{self._draft_prefix()}*"
        published = False
        candidates = self.spark.sql(
            f"SHOW TABLES IN {qualified(self.schema)} LIKE '{pattern}'"
        )
        for staging_name in sorted(row.tableName for row in candidates.collect()):
            properties = table_properties(self.spark, staging_name, self.schema)
            if properties.get(_REPLACES_PROPERTY) != self.name.upper():
                continue
            if _CHECKED_ROWS_PROPERTY in properties and self._count(
                staging_name
            ) == int(properties[_CHECKED_ROWS_PROPERTY]):
                self.publish(staging_name)
                published = True
            else:
                self._purge(staging_name)
        return published

    def build(
        self, staging_name: str, df: DataFrame, partition_by: Sequence[str], run_id: str
    ) -> int:
        """Write ``df`` to a new staging table and return the row count.

        The table is created empty first, so that dropping it also removes a partial write.
        """
        table = qualified(self.schema, staging_name)
        observation = Observation()
        empty_df = self.spark.createDataFrame([], df.schema).filter("false")
        writer = empty_df.writeTo(table).using(
            self.spark.conf.get("spark.sql.sources.default")
        )
        if partition_by:
            writer = writer.partitionedBy(*map(quoted, partition_by))
        writer.tableProperty(_REPLACES_PROPERTY, self.name.upper())
        writer.tableProperty(_RUN_ID_PROPERTY, run_id).create()
        aligned_df = df.select(*map(quoted, self.spark.table(table).columns))
        observed_df = aligned_df.observe(observation, F.count("*").alias("n_rows"))
        observed_df.write.insertInto(table, overwrite=True)
        return observation.get["n_rows"]

    def mark_checked(self, staging_name: str, n_rows: int) -> None:
        self._confirm_lease()
        table = qualified(self.schema, staging_name)
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_CHECKED_ROWS_PROPERTY}' = '{n_rows}')"
        )

    def publish(self, staging_name: str) -> None:
        if not table_is_present(self.spark, staging_name, self.schema):
            raise RuntimeError(
                f"the new version of {self.name} has been removed by someone else"
            )
        self._purge(self.name)
        if self.before_rename:
            self.before_rename()
        old_name = qualified(self.schema, staging_name)
        new_name = quoted(self.name)
        self.spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")

    def _purge(self, table: str) -> None:
        self._confirm_lease()
        drop_table_if_present(self.spark, table, self.schema)

    def _confirm_lease(self) -> None:
        if self.job:
            self.job.confirm()

    def _count(self, staging_name: str) -> int:
        self.spark.catalog.refreshTable(qualified(self.schema, staging_name))
        return self.spark.table(qualified(self.schema, staging_name)).count()

    def _draft_prefix(self) -> str:
        """Return the staging prefix, truncated as the name may be at the catalog's length limit."""
        name = self.name.lower()
        return f"draft_{name[:40]}_{hashlib.sha256(name.encode()).hexdigest()[:12]}_"
