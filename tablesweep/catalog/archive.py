"""Make a purge recoverable by copying each table and verifying the copy before the drop.

Use one archive folder per schema. Each attempt writes to a new folder under the table's name and
is valid only once it is marked as verified. Archived data is never overwritten.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesweep.catalog.drops import drop_table_if_present
from tablesweep.catalog.listing import qualified, table_details
from tablesweep.functions.keys import fingerprint
from tablesweep.functions.names import DEFAULT_SCHEMA, is_plain_name
from tablesweep.sources.filesystem import Folder

_VERIFIED_MARKER = "_CHECKED"


class ArchiveMismatchError(RuntimeError):
    """An archived copy does not match its source table. The table has not been dropped."""


@dataclass(frozen=True)
class Archive:
    """Verified copies of dropped tables, stored under ``folder``."""

    spark: SparkSession
    folder: str

    def archive_and_drop(
        self,
        names: Iterable[str | None],
        schema: str = DEFAULT_SCHEMA,
        before_verify: Callable[[str, str], None] | None = None,
    ) -> list[str]:
        """Archive, verify and purge each existing table in ``names``, and return their names.

        Tables are processed in name order, and the first error propagates. A retry resumes without
        touching the copies of tables already dropped. ``before_verify`` is called with each table
        name and the data folder of its copy.
        """
        requested_names = sorted(
            {name.upper() for name in names if is_plain_name(name)}
        )
        tables = {
            name: t
            for name in requested_names
            if (t := table_details(self.spark, name, schema))
        }
        if any(
            table.folder.overlaps(Folder(self.spark, self.folder))
            for table in tables.values()
        ):
            raise ValueError(
                "the archive must lie apart from the folders of the tables"
            )
        for name, table in tables.items():
            copy_path = self._write_copy(
                name, self._fresh_rows(name, schema), table.partition_columns
            )
            if before_verify:
                before_verify(name, f"{copy_path}/rows")
            if _compute_checksum(self._read_copy(copy_path)[0]) != _compute_checksum(
                self._fresh_rows(name, schema)
            ):
                raise ArchiveMismatchError(f"{copy_path} differs from the table {name}")
            Folder(self.spark, copy_path).touch(_VERIFIED_MARKER)
            drop_table_if_present(self.spark, name, schema)
        return list(tables)

    def names(self) -> list[str]:
        """Return the sorted names of the tables that have a verified copy."""
        return sorted(
            filter(
                self._latest_copy, Folder(self.spark, self.folder).names_descending()
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest verified copy of the table ``name``."""
        return self._read_latest(name)[0]

    def restore(self, name: str, schema: str = DEFAULT_SCHEMA) -> None:
        """Restore ``name`` as a managed table with its original rows, types and partitioning.

        Fails if the name is already in use.
        """
        df, partition_columns = self._read_latest(name)
        df.write.partitionBy(partition_columns).saveAsTable(qualified(schema, name))

    def _fresh_rows(self, name: str, schema: str) -> DataFrame:
        """Refresh and read the table, as Spark's cached listing misses other writers' files."""
        self.spark.catalog.refreshTable(qualified(schema, name))
        return self.spark.table(qualified(schema, name))

    def _latest_copy(self, name: str) -> str | None:
        if not is_plain_name(name):
            return None
        attempts = Folder(self.spark, f"{self.folder}/{name.upper()}")
        verified = (
            n
            for n in attempts.names_descending()
            if attempts.exists(f"{n}/{_VERIFIED_MARKER}")
        )
        return next((f"{attempts.path}/{attempt_id}" for attempt_id in verified), None)

    def _write_copy(
        self, name: str, df: DataFrame, partition_columns: list[str]
    ) -> str:
        attempts = Folder(self.spark, f"{self.folder}/{name}")
        copy_path = (
            f"{attempts.path}/{int(next(attempts.names_descending(), 0)) + 1:09d}"
        )
        metadata = json.dumps(
            {"schema": df.schema.jsonValue(), "partitions": partition_columns}
        )
        self.spark.range(0, 1, 1, 1).select(F.lit(metadata)).write.text(
            f"{copy_path}/layout"
        )
        df.write.parquet(f"{copy_path}/rows")
        return copy_path

    def _read_latest(self, name: str) -> tuple[DataFrame, list[str]]:
        copy_path = self._latest_copy(name)
        if copy_path is None:
            raise KeyError(f"{name!r} has no checked copy in {self.folder}")
        return self._read_copy(copy_path)

    def _read_copy(self, copy_path: str) -> tuple[DataFrame, list[str]]:
        metadata = json.loads(self.spark.read.text(f"{copy_path}/layout").first().value)
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(f"{copy_path}/rows"), metadata["partitions"]


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and two row hash sums, which are sensitive to duplicates, not order."""
    hashes = (fingerprint(F.struct("*"), df.schema, seed) for seed in range(2))
    return df.agg(
        F.count("*"), *(F.sum(row_hash.cast("decimal(38, 0)")) for row_hash in hashes)
    ).first()
