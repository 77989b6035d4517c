"""Input tables: a warehouse catalog snapshot and the event logs recorded after it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "all_tables": """
        table_id bigint, owner string, table_name string, table_type string, folder string,
        num_rows bigint, created_at timestamp_ntz, last_read_at timestamp_ntz, remarks string""",
    "all_views": """
        view_id bigint, owner string, view_name string,
        sources array<struct<owner: string, object_name: string>>, view_text string""",
    "foreign_keys": """
        constraint_id bigint, constraint_name string, child_table_id bigint,
        parent_table_id bigint""",
    "storage_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "table_grants": "table_id bigint, grantee string, privilege string",
    "role_members": "role_name string, member_name string",
    "system_privileges": "grantee string, privilege string",
    "drop_requests": """
        request_id bigint, requested_name string, caller string, run_id bigint, script string,
        requested_at timestamp_ntz, received_at timestamp_ntz""",
    "catalog_changes": """
        change_id bigint, change_type string, owner string, table_name string, run_id bigint,
        script string, changed_at timestamp_ntz, received_at timestamp_ntz""",
}


@dataclass(frozen=True)
class Warehouse:
    """Reader for input tables, each stored as a ``<table>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    @property
    def tables(self) -> DataFrame:
        """The snapshot's tables, one row per ``table_id``."""
        return self.read("all_tables")

    @property
    def views(self) -> DataFrame:
        """The snapshot's views, each with its direct table and view dependencies."""
        return self.read("all_views")

    @property
    def foreign_keys(self) -> DataFrame:
        """The snapshot's foreign keys, each from a child table to its parent."""
        return self.read("foreign_keys")

    @property
    def files(self) -> DataFrame:
        """The warehouse file listing. Rows with the same ``file_path`` are duplicates."""
        return self.read("storage_files")

    @property
    def grants(self) -> DataFrame:
        """Table privileges granted to accounts, roles or ``PUBLIC``."""
        return self.read("table_grants")

    @property
    def role_members(self) -> DataFrame:
        """Role memberships. A member is an account or another role."""
        return self.read("role_members")

    @property
    def system_privileges(self) -> DataFrame:
        """Privileges that are not scoped to a single table."""
        return self.read("system_privileges")

    @property
    def requests(self) -> DataFrame:
        """The drop request log. Rows with the same ``request_id`` are duplicates."""
        return self.read("drop_requests")

    @property
    def changes(self) -> DataFrame:
        """The log of all other table changes. Rows with the same ``change_id`` are duplicates."""
        return self.read("catalog_changes")
