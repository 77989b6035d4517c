"""Drop work tables if they exist, individually or from a request log, and report the impact."""

from tablesweep.catalog.archive import Archive
from tablesweep.catalog.replacement import (
    VersionRejected,
    finish_replacement,
    replace_table,
)
from tablesweep.operators.matching import (
    count_tables,
    find_tables,
    normalize_names,
    tables_exist,
)
from tablesweep.sources.warehouse import Warehouse

__all__ = [
    "Archive",
    "VersionRejected",
    "Warehouse",
    "count_tables",
    "find_tables",
    "finish_replacement",
    "normalize_names",
    "replace_table",
    "tables_exist",
]
