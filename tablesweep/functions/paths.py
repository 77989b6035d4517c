"""Storage path expressions. Listing a path's ancestors turns containment into an equi-join."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def folder_key(column: str = "folder") -> Column:
    """Strip a folder's trailing slashes; return null if the stored value is null or empty.

    The root folder ``/`` becomes the empty string, which is the top-level ancestor of every
    absolute path.
    """
    return F.when(F.col(column) != "", F.expr(f"TRIM(TRAILING '/' FROM {column})"))


def depth(path: Column | str) -> Column:
    """Count a path's slash-separated segments: 3 for ``/a/b``, whose first segment is empty."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"))) + 1


def path_prefix(column: str, n_segments: Column) -> Column:
    """Truncate a path to its first ``n_segments`` segments."""
    return F.call_function("substring_index", F.col(column), F.lit("/"), n_segments)


def parent(column: str) -> Column:
    """Return the text before a path's last slash, or null if it has no slash."""
    return F.when(F.col(column).contains("/"), path_prefix(column, depth(column) - 1))


def directory(column: str) -> Column:
    """Return a path up to and including its last slash; empty, not null, if it has no slash."""
    return F.left(
        column, F.length(column) - F.length(F.substring_index(column, "/", -1))
    )
