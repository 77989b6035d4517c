"""Normalize requested table names into catalog lookup keys.

Only the letters a-z are upper-cased, and only in the request. Nothing is trimmed, unquoted or
treated as a pattern. Full Unicode upper-casing would turn ``straße`` into ``STRASSE`` and drop a
table that was never requested.
"""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The schema to clean up unless the caller specifies another.
DEFAULT_SCHEMA = "RECOMMENDATION"

_PLAIN_IDENTIFIER_PATTERN = "[A-Za-z0-9_]+"
_TO_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


def ascii_upper(name: Column | str) -> Column:
    """Upper-case a-z and leave all other characters unchanged."""
    # ``upper`` is several times faster than ``translate`` and equivalent on ASCII text.
    is_ascii = F.octet_length(name) == F.length(name)
    return F.when(is_ascii, F.upper(name)).otherwise(
        F.translate(name, ascii_lowercase, ascii_uppercase)
    )


def has_name(column: str = "requested_name") -> Column:
    """Return a predicate for non-null, non-empty names that is pushed down to the Parquet scan."""
    return F.col(column) != ""


def name_key(column: str = "requested_name") -> Column:
    """Return the lookup key for a requested name, or null if the name is null or empty."""
    return F.when(has_name(column), ascii_upper(column))


def is_plain_identifier(column: str) -> Column:
    """Check that a name consists only of ASCII letters, digits and underscores; never null."""
    return F.coalesce(
        F.col(column).rlike(rf"\A{_PLAIN_IDENTIFIER_PATTERN}\z"), F.lit(False)
    )


def plain_prefix(column: str) -> Column:
    """Return the longest prefix that is a plain identifier, or null if there is none."""
    return F.regexp_substr(column, F.lit(rf"\A{_PLAIN_IDENTIFIER_PATTERN}"))


def is_plain_name(name: str | None) -> bool:
    """Apply the :func:`is_plain_identifier` check to a single Python value."""
    return (
        name is not None and re.fullmatch(_PLAIN_IDENTIFIER_PATTERN, name) is not None
    )


def schema_to_owner(schema: str) -> str:
    """Return the ``owner`` under which an inventory lists the tables of ``schema``."""
    return schema.translate(_TO_UPPER)


def in_schema(schema: str) -> Column:
    """Check whether a row's ``owner``, compared as stored, matches ``schema``."""
    return F.col("owner") == schema_to_owner(schema)


def quoted(*parts: str) -> str:
    """Build a Spark identifier, quoting each part so that even keywords are taken literally."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
