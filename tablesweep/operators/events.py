"""Normalize the request and change logs into one sequence of table create and drop events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesweep.functions.names import ascii_upper, has_name, schema_to_owner

# The order in which events took effect: by timestamp, then requests before changes, then by id.
EVENT_ORDER = ("at", "is_change", "event_id")
TABLE_KEY = ("owner", "table_name")


def build_request_events(requests: DataFrame, schema: str, *columns: str) -> DataFrame:
    """Return one event per request row. Requests without a name get an empty ``table_name``."""
    return requests.select(
        F.lit(schema_to_owner(schema)).alias("owner"),
        F.coalesce(ascii_upper("requested_name"), F.lit("")).alias("table_name"),
        F.col("requested_at").alias("at"),
        F.lit(False).alias("is_change"),
        F.col("request_id").alias("event_id"),
        F.lit(False).alias("creates"),
        "run_id",
        *columns,
    )


def build_change_events(changes: DataFrame, *columns: str) -> DataFrame:
    """Return one event per CREATE or DROP row. Other changes do not affect table existence."""
    return changes.filter(F.col("change_type").isin("CREATE", "DROP")).select(
        *TABLE_KEY,
        F.col("changed_at").alias("at"),
        F.lit(True).alias("is_change"),
        F.col("change_id").alias("event_id"),
        (F.col("change_type") == "CREATE").alias("creates"),
        "run_id",
        *columns,
    )


def build_table_events(
    requests: DataFrame, changes: DataFrame, schema: str, *columns: str
) -> DataFrame:
    """Union the events that name a table from both logs (batch or streaming). Keeps duplicates."""
    request_events = build_request_events(requests.filter(has_name()), schema, *columns)
    return request_events.unionByName(build_change_events(changes, *columns))


def filter_creates(changes: DataFrame, schema: str) -> DataFrame:
    """Return the CREATE rows for ``schema``. Keeps duplicates."""
    return changes.filter(
        (F.col("change_type") == "CREATE") & (F.col("owner") == schema_to_owner(schema))
    )
