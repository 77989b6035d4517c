"""Find scratch tables that still exist past their expected lifetime."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.keys import prepend_key_hash
from tablesweep.functions.names import DEFAULT_SCHEMA, in_schema
from tablesweep.functions.times import timestamp_literal
from tablesweep.models.short_lived import (
    SHORT_LIVED_THRESHOLD,
    predict_short_lived_tables,
    train_short_lived,
)
from tablesweep.operators.events import EVENT_ORDER, build_table_events
from tablesweep.sources.scratch import materialize
from tablesweep.sources.warehouse import Warehouse


def find_forgotten_scratch_tables(
    requests: DataFrame,
    changes: DataFrame,
    schema: str = DEFAULT_SCHEMA,
    cutoff: datetime | None = None,
    probability_threshold: float = 0.5,
) -> DataFrame:
    """Return logged CREATEs, of any age, whose table is predicted short-lived but still exists.

    A table is scored only if it is older than ``SHORT_LIVED_THRESHOLD`` at ``cutoff``, which
    defaults to the end of the request log. Predictions are leave-one-out over all such CREATEs.
    The prior is 0.5, so an untrained model returns no rows.
    """
    if probability_threshold < 0.5:
        raise ValueError("below 0.5, tables would be listed without any evidence")
    if cutoff is None:
        (last_requested_at,) = requests.agg(F.max("requested_at")).first()
        cutoff = (last_requested_at or datetime(1970, 1, 1)) + timedelta(microseconds=1)
    candidates = materialize(
        build_table_events(requests, changes, schema, "script")
        .filter(in_schema(schema))
        .groupBy(prepend_key_hash("table_name"))
        .agg(F.max(F.struct(*EVENT_ORDER, "creates", "script")).alias("last"))
        .filter(
            F.col("last.creates")
            & (F.col("last.at") < timestamp_literal(cutoff - SHORT_LIVED_THRESHOLD))
        )
        .select("last.event_id", "table_name", "last.script", "last.at")
        .toDF("change_id", "table_name", "script", "created_at")
    )
    model = materialize(train_short_lived(changes, requests, cutoff, schema))
    return (
        predict_short_lived_tables(model, candidates, learned_as_lasting=True)
        .filter(F.col("p_short_lived") > probability_threshold)
        .join(candidates.select("change_id", "created_at"), "change_id")
    )


def run_forgotten_scratch_tables(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Scan the full log for likely scratch tables that have not been dropped."""
    warehouse = Warehouse(spark, data_dir)
    return find_forgotten_scratch_tables(
        warehouse.requests, warehouse.changes, schema, cutoff
    )
