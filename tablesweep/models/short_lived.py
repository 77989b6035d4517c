"""Predict which new tables are short-lived scratch tables.

The model is a hierarchical target encoding, from the global rate down to the rate per table name
and script. Each rate is shrunk towards the previous level's estimate, more strongly for smaller
groups (Micci-Barreca, 2001). An unseen name thus falls back to its prefix (``family``), such as
``TMP`` or ``DIM``. Training is one aggregation and the model is a table, so neither has a size
limit.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA, ascii_upper
from tablesweep.functions.times import timestamp_literal
from tablesweep.operators.events import filter_creates
from tablesweep.operators.joins import lookup_join
from tablesweep.operators.matching import select_keyed_requests
from tablesweep.operators.timeline import (
    build_lookahead_entries,
    build_lookahead_index,
    mark_followed,
)
from tablesweep.sources.scratch import materialize, new_scratch_path
from tablesweep.sources.warehouse import Warehouse

# A table is short-lived if its drop is requested within this interval after its creation.
SHORT_LIVED_THRESHOLD = timedelta(hours=6)
DEFAULT_CUTOFF = datetime(2025, 3, 22)

# (grouping columns, prior weight) pairs, from coarse to fine. The weight is the pseudo-count given
# to the previous level's estimate.
_GROUPING_LEVELS = (
    ((), 2),
    (("reachable", "by_hand"), 5),
    (("reachable", "by_hand", "family"), 5),
    (("reachable", "family", "script"), 30),
    (("table_name", "by_hand"), 2),
    (("table_name", "script"), 2),
)
_EXAMPLE_COLUMNS = ("change_id", "table_name", "script", "changed_at")


def label_short_lived(creates: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate the CREATE rows and add a ``short_lived`` label derived from ``requests``."""
    keyed_requests = select_keyed_requests(requests, "requested_at").withColumnRenamed(
        "name_key", "table_name"
    )
    index = build_lookahead_index(
        build_lookahead_entries(
            keyed_requests, ["table_name"], "requested_at", SHORT_LIVED_THRESHOLD
        )
    )
    labeled = mark_followed(
        creates.select(*_EXAMPLE_COLUMNS),
        index,
        ["table_name"],
        "changed_at",
        SHORT_LIVED_THRESHOLD,
        same_time_counts=False,
    )
    return labeled.withColumnRenamed("followed", "short_lived").distinct()


def train_short_lived(
    changes: DataFrame,
    requests: DataFrame,
    cutoff: datetime,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Train on the log rows before ``cutoff`` and return the model: example counts per ``group``.

    Tables created within ``SHORT_LIVED_THRESHOLD`` of the cutoff are excluded, as their labels are
    not final yet.
    """
    eligible_creates = filter_creates(changes, schema).filter(
        F.col("changed_at") < timestamp_literal(cutoff - SHORT_LIVED_THRESHOLD)
    )
    known_requests = requests.filter(F.col("requested_at") < timestamp_literal(cutoff))
    return (
        _with_groups(label_short_lived(eligible_creates, known_requests))
        .groupBy("group")
        .agg(
            F.count("*").alias("n_created"),
            F.count_if("short_lived").alias("n_short_lived"),
        )
    )


def predict_short_lived_tables(
    model: DataFrame, creates: DataFrame, learned_as_lasting: bool = False
) -> DataFrame:
    """Return a non-null ``p_short_lived`` for each distinct CREATE row in ``creates``.

    With no training data it is exactly 0.5. Set ``learned_as_lasting`` if these rows were negative
    training examples, so that each is scored with its own example excluded (leave-one-out).
    """
    memberships = _with_groups(creates).select(
        "change_id", "table_name", "level", "group"
    )
    probability = F.lit(0.5)
    for level, (_, prior_weight) in enumerate(_GROUPING_LEVELS):
        n_created, n_short_lived = (
            F.coalesce(
                F.max(F.when(F.col("level") == level, F.col(count_col))), F.lit(0)
            )
            for count_col in ("n_created", "n_short_lived")
        )
        n_examples = n_created - int(learned_as_lasting)
        probability = (n_short_lived + prior_weight * probability) / (
            n_examples + prior_weight
        )
    return (
        lookup_join(memberships, model, "group", "left")
        .groupBy("change_id", "table_name")
        .agg(probability.alias("p_short_lived"))
    )


def _with_groups(creates: DataFrame) -> DataFrame:
    """Explode each row into one row per ``level``, with the hashed grouping key as ``group``."""
    features = {
        "reachable": ascii_upper("table_name") == F.col("table_name"),
        "by_hand": F.col("script").isNull(),
        "family": F.substring_index("table_name", "_", 1),
    }
    group_hashes = [
        F.xxhash64(F.lit(level), *group_cols)
        for level, (group_cols, _) in enumerate(_GROUPING_LEVELS)
    ]
    return creates.withColumns(features).select(
        *creates.columns, F.posexplode(F.array(*group_hashes)).alias("level", "group")
    )


def run_predict_short_lived_tables(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    cutoff: datetime = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the logs before ``cutoff``, store the model, and score every later CREATE."""
    warehouse = Warehouse(spark, data_dir)
    model = materialize(
        train_short_lived(warehouse.changes, warehouse.requests, cutoff, schema),
        model_dir or new_scratch_path(spark, "short-lived-model"),
    )
    creates = filter_creates(warehouse.changes, schema)
    return predict_short_lived_tables(
        model, creates.filter(F.col("changed_at") >= timestamp_literal(cutoff))
    )
