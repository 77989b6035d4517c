"""Flag script runs whose drop requests deviate from the script's historical baseline.

The baseline covers only the script's *earlier* runs, so neither the run itself nor a later repeat
can mask an anomaly. Deviations are measured as z-scores. The test is one-sided, since requesting
fewer drops cannot cause data loss.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesweep.functions.keys import prepend_key_hash
from tablesweep.functions.names import DEFAULT_SCHEMA, name_key
from tablesweep.operators.joins import lookup_join
from tablesweep.operators.matching import select_keyed_tables
from tablesweep.operators.timeline import with_earlier_totals
from tablesweep.sources.scratch import materialize
from tablesweep.sources.warehouse import Warehouse

# Minimum number of earlier runs for a baseline. Runs with less history are reported as unscored.
MIN_EARLIER_RUNS = 3
# Names within a run are not independent. This correlation caps the effective sample size at 50,
# so that a very large run is not flagged for a slight shift in a proportion.
_NAME_CORRELATION = 0.02
# Added to the variance of a script's log run size, so that a single extra name is not flagged.
_MIN_SIZE_VARIANCE = 0.1


def detect_unusual_cleanup_runs(
    tables: DataFrame,
    requests: DataFrame,
    schema: str = DEFAULT_SCHEMA,
    threshold: float = 4.0,
) -> DataFrame:
    """Return one row per script and run, with its ``score``, ``is_unusual`` and ``reasons``.

    The possible reasons are ``many_names``, more distinct names than usual; ``new_names``, a high
    proportion of names that no earlier run of the script requested; and ``new_tables``, a high
    proportion of such names that match an existing table. ``rows_at_risk`` is the total known row
    count of those tables.

    A script's first runs cannot be scored: ``score`` and ``is_unusual`` are null, and the reason is
    ``no_history``.
    """
    log_size = F.log1p("n_names")
    # Good-Turing estimate: the probability of a new name is the proportion of singletons so far.
    baseline_metrics = {
        "n_earlier_runs": F.lit(1),
        "names": F.col("n_names"),
        "single_names": F.col("n_new_names") - F.col("n_second_names"),
        "single_tables": F.col("n_new_tables") - F.col("n_second_tables"),
        "log_size": log_size,
        "log_size_squared": log_size * log_size,
    }
    runs = materialize(_summarize_runs(tables, requests, schema))
    aggregations = {name: (F.sum, value) for name, value in baseline_metrics.items()}
    runs_with_baseline = with_earlier_totals(
        runs, "script", ["started_at", "run_id"], aggregations
    )

    n_earlier = F.col("n_earlier_runs")
    size_mean = F.col("log_size") / n_earlier
    size_variance = F.col("log_size_squared") / n_earlier - size_mean**2
    size_stddev = F.sqrt(size_variance + _MIN_SIZE_VARIANCE)
    z_scores = {"many_names": (log_size - size_mean) / size_stddev}
    for kind in ("names", "tables"):
        expected_rate = (F.col(f"single_{kind}") + 1) / (F.col("names") + 2)
        z_scores[f"new_{kind}"] = _binomial_deviance_residual(
            F.col(f"n_new_{kind}"), F.col("n_names"), expected_rate
        )

    has_baseline = n_earlier >= MIN_EARLIER_RUNS
    score = F.when(has_baseline, F.greatest(F.lit(0.0), *z_scores))
    reasons = F.concat_ws(
        ",", *(F.when(F.col(name) >= threshold, name) for name in z_scores)
    )
    return runs_with_baseline.withColumns(
        {name: F.round(z, 3) for name, z in z_scores.items()}
    ).select(
        *runs.drop("n_second_names", "n_second_tables").columns,
        F.coalesce(n_earlier, F.lit(0)).alias("n_earlier_runs"),
        score.alias("score"),
        (score >= threshold).alias("is_unusual"),
        F.when(has_baseline, reasons).otherwise("no_history").alias("reasons"),
    )


def _summarize_runs(tables: DataFrame, requests: DataFrame, schema: str) -> DataFrame:
    """Aggregate the start time and distinct name counts per script and run.

    Names that the script requests for the first or second time are also counted separately.
    """
    run_key = ["run_id", "script"]
    run_names = materialize(
        requests.dropna(subset=run_key)
        .groupBy(*run_key, name_key().alias("name_key"))
        .agg(F.min("requested_at").alias("at"))
    )
    runs = run_names.groupBy(*run_key).agg(
        F.min("at").alias("started_at"), F.count("name_key").alias("n_names")
    )
    name_window = Window.partitionBy(prepend_key_hash("script", "name_key")).orderBy(
        "started_at", "run_id"
    )
    first_two_occurrences = (
        lookup_join(run_names.filter(F.col("name_key").isNotNull()), runs, run_key)
        .select(*run_key, "name_key", F.row_number().over(name_window).alias("use"))
        .filter(F.col("use") <= 2)
    )
    table_sizes = (
        select_keyed_tables(tables, schema, "num_rows")
        .groupBy("name_key")
        .agg(F.coalesce(F.max("num_rows"), F.lit(0)).alias("num_rows"))
    )
    is_new = F.col("use") == 1
    is_second = F.col("use") == 2
    is_table = F.col("num_rows").isNotNull()
    return (
        lookup_join(
            first_two_occurrences,
            table_sizes,
            "name_key",
            "left",
            sample_from=run_names,
        )
        .unionByName(runs, allowMissingColumns=True)
        .groupBy(*run_key)
        .agg(
            F.max("started_at").alias("started_at"),
            F.max("n_names").alias("n_names"),
            F.count_if(is_new).alias("n_new_names"),
            F.count_if(is_new & is_table).alias("n_new_tables"),
            F.count_if(is_second).alias("n_second_names"),
            F.count_if(is_second & is_table).alias("n_second_tables"),
            F.sum(F.when(is_new & is_table, F.col("num_rows")).otherwise(0)).alias(
                "rows_at_risk"
            ),
        )
    )


def _binomial_deviance_residual(
    count: Column, total: Column, expected_rate: Column
) -> Column:
    """Return the deviance residual if ``count / total`` exceeds ``expected_rate``, else null."""
    rate = F.try_divide(count, total)
    complement_term = F.when(
        rate < 1, (1 - rate) * F.log((1 - rate) / (1 - expected_rate))
    ).otherwise(0.0)
    kl_divergence = F.greatest(
        rate * F.log(rate / expected_rate) + complement_term, F.lit(0.0)
    )
    effective_sample_size = total / (1 + (total - 1) * _NAME_CORRELATION)
    return F.when(
        rate > expected_rate, F.sqrt(2 * effective_sample_size * kl_divergence)
    )


def run_unusual_cleanup_runs(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Score every logged script run against the script's drop request baseline."""
    warehouse = Warehouse(spark, data_dir)
    return detect_unusual_cleanup_runs(warehouse.tables, warehouse.requests, schema)
