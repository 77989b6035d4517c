"""Command-line interface. See ``python -m tablesweep --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablesweep.catalog.archive import Archive
from tablesweep.catalog.drops import (
    apply_drops,
    apply_plan,
    drop_table_if_present,
    plan_live_drops,
    plan_live_waves,
    saved_drops,
)
from tablesweep.catalog.journal import logged_drops
from tablesweep.catalog.listing import table_inventory
from tablesweep.catalog.replacement import replace_table
from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.inventory.tracking import LoadWindow
from tablesweep.jobs import JOBS
from tablesweep.sources.job_folder import DEFAULT_TERM, Claim, JobFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command against the catalog and cluster from the Spark configuration."""
    options = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("tablesweep").config(
        "spark.ui.enabled", "false"
    )
    options.command(builder.getOrCreate(), options)


def _list_command(spark: SparkSession, options: argparse.Namespace) -> None:
    _print_tables(table_inventory(spark, [options.schema]))


def _drop_command(spark: SparkSession, options: argparse.Namespace) -> None:
    dropped = drop_table_if_present(spark, options.name, options.schema)
    print("dropped" if dropped else "no such table")


def _apply_command(spark: SparkSession, options: argparse.Namespace) -> None:
    input_df = spark.read.parquet(options.rows)
    if options.dry_run:
        _print_tables(options.preview(input_df, options.schema))
    else:
        apply_kwargs = {
            "max_concurrent": options.max_concurrent,
            "claim": _build_lease_claim(options),
        }
        _print_tables(
            options.carry_out(input_df, options.schema, options.job_dir, **apply_kwargs)
        )


def _status_command(spark: SparkSession, options: argparse.Namespace) -> None:
    lease = JobFolder(spark, options.job_dir).latest()
    if not lease.number:
        print("never started")
        return
    print(
        f"{'held' if lease.is_held else 'released'} by {lease.holder}, holder {lease.holder_no}"
    )
    if (saved_plan := saved_drops(spark, options.job_dir)).exists():
        n_dropped = logged_drops(spark, options.job_dir).count()
        print(f"{n_dropped} of {saved_plan.read().count()} listed tables dropped")


def _replace_command(spark: SparkSession, options: argparse.Namespace) -> None:
    published = replace_table(
        spark.read.parquet(options.rows),
        options.name,
        options.keys,
        options.schema,
        partition_by=options.partition_by,
        run_id=options.run_id,
        job=options.job_dir
        and JobFolder(spark, options.job_dir, _build_lease_claim(options)),
    )
    print(
        f"published {published.n_rows} rows"
        + " of an earlier attempt" * published.resumed
    )


def _build_lease_claim(options: argparse.Namespace) -> Claim:
    return Claim(options.holder, options.term, options.take_over_after, options.wait)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_lease_options(parser: argparse.ArgumentParser) -> None:
    lease_group = parser.add_argument_group("the lease on the job folder")
    duration_kwargs = {"type": _parse_seconds, "metavar": "SECONDS"}
    lease_group.add_argument("--holder", help="this attempt's name in the log")
    lease_group.add_argument(
        "--term",
        default=DEFAULT_TERM,
        help="the silence that ends it",
        **duration_kwargs,
    )
    lease_group.add_argument(
        "--wait", default=timedelta(0), help="how long to try for it", **duration_kwargs
    )
    lease_group.add_argument(
        "--take-over-after", help="overrule a dead holder's term", **duration_kwargs
    )


def _archive_command(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in Archive(spark, options.archive_dir).archive_and_drop(
        options.names, options.schema
    ):
        print(name)


def _restore_command(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in options.names:
        Archive(spark, options.archive_dir).restore(name, options.schema)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {
        name: getattr(options, name) for name in _get_job_parameters(options.job)
    }
    options.job(spark, options.data_dir, **job_kwargs).write.parquet(options.out_dir)


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the SparkSession and input directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_load_window(text: str) -> LoadWindow:
    since, until = (
        datetime.fromisoformat(bound) if bound else None for bound in text.split("/")
    )
    return since, until


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable[..., DataFrame]
) -> None:
    parser = subparsers.add_parser(
        name, help=job.__doc__.splitlines()[0], description=job.__doc__
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("out_dir", help="a new folder for the result, as Parquet")
    parser.set_defaults(command=_run_command, job=job)
    timestamp_kwargs = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
    kwargs_by_type = {
        str: {},
        str | None: {},
        int: {"type": int},
        float: {"type": float},
        datetime: timestamp_kwargs,
        datetime | None: timestamp_kwargs,
        Sequence[LoadWindow]: {
            "type": _parse_load_window,
            "nargs": "+",
            "metavar": "SINCE/UNTIL",
        },
    }
    for parameter in _get_job_parameters(job).values():
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, default=parameter.default, **kwargs_by_type[parameter.annotation]
        )


def _print_tables(tables: DataFrame) -> None:
    sort_cols = [
        column for column in ("wave", "table_name") if column in tables.columns
    ]
    for table in tables.orderBy(sort_cols).toLocalIterator():
        print(f"{table.owner}.{table.table_name}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablesweep", description="Drop work tables safely."
    )
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser("list", help="list a schema's tables")
    list_parser.set_defaults(command=_list_command)

    drop_parser = subparsers.add_parser(
        "drop", help="permanently drop one table if it exists"
    )
    drop_parser.add_argument("name")
    drop_parser.set_defaults(command=_drop_command)

    apply_parser = subparsers.add_parser(
        "apply", help="permanently drop all tables that requests name"
    )
    apply_parser.add_argument(
        "rows", metavar="requests", help="Parquet data with a column requested_name"
    )
    apply_parser.set_defaults(
        command=_apply_command, preview=plan_live_drops, carry_out=apply_drops
    )
    plan_parser = subparsers.add_parser(
        "apply-plan", help="permanently drop a plan's tables by wave"
    )
    plan_parser.add_argument(
        "rows", metavar="plan", help="Parquet data with table_name and wave"
    )
    plan_parser.set_defaults(
        command=_apply_command, preview=plan_live_waves, carry_out=apply_plan
    )
    for bulk_parser in (apply_parser, plan_parser):
        bulk_parser.add_argument(
            "--job-dir", help="where to save the list; give it again to resume"
        )
        bulk_parser.add_argument(
            "--dry-run", action="store_true", help="only print what would be dropped"
        )
        bulk_parser.add_argument(
            "--max-concurrent", type=int, default=1, help="drops under way at once"
        )
        _add_lease_options(bulk_parser)

    status_parser = subparsers.add_parser(
        "status", help="show who holds a job folder, and its progress"
    )
    status_parser.add_argument("job_dir")
    status_parser.set_defaults(command=_status_command)

    replace_parser = subparsers.add_parser(
        "replace", help="replace a table by a checked new version"
    )
    replace_parser.add_argument("name")
    replace_parser.add_argument("rows", help="the new version, as Parquet data")
    replace_parser.add_argument(
        "--keys", nargs="+", default=(), help="columns that must not repeat"
    )
    replace_parser.add_argument("--partition-by", nargs="+", default=())
    replace_parser.add_argument(
        "--run-id", help="tells a restart of this run from the next run"
    )
    replace_parser.add_argument(
        "--job-dir", help="a folder to hold, which keeps other replacements out"
    )
    replace_parser.set_defaults(command=_replace_command)
    _add_lease_options(replace_parser)

    archive_parser = subparsers.add_parser(
        "archive", help="drop tables, each after a checked copy"
    )
    restore_parser = subparsers.add_parser("restore", help="bring archived tables back")
    for subparser, handler in (
        (archive_parser, _archive_command),
        (restore_parser, _restore_command),
    ):
        subparser.add_argument("archive_dir")
        subparser.add_argument("names", nargs="+")
        subparser.set_defaults(command=handler)

    run_parser = subparsers.add_parser(
        "run", help="write a report on a catalog snapshot and its logs"
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        _add_job_parser(job_subparsers, name, job)

    for subparser in (
        list_parser,
        drop_parser,
        apply_parser,
        plan_parser,
        replace_parser,
        archive_parser,
        restore_parser,
    ):
        subparser.add_argument(
            "--schema", default=DEFAULT_SCHEMA, help="default: %(default)s"
        )
    return parser


if __name__ == "__main__":
    main()
