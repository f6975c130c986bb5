"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import JobError
from cupel.model.features import ModelData
from cupel.model.scoring import load_latest_model
from cupel.model.training import EPOCHS, TrainingState, train
from cupel.operators.faults import SEED
from cupel.plans.chain import STAGES, run_pipeline, build_run_report
from cupel.plans.control import MAX_JOBS, STANDARD_TABLES, ControlTables
from cupel.plans.dirty_feed import write_dirty_feed
from cupel.plans.jobs import raise_first_failure
from cupel.session import build_session
from cupel.sources.exports import replace_export
from cupel.sources.lake import Lake, TableName
from cupel.sources.landing import INGESTION_TS, SOURCE_FILE, LandingSource
from cupel.sources.storage import StoragePath
from cupel.sources.tables import KEPT_TIME, KEPT_WRITES
from cupel.streaming.jobs import refine_files
from cupel.transactions import INFERRED_LAYOUT, LAYOUT, REQUIRED_COLUMNS

Command = Callable[[SparkSession, argparse.Namespace], None]


def _setup_control_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or replace the control tables, and list the active jobs."""
    if args.config:
        control = ControlTables.from_records(
            spark, json.loads(args.config.read_text(encoding="utf-8"))
        )
    else:
        control = ControlTables.for_card_feed(spark, args.card_feed)
    control.store(_open_lake(spark, args))
    _print_rows(control.active_jobs())


def _validate_config(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the settings in the control tables that cannot be carried out."""
    lake = _open_lake(spark, args)
    control = ControlTables.load(lake)
    invalid_settings_df = control.faulty_settings(control.source_columns(lake))
    if not invalid_settings_df.isEmpty():
        _print_rows(invalid_settings_df)
        raise JobError("the control tables have faulty settings")


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the active jobs of the control tables, from landed files to gold."""
    lake = _open_lake(spark, args)
    control = ControlTables.load(lake)
    outcomes = run_pipeline(
        lake,
        control,
        args.zone,
        stages=args.stages,
        layout=args.layout,
        required=args.required,
    )
    _print_rows(build_run_report(spark, outcomes))
    raise_first_failure(outcomes)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the card feed's new files, each exactly once, through bronze and silver to gold."""
    tables = map(_open_lake(spark, args).table, STANDARD_TABLES)
    refine_files(_create_csv_source(spark, args), *tables).drain(args.checkpoint)


def _generate_dirty_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a clean CSV export into a dirty feed, to exercise the chain with."""
    write_dirty_feed(
        _create_csv_source(spark, args).read().drop(INGESTION_TS, SOURCE_FILE),
        args.to,
        args.seed,
    )


def _export_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table as CSV, and print the folder that holds the files."""
    print(replace_export(_open_lake(spark, args).read(args.table), args.to))


def _train_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the fraud network on a silver table and save it as the newest model."""
    lake = _open_lake(spark, args)
    progress_table = lake.table(args.progress) if args.progress else None
    initial_state = TrainingState.load(progress_table) if progress_table else None
    result = train(
        ModelData(lake.read(args.table)),
        initial_state,
        until_epoch=args.epochs,
        progress_table=progress_table,
    )
    print(f"saved model version {result.model.save(lake.table(args.models)).version}")
    if progress_table:
        TrainingState.clear(progress_table)


def _score_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every row of a table with the newest saved model, and store the scores."""
    lake = _open_lake(spark, args)
    lake.table(args.to).overwrite(
        load_latest_model(lake.read(args.models)).score_table(lake.read(args.table))
    )


def _show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print some rows of a table."""
    _print_rows(_open_lake(spark, args).read(args.table), args.rows)


def _list_expired_dirs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that no table uses any more and whose retention has passed. They are safe to delete."""
    for table in _open_lake(spark, args).tables():
        for expired_dir in table.superseded(args.writes, timedelta(hours=args.hours)):
            print(expired_dir)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a dataset and print some rows of its result."""
    _print_rows(args.job(spark, args.data), args.rows)


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.format, prefix=args.prefix)


def _create_csv_source(spark: SparkSession, args: argparse.Namespace) -> LandingSource:
    input_path = StoragePath.of(spark, args.files)
    return LandingSource(
        spark, input_path.parent, input_path.name, "csv", args.layout, dict(args.option)
    )


def _print_rows(df: DataFrame, limit: int = MAX_JOBS) -> None:
    df.show(limit, truncate=False)


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"cupel.queries.{name.replace('.', ':')}")
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job {name!r}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cupel", description="Refine card transactions on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_option,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, layout=LAYOUT)
        return subparser

    def make_option(flag: str, **kwargs: object) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(flag, **kwargs)
        return parent_parser

    def make_table_option(
        flag: str, default: object, help_text: str
    ) -> argparse.ArgumentParser:
        return make_option(
            flag,
            type=TableName.parse,
            default=str(default),
            help=f"{help_text} (default: {default})",
        )

    lake_opts = make_option(
        "--lake", required=True, help="the folder that holds the tables"
    )
    lake_opts.add_argument(
        "--format",
        default="parquet",
        help="the file format of the tables (default: parquet)",
    )
    lake_opts.add_argument(
        "--prefix", help="goes before the name of every schema in the catalog"
    )
    file_opts = make_option("--files", required=True, help="the CSV files to read")
    file_opts.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        help="a reader option, NAME=VALUE",
    )
    source_opts = make_table_option(
        "--table", STANDARD_TABLES.silver, "the table to read"
    )
    model_opts = make_table_option(
        "--models", "models.saved_models", "the table of saved models"
    )
    infer_opts = make_option(
        "--infer-types",
        dest="layout",
        action="store_const",
        const=INFERRED_LAYOUT,
        help="infer all column types",
    )

    config_group = add_command(
        "setup", _setup_control_tables, lake_opts
    ).add_mutually_exclusive_group(required=True)
    config_group.add_argument(
        "--config", type=Path, help="a JSON file with the rows of each control table"
    )
    config_group.add_argument(
        "--card-feed",
        metavar="PATH",
        help="set up the standard chain for the CSV files here",
    )
    add_command("check", _validate_config, lake_opts)

    run_parser = add_command("run", _run_pipeline, lake_opts, infer_opts)
    run_parser.add_argument(
        "--zone", help="the folder in which relative feed paths lie (default: the lake)"
    )
    run_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run only these stages",
    )
    run_parser.add_argument(
        "--required",
        nargs="*",
        default=REQUIRED_COLUMNS,
        metavar="COLUMN",
        help="the columns silver insists on",
    )

    add_command(
        "stream",
        _run_stream,
        lake_opts,
        file_opts,
        make_option("--checkpoint", required=True, help="the folder for the progress"),
    )
    corrupt_parser = add_command(
        "corrupt",
        _generate_dirty_feed,
        file_opts,
        infer_opts,
        make_option("--to", required=True, help="a new folder for the feed"),
    )
    corrupt_parser.add_argument(
        "--seed", type=int, default=SEED, help="decides which rows are copied"
    )
    add_command(
        "export",
        _export_table,
        lake_opts,
        source_opts,
        make_option("--to", required=True, help="the folder that gets current/"),
    )

    train_parser = add_command(
        "train", _train_model, lake_opts, source_opts, model_opts
    )
    train_parser.add_argument(
        "--epochs",
        type=int,
        default=EPOCHS,
        help="the number of passes over the training rows",
    )
    train_parser.add_argument(
        "--progress",
        metavar="TABLE",
        help="store each epoch here, to go on from after a stop",
    )
    add_command(
        "score",
        _score_table,
        lake_opts,
        source_opts,
        model_opts,
        make_table_option("--to", "gold.fraud_scores", "the table to replace"),
    )

    retention_parser = add_command("superseded", _list_expired_dirs, lake_opts)
    retention_parser.add_argument(
        "--writes",
        type=int,
        default=KEPT_WRITES,
        help="keep data for so many further writes",
    )
    retention_parser.add_argument(
        "--hours",
        type=float,
        default=KEPT_TIME / timedelta(hours=1),
        help="and for so long",
    )

    limit_opts = make_option(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    add_command("show", _show_table, lake_opts, source_opts, limit_opts)
    query_parser = add_command(
        "query",
        _run_query,
        make_option("--data", required=True, help="the dataset's folder"),
        limit_opts,
    )
    query_parser.add_argument(
        "job",
        type=_resolve_query,
        help="module and name, such as quality.hot_key_report",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status: 0 on success, 1 on a ``JobError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master, dict(args.conf)), args)
    except JobError as error:
        print(f"cupel: {error}", file=sys.stderr)
        return 1
    return 0
