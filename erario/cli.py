"""Command-line interface. Run ``python -m erario --help`` for usage."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from erario import plans, streaming
from erario.operators.responses import EDUCATION_EXPENSES, Selection
from erario.plans.compliance.audit_load import audit_responses
from erario.plans.dashboard.pages import publish_pages
from erario.plans.dashboard.update import update_pages
from erario.plans.ingest.fetch import (
    summarise_fetch_progress,
    land_from_service,
    report_requests,
)
from erario.plans.load.backfill import backfill_star
from erario.plans.load.indicators import load_census_folder, load_sheets
from erario.plans.load.star import LoadMode, load_export, load_landing
from erario.plans.maintenance.database_sync import differences, pull_star, push_star
from erario.plans.maintenance.deletes import (
    delete_accounts,
    delete_cities,
    delete_periods,
)
from erario.plans.maintenance.migration import import_star_export
from erario.plans.maintenance.rekey import migrate_to_folded_account_keys
from erario.session import build_session
from erario.sources.census import holds_census_files
from erario.sources.database import Database
from erario.sources.exports import read_tables
from erario.sources.http import PagedClient
from erario.sources.ledger import FetchLedger, next_load_seq
from erario.sources.service import TreasuryService
from erario.sources.sheets import read_sheet_lines
from erario.sources.store import Store
from erario.streaming.refresh import refresh_from_landing
from erario.tables import (
    FISCAL_FACTS,
    PERIODS,
    REGISTRY_RESPONSES,
    REPORT_RESPONSES,
    SCHOOL_CENSUS,
    TARGET_CITIES,
    change_history_table,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages that require only ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                required_params = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if (
                    function.__module__ == module.name
                    and required_params == ["spark", "data_dir"]
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _period(text: str) -> tuple[int, int]:
    year, period = text.split("-")
    return int(year), int(period)


def _read_target_cities(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return (
        spark.read.schema(TARGET_CITIES.schema).parquet(options.targets)
        if options.targets
        else None
    )


def _build_selection(options: argparse.Namespace) -> Selection:
    return replace(
        EDUCATION_EXPENSES, annex=options.annex, fold_accents=options.fold_accents
    )


def _build_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    return Database(spark, **json.loads(Path(options.database).read_text()))


def _build_service(options: argparse.Namespace) -> TreasuryService:
    return TreasuryService(
        PagedClient(options.base_url), options.connections, options.chunk_size
    )


def _get_fetch_name(options: argparse.Namespace) -> str:
    name = options.name or str(next_load_seq())
    print(f"If this stops, repeat it with --name {name} to carry on.", flush=True)
    return name


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch reports for the given cities, load them into a store and publish its pages in one step."""
    store = Store(spark, options.store)
    service = _build_service(options)
    fetch_name = _get_fetch_name(options)
    cities_and_periods = options.cities, options.periods
    update_pages(
        *cities_and_periods,
        service,
        store,
        options.pages,
        options.mode,
        fetch_name,
        options.attempts,
    ).show(truncate=False)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a landing directory's spending, revenue and other expenses, flag new accounts and audit legal minimums."""
    census = options.census
    if census and not holds_census_files(spark, census):
        census = spark.read.schema(SCHOOL_CENSUS.schema).parquet(census)
    _output_result(
        audit_responses(
            Store(spark, options.store),
            options.landing,
            census,
            _read_target_cities(spark, options),
        ),
        options,
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the registry and the target cities' reports from the web service into a landing directory."""
    periods_df = spark.createDataFrame(options.periods, "ano int, periodo int")
    requests_df = report_requests(
        _read_target_cities(spark, options), periods_df, options.annex
    )
    responses_df = land_from_service(
        _build_service(options),
        requests_df,
        options.landing,
        _get_fetch_name(options),
        options.attempts,
    )
    responses_df.groupBy("feed", "status").count().show()


def _fetch_status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the number of completed, retryable and rejected requests per period for a fetch."""
    _output_result(
        summarise_fetch_progress(
            FetchLedger(spark, options.landing, options.name)
        ).orderBy("ano", "periodo"),
        options,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all files in a landing directory into a store."""
    store = Store(spark, options.store)
    load_landing(
        store,
        options.landing,
        _read_target_cities(spark, options),
        options.mode,
        _build_selection(options),
    )


def _load_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a data directory's response tables into a store, filtered to its target cities."""
    load_export(Store(spark, options.store), options.data, options.mode)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a store from a data directory's response tables, appending period by period. Rerun to resume."""
    input_dfs = read_tables(
        spark, options.data, REGISTRY_RESPONSES, REPORT_RESPONSES, TARGET_CITIES
    )
    backfill_star(
        Store(spark, options.store),
        *input_dfs,
        name=options.name,
        periods_per_commit=options.at_once,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load the files that have landed since the last refresh, replacing reloaded reports."""
    store = Store(spark, options.store)
    refresh_from_landing(
        store,
        options.landing,
        _read_target_cities(spark, options),
        _build_selection(options),
        options.mode,
    )


def _changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the reports added, restated or emptied by merge-mode loads."""
    history_df = Store(spark, options.store).read(change_history_table(FISCAL_FACTS))
    _output_result(history_df.filter(history_df["version"] > options.since), options)


def _load_sheets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a directory of indicator sheets into a store."""
    load_sheets(Store(spark, options.store), read_sheet_lines(spark, options.sheets))


def _load_census(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert enrolment and approval rates from a directory of school census CSV files into a store."""
    _output_result(
        load_census_folder(Store(spark, options.store), options.census), options
    )


def _rekey(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate a store's accounts and facts to accent-folded keys, which subsequent loads also use."""
    _output_result(
        migrate_to_folded_account_keys(Store(spark, options.store)).filter(
            "old_key <> new_key"
        ),
        options,
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import an exported star schema into a store."""
    import_star_export(Store(spark, options.store), options.data)


def _delete_cities(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete cities from a store, cascading to their facts and indicators."""
    cities_df = spark.createDataFrame(
        [(city,) for city in options.cities], TARGET_CITIES.schema
    )
    delete_cities(Store(spark, options.store), cities_df)


def _delete_periods(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete periods before the given year from a store, cascading to their facts."""
    store = Store(spark, options.store)
    periods_df = store.read(PERIODS)
    delete_periods(store, periods_df.filter(periods_df["ano"] < options.before))


def _delete_accounts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the given accounts from a store unless facts reference them, and report which were deleted."""
    accounts_df = spark.createDataFrame(
        [(account,) for account in options.accounts], "cod_conta string"
    )
    _output_result(delete_accounts(Store(spark, options.store), accounts_df), options)


def _pull(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the star schema tables from a database into a store."""
    pull_star(_build_database(spark, options), Store(spark, options.store))


def _push(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a store's new and changed rows back to a database."""
    snapshot = Store(spark, options.store).snapshot()
    database = _build_database(spark, options)
    push_star(snapshot, database)
    differences(snapshot, database).show(truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the tables for the city dashboard pages."""
    publish_pages(spark, options.data, options.pages, options.city).show(truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job, then show its first rows or write the full result."""
    _output_result(discover_jobs()[options.job](spark, options.data), options)


def _build_parser() -> argparse.ArgumentParser:
    targets_spec = {"help": "Parquet table with the id_ibge of the cities wanted"}
    argument_specs = {
        "job": {
            "choices": discover_jobs(),
            "metavar": "job",
            "help": "a name that the jobs command lists",
        },
        "data": {"help": "a store, or an export with one <table>.parquet per table"},
        "store": {"help": "folder of the store"},
        "landing": {"help": "folder with the JSON Lines feeds entes/ and rreo/"},
        "name": {"help": "name under which the job's progress is recorded"},
        "sheets": {"help": "folder of <dataset>_*.csv files"},
        "census": {"help": "folder of the school census's CSV files"},
        "pages": {"help": "new folder for the published tables"},
        "database": {
            "help": "JSON file with the JDBC url and, optionally, properties and table_names"
        },
        "base_url": {"help": "address under which the service offers /entes and /rreo"},
        "targets": targets_spec,
        "periods": {
            "nargs": "+",
            "type": _period,
            "help": "year and bimester, such as 2023-1",
        },
        "--targets": targets_spec,
        "--cities": {
            "nargs": "+",
            "type": int,
            "required": True,
            "metavar": "ID",
            "help": "the cities' ids",
        },
        "--accounts": {
            "nargs": "+",
            "required": True,
            "metavar": "KEY",
            "help": "the accounts' keys",
        },
        "--before": {
            "type": int,
            "required": True,
            "metavar": "YEAR",
            "help": "the first year to keep",
        },
        "--census": {
            "help": "the school census, as a folder of CSV files or a Parquet table"
        },
        "--name": {"help": "name of a stopped fetch to carry on with"},
        "--attempts": {
            "type": int,
            "default": 1,
            "help": "turns for a request that is throttled or meets an outage",
        },
        "--chunk-size": {
            "type": int,
            "default": TreasuryService.chunk_size,
            "help": "requests that land together",
        },
        "--connections": {
            "type": int,
            "default": TreasuryService.connections,
            "help": "simultaneous requests",
        },
        "--at-once": {
            "type": int,
            "default": 1,
            "metavar": "N",
            "help": "periods to write and commit together",
        },
        "--mode": {
            "choices": get_args(LoadMode),
            "default": "replace",
            "help": "default: %(default)s",
        },
        "--since": {
            "type": int,
            "default": 0,
            "metavar": "VERSION",
            "help": "only what later commits changed",
        },
        "--annex": {"help": "only the cells of this annex"},
        "--fold-accents": {
            "action": "store_true",
            "help": "keep accented letters in account keys, unaccented",
        },
        "--city": {"help": "publish only the page of this exact city name"},
        "--output": {"help": "new folder for the result, as Parquet"},
    }
    load_options = ("--targets", "--annex", "--fold-accents")
    fetch_options = ("--name", "--connections", "--chunk-size", "--attempts")
    commands = {
        "update": (
            _update,
            "base_url",
            "store",
            "pages",
            "periods",
            "--cities",
            "--mode",
            *fetch_options,
        ),
        "audit": (_audit, "landing", "store", "--census", "--targets", "--output"),
        "fetch": (
            _fetch,
            "base_url",
            "landing",
            "targets",
            "periods",
            "--annex",
            *fetch_options,
        ),
        "fetch-status": (_fetch_status, "landing", "name", "--output"),
        "load": (_load, "landing", "store", "--mode", *load_options),
        "refresh": (_refresh, "landing", "store", "--mode", *load_options),
        "changes": (_changes, "store", "--since", "--output"),
        "load-export": (_load_export, "data", "store", "--mode"),
        "backfill": (_backfill, "data", "store", "name", "--at-once"),
        "load-sheets": (_load_sheets, "sheets", "store"),
        "load-census": (_load_census, "census", "store", "--output"),
        "rekey": (_rekey, "store", "--output"),
        "migrate": (_migrate, "data", "store"),
        "delete-cities": (_delete_cities, "store", "--cities"),
        "delete-periods": (_delete_periods, "store", "--before"),
        "delete-accounts": (_delete_accounts, "store", "--accounts", "--output"),
        "pull": (_pull, "database", "store"),
        "push": (_push, "store", "database"),
        "publish": (_publish, "data", "pages", "--city"),
        "run": (_run, "job", "data", "--output"),
    }
    parser = argparse.ArgumentParser(
        prog="erario", description="Municipal budget reports on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    for name, (command, *argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument_name in argument_names:
            subparser.add_argument(argument_name, **argument_specs[argument_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so a failure exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    else:
        options.command(build_session(options.master), options)
