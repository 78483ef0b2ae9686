"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from importlib import import_module
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wagelens import queries
from wagelens.models import denial, going_wage, occupation, pay_unit
from wagelens.models.forecast import (
    backtest,
    forecast_cases,
    month_coverage,
    monthly_history,
)
from wagelens.operators.cleaning import clean
from wagelens.operators.columns import union_releases
from wagelens.operators.identities import resolve_employers, with_canonical_names
from wagelens.operators.ranking import order_results, preview
from wagelens.plans.ingest import convert_release, ingest
from wagelens.plans.modelling import score_release
from wagelens.plans.outreach import (
    export_contact_list,
    export_from_workbooks,
    export_saved_searches,
    export_transfer_workers,
)
from wagelens.plans.releases import (
    MergedFilings,
    archive_release,
    build_cohorts,
    read_release,
    validate_release,
)
from wagelens.plans.report import (
    SECTION_KEYS,
    export_report,
    sort_section,
    write_report,
)
from wagelens.plans.running_figures import CaseSketches, MonthlyMetrics
from wagelens.plans.sections import prepare_filings
from wagelens.plans.workbook_cache import WorkbookCache
from wagelens.session import get_session
from wagelens.settings import DEFAULTS, Settings, load_settings
from wagelens.sources.exports import EXPORT_FORMATS, export_table
from wagelens.sources.files import Folder
from wagelens.sources.parquet import scan_parquet, write_parquet, write_release
from wagelens.sources.workbook_files import read_workbook_files
from wagelens.sources.workbooks import audit_headers
from wagelens.streaming import jobs
from wagelens.streaming.feeds import stream_parquet

_MODELS = {
    "wage": going_wage,
    "occupation": occupation,
    "denial": denial,
    "pay-unit": pay_unit,
}
_STREAMS = ("workbooks", "clean", "contacts", "monthly-cases", "case-status", "waves")

_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}
_ARGUMENTS = {
    "workbooks": {"help": "a folder of XLSX files"},
    "release": {
        "help": "a Parquet table, or the output folder of refresh, archive or merge"
    },
    "releases": {
        "nargs": "+",
        "metavar": "release",
        "help": "Parquet tables, or outputs of refresh, archive or merge",
    },
    "searches": {"help": "a Parquet table of saved searches"},
    "output": {"help": "the folder to write to"},
    "model": {"choices": _MODELS},
    "model_path": {"help": "the folder of the stored model"},
    "job": {"choices": _STREAMS},
    "landing": {"help": "the folder in which files arrive"},
    "query": {"help": "a name that the command `queries` lists"},
    "data_dir": {"help": "the folder with the tables"},
    "--name": {"help": "the release's name; by default that of its file or folder"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop when done"
    },
    "--like": {
        "help": "a release with the arriving files' schema; by default the files at hand tell it"
    },
    "--output": {"help": "write the whole result here; by default show its first rows"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--sorted": _BOOLEAN_FLAG
    | {
        "default": True,
        "help": "put the rows in reading order, which for many rows is costly",
    },
    "--format": {"choices": EXPORT_FORMATS, "default": "parquet"},
    "--identities": {
        "help": "a table that `resolve` wrote, to give all spellings of an employer one name"
    },
    "--months": {"type": int, "default": 12, "help": "how far ahead to forecast"},
    "--as-of": {
        "type": lambda month: date.fromisoformat(f"{month}-01"),
        "metavar": "YYYY-MM",
        "help": "the last month to learn from; by default the last complete one",
    },
    "--settings": {"help": "a TOML file of settings"},
    "--strict": _BOOLEAN_FLAG | {"help": "stop at a count that is no integer"},
    "--occupations": {"nargs": "*", "help": "wanted occupation names"},
    "--keywords": {"nargs": "*", "help": "wanted job-title phrases"},
    "--states": {"nargs": "*", "help": "wanted state codes"},
    "--columns": {"nargs": "+", "help": "the columns to export"},
    "--transfers-only": _BOOLEAN_FLAG | {"help": "keep only changes of employer"},
    "--worksite-states": _BOOLEAN_FLAG
    | {"help": "add each employer's worksite states"},
    "--csv": _BOOLEAN_FLAG | {"help": "write the sections as CSV"},
    "--xlsx": _BOOLEAN_FLAG | {"help": "export as workbooks too"},
}
_INPUT_ARGS = ("workbooks", "release", "searches", "landing", "data_dir", "identities")
_RULE_OPTIONS = ("--settings", "--strict", "--occupations", "--keywords")
_CONTACT_LIST_OPTIONS = (
    *_RULE_OPTIONS,
    "--states",
    "--columns",
    "--transfers-only",
    "--worksite-states",
    "--xlsx",
)

_COMMANDS: list[tuple[Callable, Sequence[str]]] = []


def _register_command(*arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, arguments))
        return handler

    return register


def _settings(args: argparse.Namespace) -> Settings:
    """Load the settings file, or the defaults if none is given, and apply command-line overrides."""

    def apply_overrides(config):
        overrides = {
            field.name: getattr(args, field.name, None) for field in fields(config)
        }
        return replace(
            config,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    settings = load_settings(args.settings) if args.settings else DEFAULTS
    return replace(
        apply_overrides(settings),
        titles=apply_overrides(settings.titles),
        contacts=apply_overrides(settings.contacts),
    )


def _release(path: str) -> DataFrame:
    return read_release(get_session(), path)


def _load_releases(args: argparse.Namespace) -> DataFrame:
    return union_releases(map(_release, args.releases))


def _get_release_name(path: str) -> str:
    return PurePosixPath(path).name.removesuffix(".parquet")


def _load_named_release(args: argparse.Namespace) -> tuple[DataFrame, str]:
    return _release(args.release), args.name or _get_release_name(args.release)


def _apply_canonical_names(
    filings_df: DataFrame, args: argparse.Namespace
) -> DataFrame:
    return (
        with_canonical_names(filings_df, scan_parquet(get_session(), args.identities))
        if args.identities
        else filings_df
    )


def _require_separate_output(args: argparse.Namespace) -> None:
    """Raise if the output folder contains an input, since overwriting it would delete the input before it is read."""
    arg_values = vars(args)
    if arg_values.get("output"):
        output = Folder(get_session(), args.output)
        for path in (
            *arg_values.get("releases", ()),
            *filter(None, map(arg_values.get, _INPUT_ARGS)),
        ):
            if output.contains(Folder(get_session(), path)):
                raise ValueError(f"the output folder must not hold the input {path}")


def query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


@_register_command("workbooks", "output")
def _audit(args):
    """Check the headers of every workbook."""
    write_parquet(
        audit_headers(read_workbook_files(get_session(), args.workbooks)), args.output
    )


@_register_command("workbooks", "output")
def _ingest(args):
    """Convert workbooks into one Parquet table."""
    ingest(read_workbook_files(get_session(), args.workbooks), args.output)


@_register_command("workbooks", "output")
def _refresh(args):
    """Incrementally refresh the Parquet cache of a workbook folder."""
    loaded_count = WorkbookCache(get_session(), args.output).refresh(
        read_workbook_files(get_session(), args.workbooks)
    )
    print(f"files loaded: {loaded_count}")


@_register_command("release", "output")
def _convert(args):
    """Parse the date columns of an all-string release."""
    convert_release(_release(args.release), args.output)


@_register_command("release", "output")
def _validate(args):
    """Split a release into valid and quarantined rows."""
    validate_release(_release(args.release), args.output)


@_register_command("releases", "output", "--settings")
def _clean(args):
    """Union releases, add annual wages and drop outliers."""
    write_release(clean(_load_releases(args), _settings(args).cleaning), args.output)


@_register_command("releases", "output", *_RULE_OPTIONS)
def _cohorts(args):
    """Write one row per cleaned filing and matching cohort."""
    cohorts_df = build_cohorts([_load_releases(args)], args.output, _settings(args))
    write_release(cohorts_df, f"{args.output}/cohorts")


@_register_command("releases", "output", "--identities", *_CONTACT_LIST_OPTIONS)
def _contacts(args):
    """Export the outreach list from releases."""
    filings_df = _apply_canonical_names(_load_releases(args), args)
    export_contact_list(filings_df, args.output, _settings(args))


@_register_command("workbooks", "output", *_CONTACT_LIST_OPTIONS)
def _outreach(args):
    """Convert workbooks and export the outreach list from them."""
    export_from_workbooks(
        read_workbook_files(get_session(), args.workbooks), args.output, _settings(args)
    )


@_register_command("releases", "output", "--identities", *_RULE_OPTIONS)
def _transfers(args):
    """Export the number of workers transferring to each employer."""
    export_transfer_workers(
        _apply_canonical_names(_load_releases(args), args), args.output, _settings(args)
    )


@_register_command("release", "searches", "output")
def _searches(args):
    """Export the results of each saved search."""
    export_saved_searches(
        _release(args.release), scan_parquet(get_session(), args.searches), args.output
    )


@_register_command("releases", "output", "--identities", "--csv", *_RULE_OPTIONS)
def _report(args):
    """Write the full report."""
    paths = {_get_release_name(path): path for path in args.releases}
    if len(paths) < len(args.releases):
        raise ValueError("releases must have different names")
    releases = {
        name: _apply_canonical_names(_release(path), args)
        for name, path in paths.items()
    }
    (export_report if args.csv else write_report)(
        releases, args.output, _settings(args)
    )


@_register_command("releases", "output", "--identities")
def _resolve(args):
    """Run entity resolution on employer names, preserving IDs from an existing identities table."""
    existing_df = (
        scan_parquet(get_session(), args.identities) if args.identities else None
    )
    write_parquet(resolve_employers(_load_releases(args), existing_df), args.output)


@_register_command("releases", "output", "--months", "--as-of", *_RULE_OPTIONS)
def _forecast(args):
    """Forecast case counts by cohort and state, and backtest on the most recent months."""
    history_df = monthly_history(
        prepare_filings([_load_releases(args)], _settings(args))
    )
    write_parquet(
        forecast_cases(history_df, args.months, args.as_of), f"{args.output}/forecast"
    )
    write_parquet(
        month_coverage(history_df, args.as_of), f"{args.output}/months"
    ).filter("status != 'used'").show()
    write_parquet(
        backtest(history_df, as_of=args.as_of), f"{args.output}/backtest"
    ).show()


@_register_command("release", "output", "--name")
def _archive(args):
    """Add or replace a release in an archive."""
    archive_release(*_load_named_release(args), args.output)


@_register_command("release", "output", "--name")
def _merge(args):
    """Upsert a release into the stored filings by case number."""
    merged = MergedFilings(get_session(), args.output)
    merged.merge(*_load_named_release(args))
    merged.merges().show(truncate=False)


@_register_command("release", "output", "--name", *_RULE_OPTIONS)
def _monthly(args):
    """Add a release to the stored monthly metrics."""
    months = MonthlyMetrics(get_session(), args.output, _settings(args)).add(
        *_load_named_release(args)
    )
    print(f"months redone: {', '.join(months) or 'none'}")


@_register_command("release", "output", "--name", "--settings")
def _sketch(args):
    """Add a release to the stored distinct-count sketches of cases and employers."""
    sketches = CaseSketches(get_session(), args.output, _settings(args))
    sketches.add(*_load_named_release(args))
    sketches.estimates().filter("level = 'total'").show()


@_register_command("model", "release", "model_path")
def _train(args):
    """Train a model on a release and save it."""
    _MODELS[args.model].train(_release(args.release), args.model_path)


@_register_command("model", "release", "model_path", "output")
def _score(args):
    """Score a release with a saved model."""
    score_release(
        _MODELS[args.model], _release(args.release), args.model_path, args.output
    )


@_register_command(
    "job",
    "landing",
    "output",
    "--every",
    "--like",
    *_RULE_OPTIONS,
    "--states",
    "--columns",
    "--transfers-only",
)
def _stream(args):
    """Process the files added to a landing folder since the last run."""
    spark = get_session()
    output = args.output
    trigger_interval = args.every
    if args.job == "workbooks":
        jobs.ingest_landing_folder(spark, args.landing, output, every=trigger_interval)
        return
    schema = spark.read.parquet(args.like or args.landing).schema
    filings_df = union_releases([stream_parquet(spark, args.landing, schema)])
    match args.job:
        case "clean":
            jobs.clean_filing_stream(
                filings_df, output, _settings(args), every=trigger_interval
            )
        case "contacts":
            jobs.list_arriving_contacts(
                filings_df, output, _settings(args), every=trigger_interval
            )
        case "monthly-cases":
            jobs.count_arriving_cases(
                filings_df, output, _settings(args), every=trigger_interval
            )
        case "case-status":
            jobs.track_case_status(filings_df, output, every=trigger_interval)
        case "waves":
            jobs.track_filing_waves(filings_df, output, every=trigger_interval)


@_register_command()
def _queries(args):
    """List the built-in queries."""
    for name, function in sorted(query_catalog().items()):
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


@_register_command("query", "data_dir", "--rows", "--output", "--format", "--sorted")
def _query(args):
    """Run a built-in query."""
    catalog = query_catalog()
    if args.query not in catalog:
        raise ValueError(f"there is no query {args.query}")
    result_df = catalog[args.query](get_session(), args.data_dir)
    # Queries return their key columns first, so the column order doubles as the sort order.
    if args.sorted and args.query in SECTION_KEYS:
        result_df = sort_section(args.query, result_df)
    elif args.sorted:
        result_df = order_results(result_df, result_df.columns)
    if args.output:
        export_table(result_df, args.output, args.format)
    else:
        preview(result_df, args.rows).show(args.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input or settings, print an error and exit with status 1."""
    parser = argparse.ArgumentParser(
        "wagelens", description="Load, clean and analyse work-visa wage filings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    try:
        _require_separate_output(args)
        args.run(args)
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(1, f"wagelens: {error}\n")
