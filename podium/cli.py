"""The command line: `python -m podium --help`, or `spark-submit podium/__main__.py ...`."""

import argparse
import inspect
import json
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from podium.functions.dates import EXTRA_DATE_FORMATS
from podium.models import debates, names, predictions, profiles, topics
from podium.plans import (
    compaction,
    corrections,
    exports,
    history,
    periods,
    quarantine,
    staged,
)
from podium.plans.append import append, append_rows
from podium.plans.catalog import publish_to_catalog
from podium.plans.corrected_summary import read_summary
from podium.plans.file_append import append_folder
from podium.plans.file_load import NoUsableFile, load_folder
from podium.plans.load import BrokenWarehouse, LoadReport, load, load_both_with_report
from podium.plans.rescoring import rescore
from podium.plans.variants import AS_IS, VARIANTS, Variant, get_stored_variant
from podium.plans.withdrawal import withdraw
from podium.quality import constraints, deliveries, repeats
from podium.quality.drift import Limits
from podium.quality.file_drift import measure_file_drift
from podium.reports import (
    dictionaries,
    distributions,
    estimates,
    leaderboards,
    questions,
    speakers,
    speeches,
    timeline,
)
from podium.schema import TABLES
from podium.session import get_session
from podium.sources.csv_files import CsvFormat
from podium.sources.database import Database
from podium.sources.date_formats import with_date_formats
from podium.sources.files import check_files, read_files
from podium.sources.folders import Folder
from podium.sources.rds_files import RdsFormat
from podium.sources.store import TableStore
from podium.sources.tables import literal_table, read_table
from podium.streaming import loading, pairing, redeliveries, spells, summaries
from podium.streaming.runner import read_folder_stream
from podium.warehouse import WarehouseSource, copy_warehouse, open_warehouse

_VARIANTS_BY_NAME = {variant.name: variant for variant in VARIANTS}
_FILE_FORMATS = {"csv": CsvFormat(), "rds": RdsFormat()}
_STREAMS = {
    "load": loading.keep_loaded,
    "leaderboards": summaries.keep_leaderboards,
    "monthly-shares": summaries.keep_monthly_shares,
    "corrected-summary": summaries.keep_corrected_summary,
    "arrivals": summaries.keep_arrival_report,
    "versions": redeliveries.keep_versions,
    "spells": spells.keep_spells,
}
# Every public function of these modules that takes a session and a source is a report.
_REPORT_MODULES = (
    *(
        leaderboards,
        speakers,
        speeches,
        timeline,
        distributions,
        dictionaries,
        estimates,
    ),
    *(debates, names, predictions, profiles, topics),
    *(constraints, deliveries, repeats),
)
_HANDLED_ERRORS = (
    ValueError,
    LookupError,
    FileNotFoundError,
    AnalysisException,
    BrokenWarehouse,
)

Arguments = argparse.Namespace


def get_available_reports() -> dict[str, Callable[..., DataFrame]]:
    """The reports that the command line offers, by name."""

    def is_report(name: str, function: Callable) -> bool:
        signature = inspect.signature(function)
        takes_source = list(signature.parameters)[:2] == ["spark", "source"]
        return (
            takes_source and signature.return_annotation is DataFrame and name[0] != "_"
        )

    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and is_report(name, function)
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its input was refused."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(SparkSession.getActiveSession() or get_session(), args)
    except _HANDLED_ERRORS as error:
        if isinstance(error, NoUsableFile):
            print(json.dumps(_summarize_load(error.report)))
        print(f"podium: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=80)
    elif result is not None:
        print(json.dumps(result))
    return 0


def _load(spark: SparkSession, args: Arguments) -> dict:
    """Replace a warehouse with a Parquet delivery or a folder of CSV or R files."""
    variant = _resolve_variant(spark, args)
    limits = _build_limits(args)
    if args.format in _FILE_FORMATS:
        settings = (
            _FILE_FORMATS[args.format],
            variant,
            args.strict,
            args.database,
            limits,
        )
        return _summarize_load(load_folder(spark, args.source, args.target, *settings))
    store = TableStore(spark, args.target, args.database)
    return _summarize_load(
        load(
            spark.read.parquet(args.source), store, variant, args.strict, limits=limits
        )
    )


def _summarize_load(report: LoadReport) -> dict:
    """The counts of a load, after naming each refused or ambiguous file on the error stream."""
    counts = report._asdict()
    if (refusals := counts.pop("refusals")) is not None:
        for name, *reason in refusals.toLocalIterator():
            print(
                f"podium: refused {name}: {', '.join(filter(None, reason))}",
                file=sys.stderr,
            )
    if (formats := counts.pop("date_formats")) is not None:
        counts["files_by_date_format"] = dict(
            formats.groupBy("date_format").count().collect()
        )
        for file in formats.filter("ambiguous").toLocalIterator():
            print(
                f"podium: {file.file_name} may be dated {file.tied_formats}",
                file=sys.stderr,
            )
    if comparison := counts.pop("comparison"):
        counts |= comparison._asdict()
    return counts


def _load_both(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder's two deliveries into TARGET/as_is and TARGET/proportional."""
    return load_both_with_report(spark, args.source, args.target)


def _append(spark: SparkSession, args: Arguments) -> dict:
    """Add a Parquet delivery to a warehouse once. It is known by its NAME or its content."""
    store = TableStore(spark, args.target)
    variant = _resolve_variant(spark, args)
    return append(spark.read.parquet(args.source), store, variant, args.name)._asdict()


def _append_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the CSV or R files of a folder whose records the warehouse has not taken before."""
    settings = (
        _FILE_FORMATS[args.format],
        _resolve_variant(spark, args),
        _build_limits(args),
        args.take_resent,
    )
    return append_folder(spark, args.source, args.target, *settings)


def _append_rows(spark: SparkSession, args: Arguments) -> dict:
    """Add a folder's rows for any of the five tables, ids included, if all keep the rules."""
    present = [
        name for name in TABLES if Folder(spark, args.source).count(f"{name}.parquet")
    ]
    batch = {name: read_table(spark, args.source, name) for name in present}
    return append_rows(batch, TableStore(spark, args.target), args.name)


def _withdraw(spark: SparkSession, args: Arguments) -> dict:
    """Take the speeches of wrongly loaded files back out of a warehouse."""
    named = [(name, args.delivery) for name in args.files]
    files = literal_table(spark, named, "file_name string, delivery string")
    files = files if args.delivery else files.drop("delivery")
    return {"speeches_withdrawn": withdraw(TableStore(spark, args.target), files)}


def _loads(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the loads of a target by version, and whether each can still be restored."""
    return history.list_loads(TableStore(spark, args.target))


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Make an earlier version of a target current again."""
    history.restore(TableStore(spark, args.target), args.version)


def _retire_views(spark: SparkSession, args: Arguments) -> None:
    """Take the views of a target's older versions out of the catalog."""
    history.drop_expired_views(TableStore(spark, args.target), args.kept_loads)


def _arrange(spark: SparkSession, args: Arguments) -> None:
    """Arrange a warehouse's speeches by day, so that a period reads little more than itself."""
    periods.partition_by_day(TableStore(spark, args.target), args.span_speeches)


def _period(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch the speeches that were given from the FIRST to the LAST day."""
    days = map(date.fromisoformat, (args.first, args.last))
    return periods.fetch_period(spark, args.source, *days)


def _rescore(spark: SparkSession, args: Arguments) -> None:
    """Score a warehouse's texts with a Parquet table of words and emotions, into a new one."""
    rescore(spark, args.source, spark.read.parquet(args.dictionary), args.target)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Apply a Parquet delivery to the table of each speech's current version."""
    store = TableStore(spark, args.target)
    variant = _resolve_variant(spark, args)
    corrections.upsert(spark.read.parquet(args.source), store, variant, args.summarize)


def _current(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the current version of every speech that was upserted."""
    return corrections.read_current_speeches(TableStore(spark, args.target))


def _summary(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read each party's monthly counts and means over the current versions of the speeches."""
    return read_summary(TableStore(spark, args.target))


def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the quarantined rows that lack only a party, with their speaker's party at the time."""
    store = TableStore(spark, args.target)
    quarantine.recover_parties(store, _resolve_variant(spark, args))
    return quarantine.recovered_rows(store)


def _publish_staged(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a folder's staged rows that keep the warehouse's rules, once."""
    store = TableStore(spark, args.target)
    return staged.publish(constraints.read_staged(spark, args.source), store, args.name)


def _copy(spark: SparkSession, args: Arguments) -> None:
    """Make a copy of a warehouse that deliveries can be added to."""
    copy_warehouse(spark, args.source, args.target, database=args.database)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the many small files that appends or a stream have left in a target."""
    return compaction.compact(TableStore(spark, args.target), args.file_bytes)


def _check_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Say which files of a folder a load would refuse, and why."""
    return check_files(spark, args.source, _FILE_FORMATS[args.format])


def _compare_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure how far each readable file of a folder is from the speeches of a warehouse."""
    variant = _resolve_variant(spark, args)
    warehouse = open_warehouse(spark, args.target)
    delivery = read_files(spark, args.source, _FILE_FORMATS[args.format])
    delivery, _ = with_date_formats(
        delivery, variant.date_formats, variant.refuse_ambiguous
    )
    return measure_file_drift(
        delivery.rows, variant, warehouse, _build_limits(args) or Limits()
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows of a warehouse that break each of its rules."""
    return constraints.audit(open_warehouse(spark, args.source))


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report, check or model on a warehouse or on a folder of tables."""
    return get_available_reports()[args.name](
        spark, _resolve_source(spark, args), **args.options
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a SQL question about a warehouse's five tables."""
    return questions.ad_hoc_questions(
        spark, _resolve_source(spark, args), args.question
    )


def _tables(spark: SparkSession, args: Arguments) -> dict:
    """List the Parquet folders that now make up each published table of a target."""
    store = TableStore(spark, args.target)
    return {table: store.paths(table) for table in store.tables}


def _superseded(spark: SparkSession, args: Arguments) -> list:
    """List the folders of a target that none of its last loads uses any more."""
    return history.list_expired_paths(TableStore(spark, args.target), args.kept_loads)


def _export_flat(spark: SparkSession, args: Arguments) -> None:
    """Write a warehouse as the wide table TARGET/flat_speeches, with a folder per year."""
    exports.flat_speech_export(spark, args.source, args.target)


def _export_catalog(spark: SparkSession, args: Arguments) -> None:
    """Copy a warehouse to bucketed tables under TARGET, named in a catalog DATABASE."""
    warehouse = open_warehouse(spark, args.source)
    publish_to_catalog(spark, warehouse, args.database, args.target, args.buckets)


def _export_database(spark: SparkSession, args: Arguments) -> None:
    """Write a warehouse to a JDBC address, logging in as PODIUM_DB_USER with PODIUM_DB_PASSWORD."""
    login = {
        key: os.environ.get(f"PODIUM_DB_{key.upper()}") for key in ("user", "password")
    }
    properties = {key: value for key, value in login.items() if value}
    exports.export_to_database(
        spark, args.source, Database(args.url, properties, args.connections)
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    query = _STREAMS[args.job](
        read_folder_stream(spark, args.source), args.target, interval=args.interval
    )
    query.awaitTermination()


def _stream_pairs(spark: SparkSession, args: Arguments) -> None:
    """Pair the two dictionaries' rows as Parquet files arrive in two folders."""
    streams = read_folder_stream(spark, args.scored), read_folder_stream(
        spark, args.counted
    )
    pairing.keep_pairs(*streams, args.target, args.interval).awaitTermination()


def _stream_inbox(spark: SparkSession, args: Arguments) -> None:
    """Append each CSV or R file that arrives in a folder to a warehouse."""
    settings = _FILE_FORMATS[args.format], _resolve_variant(spark, args)
    query = loading.watch_inbox(
        spark, args.source, args.target, *settings, interval=args.interval
    )
    query.awaitTermination()


def _resolve_source(spark: SparkSession, args: Arguments) -> WarehouseSource:
    return (
        periods.open_period(spark, args.source, *args.period)
        if args.period
        else args.source
    )


def _build_limits(args: Arguments) -> Limits | None:
    given = {"reject_share": args.max_reject_share, "distance": args.max_distance}
    given = {name: limit for name, limit in given.items() if limit is not None}
    return Limits(**given) if args.gated or given else None


def _resolve_variant(spark: SparkSession, args: Arguments) -> Variant:
    variant = (
        _VARIANTS_BY_NAME.get(args.variant)
        or get_stored_variant(TableStore(spark, args.target))
        or AS_IS
    )
    elects = args.format in _FILE_FORMATS and not args.date_pattern
    missing = args.missing_counts or ("nan" if args.format == "rds" else "zero")
    return replace(
        variant,
        calendar=tuple(args.calendar) if args.calendar else variant.calendar,
        missing_as_nan=missing == "nan",
        date_pattern=args.date_pattern,
        date_formats=tuple(args.date_formats) if elects else (),
        refuse_ambiguous=args.refuse_ambiguous,
    )


def _build_parser() -> argparse.ArgumentParser:
    table = argparse.ArgumentParser(add_help=False)
    table.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    table.add_argument(
        "--show", type=int, default=200, help="otherwise print this many rows"
    )

    variant = argparse.ArgumentParser(add_help=False)
    variant.set_defaults(format="parquet")
    variant.add_argument(
        "--variant", choices=_VARIANTS_BY_NAME, help="default: the target's, or as_is"
    )
    variant.add_argument(
        "--calendar", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    variant.add_argument(
        "--date-pattern", help="for dates that do not start with yyyy-MM-dd"
    )
    variant.add_argument(
        "--date-formats",
        nargs="+",
        default=EXTRA_DATE_FORMATS,
        help="the candidates for each file",
    )
    variant.add_argument(
        "--refuse-ambiguous", action="store_true", help="if two formats tie"
    )
    variant.add_argument(
        "--missing-counts",
        choices=["zero", "nan"],
        help="default: nan for R files, else zero",
    )

    gate = argparse.ArgumentParser(add_help=False)
    gate.add_argument(
        "--gated", action="store_true", help="only what is like the stored load"
    )
    for limit, default in Limits()._asdict().items():
        flag = f"--max-{limit.replace('_', '-')}"
        gate.add_argument(flag, type=float, help=f"implies --gated; default: {default}")

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("--format", choices=_FILE_FORMATS, default="csv")

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )

    views = argparse.ArgumentParser(add_help=False)
    views.add_argument(
        "--database", help="keep views of the target's tables in this database"
    )

    period = argparse.ArgumentParser(add_help=False)
    period.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    kept = argparse.ArgumentParser(add_help=False)
    kept.add_argument("--kept-loads", type=int, default=history.RETAINED_LOADS)

    parser = argparse.ArgumentParser(
        prog="podium", description=sys.modules["podium"].__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, positionals: str, *shared) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        for positional in positionals.split():
            added.add_argument(positional, metavar=positional.upper())
        return added

    loader = command(_load, "source target", variant, views, gate)
    loader.add_argument("--format", choices=["parquet", *_FILE_FORMATS])
    loader.add_argument(
        "--strict", action="store_true", help="stop at an unreadable date"
    )
    command(_load_both, "source target", table)
    command(_append, "source target", variant).add_argument(
        "name", metavar="NAME", nargs="?"
    )
    appender = command(_append_files, "source target", table, variant, files, gate)
    appender.add_argument(
        "--take-resent", action="store_true", help="also files that it knows"
    )
    command(_append_rows, "source target").add_argument(
        "name", metavar="NAME", nargs="?"
    )
    withdrawer = command(_withdraw, "target")
    withdrawer.add_argument("files", metavar="FILE", nargs="+")
    withdrawer.add_argument(
        "--delivery", help="only those of the 'load', 'inbox' or an append"
    )
    command(_loads, "target", table)
    command(_restore, "target").add_argument("version", metavar="VERSION", type=int)
    arranger = command(_arrange, "target")
    arranger.add_argument(
        "--span-speeches", type=int, default=periods.MAX_SPEECHES_PER_SPAN
    )
    command(_period, "source first last", table)
    command(_rescore, "source dictionary target")
    upserter = command(_upsert, "source target", variant)
    upserter.add_argument(
        "--summarize", action="store_true", help="keep a monthly summary too"
    )
    command(_current, "target", table)
    command(_summary, "target", table)
    command(_recover, "target", table, variant)
    command(_publish_staged, "source target", table).add_argument(
        "name", metavar="NAME", nargs="?"
    )
    command(_copy, "source target", views)
    compactor = command(_compact, "target", table)
    compactor.add_argument(
        "--file-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    command(_check_files, "source", table, files)
    command(_compare_files, "source target", table, variant, files, gate)
    command(_audit, "source", table)
    reporter = command(_report, "source", table, period)
    reporter.add_argument(
        "name",
        choices=sorted(get_available_reports()),
        nargs="?",
        default="report_suite",
    )
    reporter.add_argument(
        "--options", type=json.loads, default={}, help='as JSON, e.g. {"k": 3}'
    )
    command(_sql, "source question", table, period)
    command(_tables, "target")
    command(_superseded, "target", kept)
    command(_retire_views, "target", kept)
    command(_export_flat, "source target")
    cataloguer = command(_export_catalog, "source target database")
    cataloguer.add_argument("--buckets", type=int, default=256)
    command(_export_database, "source url").add_argument(
        "--connections", type=int, default=8
    )
    command(_stream, "source target", stream).add_argument("job", choices=_STREAMS)
    command(_stream_pairs, "scored counted target", stream)
    command(_stream_inbox, "source target", stream, variant, files)
    return parser
