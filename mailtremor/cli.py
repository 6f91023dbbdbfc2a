"""Command-line interface. See `python -m mailtremor COMMAND --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailtremor.jobs.excerpts import export_excerpt_files
from mailtremor.jobs.quarantine import quarantine_dump
from mailtremor.jobs.study import (
    STAGES,
    Progress,
    chart_study,
    report_every_year,
    resume_study,
    run_study,
)
from mailtremor.jobs.word_counts import count_file_words
from mailtremor.plans import (
    books,
    estimates,
    learning,
    mail,
    network,
    phases,
    sentiment,
    trends,
)
from mailtremor.plans.corpus import Corpus
from mailtremor.session import build_session
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.csv_files import write_csv
from mailtremor.sources.dumps import read_dump
from mailtremor.sources.tables import Tables
from mailtremor.streaming import alerts, counts, inbox
from mailtremor.streaming.job import StreamJob
from mailtremor.streaming.mail import CorrespondenceEdges, ParsedMail

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (mail, trends, sentiment, phases, network, estimates, learning, books)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_TOKEN_STREAM_JOBS = {
    "counts": counts.MonthlyCounts,
    "trends": counts.KeywordTrends,
    "closed-months": counts.ClosedMonthCounts,
    "new-tokens": counts.NewTokens,
    "alerts": alerts.KeywordAlerts,
    "alert-log": alerts.MonthlyAlertLog,
}
STREAMS = ("extract", "edges", *_TOKEN_STREAM_JOBS, "windows", "report")

_ARGPARSE_KWARGS_BY_TYPE = {
    tuple: {"nargs": "*"},
    bool: {"action": argparse.BooleanOptionalAction},
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mailtremor").setLevel(logging.INFO)
    arguments.run(arguments)


def _study(arguments: argparse.Namespace) -> None:
    """Run the mail study from a raw CSV dump to the negative report."""
    settings = _settings(arguments)
    run_study(
        build_session(),
        arguments.dump,
        arguments.tables,
        arguments.output,
        settings,
        until=arguments.until,
    )


def _resume(arguments: argparse.Namespace) -> None:
    """Finish a study from its stored stages, or redo the stages that new settings affect."""
    spark = build_session()
    settings = _settings(arguments, Progress.load(spark, arguments.output).settings)
    resume_study(
        spark, arguments.output, settings, redo=arguments.redo, until=arguments.until
    )
    if arguments.every_year:
        report_every_year(spark, arguments.output, settings)


def _charts(arguments: argparse.Namespace) -> None:
    """Output the data for the four trend charts for one year of a stored study."""
    _write_or_show(
        chart_study(build_session(), arguments.study, arguments.year), arguments
    )


def _excerpts(arguments: argparse.Namespace) -> None:
    """Export every page range of every book as a text file."""
    tables = Tables(build_session(), arguments.tables)
    print(
        export_excerpt_files(
            tables.read("book_pages"), tables.read("page_ranges"), arguments.output
        )
    )


def _check(arguments: argparse.Namespace) -> None:
    """Split a raw CSV dump into accepted and quarantined rows, and count its problems."""
    dump = read_dump(build_session(), arguments.dump, keep_damaged=True)
    problems = quarantine_dump(dump, arguments.output, _settings(arguments).years)
    problems.groupBy("problem").count().orderBy("problem").show()


def _words(arguments: argparse.Namespace) -> None:
    """Count the words in text files, optionally only those missing from a dictionary."""
    spark = build_session()
    dictionary = (
        spark.read.parquet(arguments.dictionary) if arguments.dictionary else None
    )
    count_file_words(spark, arguments.texts, arguments.output, dictionary)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a named query; store its result or show its first rows."""
    query = QUERIES[arguments.name]
    settings = _settings(arguments)
    if settings.legacy:
        raise SystemExit(
            "--legacy is for studies; the queries that reproduce earlier results have their own names"
        )
    if "settings" in inspect.signature(query).parameters:
        query = partial(query, settings=settings)
    elif settings != DEFAULTS:
        raise SystemExit(f"The query {arguments.name} depends on no settings")
    _write_or_show(query(build_session(), arguments.tables), arguments)


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output is None:
        result.show()
    elif arguments.format == "csv":
        write_csv(result, arguments.output)
    else:
        result.write.parquet(arguments.output)


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job that updates its result as files arrive in an inbox."""
    spark = build_session()
    read_stream = (
        inbox.stream_dumps if arguments.name == "extract" else inbox.stream_emails
    )
    job = _build_stream_job(spark, arguments)
    stream = read_stream(spark, arguments.inbox, arguments.files_per_batch)
    if arguments.every is None:
        job.catch_up(stream)
    else:
        job.start(stream, processingTime=arguments.every)
        spark.streams.awaitAnyTermination()


def _build_stream_job(spark: SparkSession, arguments: argparse.Namespace) -> StreamJob:
    name = arguments.name
    store = arguments.store
    settings = _settings(arguments)
    if name in ("extract", "edges"):
        return (ParsedMail if name == "extract" else CorrespondenceEdges)(spark, store)
    if arguments.tables is None:
        raise SystemExit(f"The stream {name} needs --tables")
    corpus = Corpus(spark, arguments.tables, settings)
    if name == "windows":
        return alerts.KeywordWindows(spark, store, corpus.watch_list, settings)
    if name == "report":
        return alerts.NegativeReport(
            spark, store, corpus.keywords, corpus.lexicon, settings
        )
    return _TOKEN_STREAM_JOBS[name](spark, store, corpus.stop_list, settings)


def _settings(arguments: argparse.Namespace, base: Settings = DEFAULTS) -> Settings:
    overrides = {
        field.name: getattr(arguments, field.name) for field in fields(Settings)
    }
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailtremor")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *,
        with_settings: bool = False,
        with_result: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for field in fields(Settings) if with_settings else ():
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                type(field.default), {"type": field.type}
            )
            subparser.add_argument(
                f"--{field.name.replace('_', '-')}",
                help=f"normally {field.default}",
                **kwargs,
            )
        if with_result:
            subparser.add_argument(
                "--output",
                help="a new folder for the result; without it, the first rows are shown",
            )
            subparser.add_argument(
                "--format", choices=("parquet", "csv"), default="parquet"
            )
        return subparser

    study = add_command("study", _study, with_settings=True)
    study.add_argument(
        "dump",
        help="a CSV file, or a folder of them, with the columns file and message",
    )
    study.add_argument("output", help="the folder for all stages")
    study.add_argument("--tables", required=True, help="the folder with the word lists")
    study.add_argument(
        "--until", choices=STAGES, default="report", help="the last stage to run"
    )

    resume = add_command("resume", _resume, with_settings=True)
    resume.add_argument("output", help="the folder of a study")
    resume.add_argument(
        "--redo", choices=STAGES, help="run this stage and the later ones again"
    )
    resume.add_argument(
        "--until", choices=STAGES, default="report", help="the last stage to run"
    )
    resume.add_argument(
        "--every-year",
        action="store_true",
        help="write a report for each of the study's years",
    )

    charts = add_command("charts", _charts, with_result=True)
    charts.add_argument("study", help="the folder of a study")
    charts.add_argument("--year", type=int, help="normally the study's report year")

    excerpts = add_command("excerpts", _excerpts)
    excerpts.add_argument("output", help="the folder for the text files")
    excerpts.add_argument(
        "--tables", required=True, help="the folder with book_pages and page_ranges"
    )

    check = add_command("check", _check, with_settings=True)
    check.add_argument("dump", help="a CSV file, or a folder of them")
    check.add_argument("output", help="a new folder for accepted and quarantined rows")

    words = add_command("words", _words)
    words.add_argument("texts", nargs="+", help="UTF-8 text files or folders")
    words.add_argument("--output", required=True, help="a new folder for the counts")
    words.add_argument("--dictionary", help="a Parquet table with the column word")

    add_command("list", _list)

    query = add_command("query", _query, with_settings=True, with_result=True)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command list"
    )
    query.add_argument(
        "--tables", required=True, help="the folder with the input tables"
    )

    stream = add_command("stream", _stream, with_settings=True)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "inbox",
        help="receives CSV dumps for extract, else Parquet files of archived mail",
    )
    stream.add_argument("store", help="the folder for checkpoints and results")
    stream.add_argument(
        "--tables",
        help="the folder with the word lists, and the archive that gives keywords",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=inbox.FILES_PER_BATCH,
        help="0 for all there are",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    return parser
