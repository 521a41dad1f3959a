"""Command-line interface. See ``python -m fixledger --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from fixledger.errors import InputError
from fixledger.operators.issues import report_view
from fixledger.plans.layers import PRODUCTION, Layers
from fixledger.plans.run import STEPS, AssessmentRun
from fixledger.queries.catalog import all_queries
from fixledger.session import build_session, limit_listing_parallelism
from fixledger.settings import load_settings
from fixledger.sources.inputs import load_allowlist
from fixledger.sources.jdbc import Database, write_jdbc
from fixledger.streaming.ingest import FileIngest, watch_csv_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fixledger").setLevel(logging.INFO)
    try:
        options.command(options)
    except InputError as error:
        print(f"fixledger: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fixledger", description="Track the fixing of server assessment findings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "settings", help="a TOML file like settings.example.toml"
    )
    source_parser.add_argument("source", help="the name of a source in that file")

    provision = subparsers.add_parser(
        "provision", parents=[source_parser], help="create a source's tables and view"
    )
    provision.add_argument(
        "--reset", action="store_true", help="start every table again empty"
    )
    provision.set_defaults(command=_provision)

    run = subparsers.add_parser(
        "run",
        parents=[source_parser],
        help="turn a source's files into the published report",
    )
    run.add_argument(
        "--only", nargs="+", choices=STEPS, default=STEPS, help="run just these steps"
    )
    run.add_argument(
        "--stop-after",
        choices=STEPS,
        default=STEPS[-1],
        help="leave later steps for 'resume'",
    )
    run.set_defaults(command=_run)

    resume = subparsers.add_parser(
        "resume", parents=[source_parser], help="finish the source's last run"
    )
    resume.add_argument(
        "--withdraw",
        action="store_true",
        help="leave out the files or rows that stopped it",
    )
    resume.set_defaults(command=_resume)

    ingest = subparsers.add_parser(
        "ingest",
        parents=[source_parser],
        help="append newly arrived CSV files to the raw table",
    )
    ingest.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    ingest.set_defaults(command=_ingest)

    export = subparsers.add_parser(
        "export",
        parents=[source_parser],
        help="copy the published report into a database",
    )
    export.set_defaults(command=_export)

    query = subparsers.add_parser(
        "query", help="run a query on a folder of Parquet tables"
    )
    query.add_argument("name", choices=all_queries(), metavar="name", help="see 'list'")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its top",
    )
    query.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _provision(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings, options.source)
    Layers(build_session(), settings.store, settings.catalog_prefix).provision(
        options.reset
    )


def _run(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings, options.source)
    _run_and_report(
        AssessmentRun.start(build_session(), settings, options.only), options.stop_after
    )


def _resume(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings, options.source)
    run = AssessmentRun.latest(build_session(), settings)
    if options.withdraw:
        run.withdraw_offenders()
    _run_and_report(run, STEPS[-1])


def _run_and_report(run: AssessmentRun, stop_after: str) -> None:
    run.proceed(stop_after)
    print(
        json.dumps(
            {"run": run.name, "finished": run.finished(), "pending": run.pending()},
            indent=2,
        )
    )


def _ingest(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings, options.source)
    if not settings.csv_files:
        raise InputError(
            f"source {options.source!r} names no csv_files folder to watch"
        )
    spark = build_session()
    layers = Layers(spark, settings.store, settings.catalog_prefix)
    job = FileIngest(
        layers,
        load_allowlist(spark, settings.allowlist),
        settings.ignore_words,
        settings.columns,
    )
    with limit_listing_parallelism(spark):
        job.start(
            watch_csv_folder(spark, settings.csv_files), options.every
        ).awaitTermination()


def _export(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings, options.source)
    if not (target := settings.export):
        raise InputError(f"source {options.source!r} has no export settings")
    spark = build_session()
    database = Database(spark, target.url, target.properties(), target.timeout_seconds)
    report_df = report_view(
        Layers(spark, settings.store, settings.catalog_prefix).read(PRODUCTION)
    )
    print(
        json.dumps(
            {
                "exported_rows": write_jdbc(
                    report_df, database, target.table, batch_size=target.batch_size
                )
            }
        )
    )


def _query(options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    lines = [
        f"{name:28} {inspect.getdoc(query).splitlines()[0]}\n"
        for name, query in all_queries().items()
    ]
    sys.stdout.write("".join(lines))
