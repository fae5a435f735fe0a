"""Run a batch job, follow a stream, or compute a report."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from crestline.catalog import BATCH_JOBS, REPORTS, STREAM_JOBS
from crestline.jobs.common import InvalidLineError
from crestline.jobs.loads import ChangedFileError
from crestline.session import build_session
from crestline.sinks.document_store import DocumentStore
from crestline.sinks.output import OutputLayout, read_or_empty
from crestline.sources.location import Source

_CATALOG = {"run": BATCH_JOBS, "stream": STREAM_JOBS, "report": REPORTS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Exit with status 2 on invalid settings, or 1 if the job or report fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command == "list":
            _print_catalog()
        elif args.command == "report":
            _run_report(parser, args)
        else:
            _run_job(parser, args)
    except (
        AnalysisException,
        ChangedFileError,
        FileExistsError,
        InvalidLineError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {args.name}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crestline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs and reports")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="NAME=VALUE",
        help="a parameter, as shown by 'list'",
    )

    for command, help_text in (
        ("run", "run a batch job"),
        ("stream", "follow a stream"),
    ):
        job_parser = subparsers.add_parser(
            command, help=help_text, parents=[common_parser]
        )
        job_parser.add_argument("name", choices=_CATALOG[command])
        job_parser.add_argument(
            "--config", type=Path, help="a JSON file with any of the settings below"
        )
        job_parser.add_argument("--source", help="the file, folder or glob to read")
        job_parser.add_argument(
            "--format", help="text (the default), parquet, or for posts linewise"
        )
        job_parser.add_argument("--output", help="the job's output folder")

    report_parser = subparsers.add_parser(
        "report", help="compute a report", parents=[common_parser]
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="name")
    report_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the tables"
    )
    report_parser.add_argument(
        "--output", help="a new folder to write to; without it, show some rows"
    )
    report_parser.add_argument(
        "--format", default="parquet", help="the format to write"
    )
    return parser


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = _CATALOG[args.command][args.name]
    try:
        settings = _resolve_job_settings(job, args)
    except (TypeError, ValueError, OSError) as error:
        parser.error(f"{args.name}: {error}")
    result = job(build_session(args.name), **settings)
    if args.command == "stream":
        result.wait()
    else:
        _print_summary(result, OutputLayout(settings["output"]))


def _print_summary(result_df: DataFrame, output_layout: OutputLayout) -> None:
    """Print a one-line JSON summary of the output directory for scheduler logs."""
    rejects_df = read_or_empty(
        result_df.sparkSession, output_layout.rejects, "reason string"
    )
    print(
        json.dumps(
            {
                "output": output_layout.root,
                "rows": result_df.count(),
                "rejects": rejects_df.count(),
            }
        )
    )


def _resolve_job_settings(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Load the job's arguments from the config file and apply command-line overrides."""
    settings = json.loads(args.config.read_text()) if args.config else {}
    overrides = {name: getattr(args, name) for name in ("source", "format", "output")}
    settings.update(
        {name: value for name, value in overrides.items() if value is not None}
    )
    settings.update(args.set)
    if "source" in settings:
        settings["source"] = Source(
            settings["source"],
            settings.pop("format", "text"),
            settings.pop("options", {}),
        )
    if settings.get("store"):
        settings["store"] = DocumentStore(**settings["store"])
    inspect.signature(job).bind(spark=None, **settings)
    return settings


def _parse_assignment(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_report(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    settings = dict(args.set)
    try:
        inspect.signature(report).bind(None, args.data_dir, **settings)
    except TypeError as error:
        parser.error(f"{args.name}: {error}")
    result_df = report(build_session(args.name), args.data_dir, **settings)
    if args.output:
        result_df.write.save(args.output, args.format, "errorifexists")
    else:
        result_df.show(truncate=60)


def _print_catalog() -> None:
    for command, entries in _CATALOG.items():
        for name, function in entries.items():
            print(command, name, *_format_parameter_hints(function))
            print("   ", inspect.getdoc(function).splitlines()[0].replace("``", ""))


def _format_parameter_hints(function: Callable) -> Iterator[str]:
    """Yield a usage hint per ``--set`` parameter; optional ones are bracketed with the default."""
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            is_required = parameter.default is parameter.empty
            yield (
                f"{name}=..."
                if is_required
                else f"[{name}={json.dumps(parameter.default)}]"
            )
