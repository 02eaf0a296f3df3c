"""Command-line interface: ``aerolag list``, ``aerolag run JOB`` and ``aerolag sql STATEMENT``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from aerolag.catalog import discover_jobs
from aerolag.session import start_session
from aerolag.sources.output import JobOutput


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster settings come from ``spark-submit`` or the Spark configuration."""
    catalog = discover_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(catalog.items()):
            print(f"{name:<31}{inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "sql":
        name = "adhoc_sql_query"
        assignments = [f"statement={args.statement}"]
    else:
        name, assignments = args.job, args.set
    if name not in catalog:
        parser.error(f"there is no job {name!r}; see 'aerolag list'")
    job = catalog[name]
    try:
        parameters = parse_job_parameters(job, assignments)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        parameters["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aerolag").setLevel(logging.INFO)
    spark = start_session()
    result = job(spark, args.data, **parameters)
    if args.save:
        result = JobOutput(spark, args.output).write_table("result", result)
    result.show(args.rows, truncate=40)


def parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for a job.

    Values are parsed as JSON unless the parameter is annotated as a string. For a dataclass parameter, a JSON object
    overrides the matching fields of the default.
    """
    defaults = {
        name: value
        for name, value in (job.__kwdefaults__ or {}).items()
        if name != "output_dir"
    }
    parameters = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        try:
            value = (
                raw_value
                if job.__annotations__[name].startswith("str")
                else json.loads(raw_value)
            )
        except json.JSONDecodeError:
            raise ValueError(
                f"the value of {name} must be JSON, got {raw_value!r}"
            ) from None
        parameters[name] = (
            replace(defaults[name], **value) if is_dataclass(defaults[name]) else value
        )
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aerolag", description="Flight-delay jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    sql_parser = subparsers.add_parser(
        "sql", help="run a Spark SQL query on the input tables"
    )
    sql_parser.add_argument("statement")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="the job's folder; by default a new one under spark.checkpoint.dir",
        )
        subparser.add_argument(
            "--save",
            action="store_true",
            help="also write the returned rows, as the table 'result'",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many returned rows to show"
        )
    return parser
