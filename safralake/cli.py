"""The command line: list the jobs, describe one, or run one."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from safralake.catalog import Job, all_jobs
from safralake.session import build_session
from safralake.sources.database import Database
from safralake.sources.sinks import write_table
from safralake.storage import exists


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _coerce_to_type(value: object, type_hint: object) -> object:
    """Recursively convert the objects in a JSON value to the dataclasses in ``type_hint``."""
    origin = get_origin(type_hint)
    type_args = get_args(type_hint)
    if origin is UnionType:
        return _coerce_to_type(value, type_args[0])
    if is_dataclass(type_hint) and not is_dataclass(value):
        return type_hint(**value)
    if origin is Mapping and isinstance(value, dict):
        return {key: _coerce_to_type(item, type_args[1]) for key, item in value.items()}
    if origin is Sequence and isinstance(value, list):
        return [_coerce_to_type(item, type_args[0]) for item in value]
    return value


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="safralake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and its options"
    )
    describe_parser.add_argument("job", choices=job_names, metavar="job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=job_names, metavar="job")
    run_parser.add_argument("source", help="folder with the raw inputs")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job stores"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    run_parser.add_argument(
        "--save-format", choices=["parquet", "csv"], default="parquet"
    )
    run_parser.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help='a further argument of the job, such as k=50 or within={"uf": "PR"}',
    )
    run_parser.add_argument(
        "--database",
        metavar="JDBC_URL",
        help="where to export to; the login is read from JDBC_USER and JDBC_PASSWORD",
    )
    run_parser.add_argument(
        "--scratch",
        metavar="FOLDER",
        help="shared folder for intermediate results, unless spark.checkpoint.dir names one",
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    return parser


def _parse_job_options(args: argparse.Namespace) -> dict[str, object]:
    options = dict(args.option)
    if args.output:
        options["output"] = args.output
    if args.database:
        env_vars = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}
        credentials = {
            key: os.environ[name]
            for key, name in env_vars.items()
            if name in os.environ
        }
        options["database"] = Database(args.database, credentials)
    return options


def _get_default_options(job: Job) -> dict[str, object]:
    _spark, _source, *option_params = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in option_params}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    jobs = all_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, default in _get_default_options(job).items():
            print(f"  {name} = {default!r}")
        return
    options = _parse_job_options(args)
    if unknown_options := sorted(options.keys() - _get_default_options(job).keys()):
        parser.error(f"{args.job} takes no {', '.join(unknown_options)}")
    for name, value in options.items():
        try:
            options[name] = _coerce_to_type(value, get_type_hints(job)[name])
        except TypeError as error:
            parser.error(f"cannot use {name}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("safralake").setLevel(logging.INFO)
    spark_conf = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    spark = build_session(args.master, spark_conf)
    if args.save and exists(spark, args.save):
        parser.error(f"{args.save} already exists")
    result_df = job(spark, args.source.rstrip("/"), **options)
    if args.save:
        write_table(result_df, args.save, file_format=args.save_format)
    else:
        result_df.show(truncate=False)
