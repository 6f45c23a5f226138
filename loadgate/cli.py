"""Release gating and analytics for load-test results.

Each job is a command whose options are the parameters of its function.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadgate.catalog import jobs
from loadgate.functions.gate import FAIL
from loadgate.limits import GateLimits
from loadgate.models.early_failure import score_early_failure
from loadgate.plans.folder_gate import compare_folder, gate_one_run
from loadgate.schemas import TABLE_SCHEMAS
from loadgate.session import build_session
from loadgate.sinks.store import read_table, unused_loads
from loadgate.sources.folders import read_archives, read_statistics
from loadgate.sources.log_lines import read_log_files
from loadgate.sources.objects import list_objects
from loadgate.sources.published import read_summary_files
from loadgate.sources.tables import INPUT_TABLES, Tables
from loadgate.storage import require_output_outside_inputs
from loadgate.streaming.feeds import read_file_stream
from loadgate.streaming.runtime import LiveJob

# Exit status of `--check` when the gate fails. Errors exit with 1, and usage errors with 2.
GATE_FAILED = 3

_TOOLS = (
    compare_folder,
    gate_one_run,
    list_objects,
    read_table,
    score_early_failure,
    unused_loads,
)
_RAW_READERS = {
    "log_files": read_log_files,
    "log_lines": read_log_files,
    "summary_files": read_summary_files,
    "documents": read_statistics,
    "archives": read_archives,
}
# Streaming jobs read these as static lookup tables, and their other inputs as streams.
_STATIC_INPUTS = ("runs", "summaries")


def _parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _is_live_job(function: Callable) -> bool:
    return inspect.signature(function).return_annotation is LiveJob


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _to_cli_flag(parameter.name)
    annotation = parameter.annotation
    default = parameter.default
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    required = default is parameter.empty
    parser.add_argument(
        flag,
        type=(*typing.get_args(annotation), annotation)[0],
        nargs="+" if typing.get_origin(annotation) in (tuple, Sequence) else None,
        required=required,
        default=default,
        help=None if required else "default: %(default)s",
    )


def _add_command(parser: argparse.ArgumentParser, function: Callable) -> None:
    input_group = parser.add_argument_group("inputs")
    if any(parameter.annotation is DataFrame for parameter in _parameters(function)):
        input_group.add_argument(
            "--data-dir", help="folder with <table>.parquet for inputs not named"
        )
    for parameter in _parameters(function):
        name = parameter.name
        annotation = parameter.annotation
        if annotation is DataFrame:
            input_group.add_argument(
                _to_cli_flag(name),
                metavar="PATH",
                help=f"{INPUT_TABLES[name]}, as Parquet",
            )
            if name in _RAW_READERS and not _is_live_job(function):
                input_group.add_argument(
                    _to_cli_flag(f"raw_{name}"),
                    metavar="PATH",
                    help="or as plain files",
                )
        elif annotation is GateLimits:
            for limit in _parameters(GateLimits):
                _add_option(parser, limit)
        elif annotation is not SparkSession:
            _add_option(parser, parameter)
    if _is_live_job(function):
        parser.add_argument(
            "--output-root", required=True, help="holds the tables and checkpoint"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        parser.add_argument(
            "--interval-s", type=int, help="keep running, with a batch this often"
        )
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    result_group.add_argument(
        "--save", metavar="PATH", help="write all rows to this new Parquet folder"
    )
    result_group.add_argument(
        "--check",
        metavar="COLUMN",
        help=f"exit with {GATE_FAILED} if this column holds a {FAIL}",
    )
    parser.set_defaults(function=function, usage_error=parser.error)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadgate", description=__doc__)
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for function in (*[job.run for job in jobs().values()], *_TOOLS):
        description = inspect.getdoc(function)
        command = commands.add_parser(
            function.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_command(command, function)
    return parser


def _read_input(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> DataFrame:
    table = INPUT_TABLES[name]
    raw_path = getattr(options, f"raw_{name}", None)
    path = raw_path or getattr(options, name)
    if not path:
        if not options.data_dir:
            options.usage_error(f"give {_to_cli_flag(name)} or --data-dir")
        path = Tables(spark, options.data_dir).path(table)
    for output in (getattr(options, "output_root", None), options.save):
        if output:
            require_output_outside_inputs(spark, output, path)
    if raw_path:
        return _RAW_READERS[name](spark, path)
    if _is_live_job(options.function) and name not in _STATIC_INPUTS:
        return read_file_stream(spark, table, path, options.files_per_batch)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is DataFrame:
        return _read_input(spark, parameter.name, options)
    if parameter.annotation is GateLimits:
        limit_kwargs = {
            field.name: getattr(options, field.name) for field in fields(GateLimits)
        }
        return GateLimits(**limit_kwargs | {"codes": tuple(options.codes)})
    return getattr(options, parameter.name)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process's exit status."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    parameters = _parameters(options.function)
    result = options.function(
        *[_resolve_argument(spark, parameter, options) for parameter in parameters]
    )
    if isinstance(result, LiveJob):
        result = result.run(options.output_root, options.interval_s)
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.schema(result.schema).parquet(options.save)
    if options.show:
        result.show(options.show, truncate=60)
    if options.check and not result.where(col(options.check) == FAIL).isEmpty():
        return GATE_FAILED
    return 0
