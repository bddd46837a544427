"""Command-line interface for listing and running jobs and maintaining stored tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from chartmill.catalog import JOBS
from chartmill.layout import TABLE_KEYS
from chartmill.operators.columns import SchemaError, infer_types
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.scratch import scratch_space
from chartmill.session import build_session
from chartmill.sinks.encrypted import DecryptionError, EncryptedCopy
from chartmill.sinks.tables import stored_table, write_table, write_tables

# Job parameter -> CLI option. Required if the job accepts it, or its output would be discarded.
_REQUIRED_OPTIONS = {
    "output_dir": "--output",
    "key": "--key-file",
    "new_key": "--new-key-file",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (DecryptionError, SchemaError) as error:
        raise SystemExit(str(error)) from None


def _list(_options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    print(f"{job.__module__}.{job.__name__}\n\n{inspect.getdoc(job)}")


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: getattr(options, name) for name in _REQUIRED_OPTIONS if name in job_params
    }
    missing_options = [
        _REQUIRED_OPTIONS[name] for name, value in kwargs.items() if value is None
    ]
    if missing_options:
        raise SystemExit(f"{options.job} needs {' and '.join(missing_options)}.")
    if "settings" in job_params:
        kwargs["settings"] = RunSettings(
            run_time=options.run_time or datetime.now(),
            mask_names=not options.keep_names,
            hash_ids=not options.keep_ids,
            date_formats=tuple(options.date_format or DEFAULT_SETTINGS.date_formats),
            compat=options.compat,
        )
    spark = build_session(options.master)
    with scratch_space(spark):
        result = job(spark, options.input, **kwargs)
        if options.infer_types:
            id_cols = [
                name
                for name in result.columns
                if name.endswith(("_id", "_hash", "_code"))
            ]
            result = infer_types(result, keep=id_cols)
        if options.save:
            write_table(result, options.save)
        else:
            result.show(options.show, truncate=40)


def _decrypt(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    write_tables(
        EncryptedCopy(spark, options.copy, options.key).read(), options.output_dir
    )


def _compact(options: argparse.Namespace) -> None:
    if not options.key_column and options.table not in TABLE_KEYS:
        raise SystemExit(
            f"{options.table} is no table of a batch run, so it needs --key-column."
        )
    spark = build_session(options.master)
    table = stored_table(spark, options.output_dir, options.table, options.key_column)
    table.compact_to(options.target)


def _key_file(path: str) -> bytes:
    """Read a hex-encoded key from a file, keeping it out of the process list and shell history."""
    try:
        return bytes.fromhex(Path(path).read_text(encoding="ascii"))
    except (OSError, ValueError):
        raise argparse.ArgumentTypeError(
            f"{path} is no readable file of hex digits"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartmill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="list the jobs and reports").set_defaults(
        command=_list
    )

    describe = commands.add_parser("describe", help="explain a job or report")
    describe.set_defaults(command=_describe)
    describe.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `list` shows"
    )

    run = commands.add_parser("run", help="run a job or report")
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `list` shows"
    )
    run.add_argument(
        "input", help="folder of input tables or, for most reports, a run's output"
    )
    run.add_argument(
        "--output", dest="output_dir", help="folder for the tables the job stores"
    )
    run.add_argument(
        "--key-file", dest="key", type=_key_file, help="AES key in hex digits"
    )
    run.add_argument(
        "--new-key-file", dest="new_key", type=_key_file, help="the key to move to"
    )
    run.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO time; by default now"
    )
    run.add_argument(
        "--date-format", action="append", help="such as M/d/yyyy; repeatable"
    )
    run.add_argument(
        "--keep-names", action="store_true", help="don't mask patient names"
    )
    run.add_argument("--keep-ids", action="store_true", help="don't hash patient ids")
    run.add_argument("--compat", action="store_true", help="clean as the older job did")
    run.add_argument(
        "--infer-types", action="store_true", help="turn numeric text into numbers"
    )
    run.add_argument("--save", help="write the result to this Parquet folder")
    run.add_argument(
        "--show", type=int, default=20, help="otherwise print this many of its rows"
    )

    decrypt = commands.add_parser(
        "decrypt", help="restore an encrypted copy as plain tables"
    )
    decrypt.set_defaults(command=_decrypt)
    decrypt.add_argument(
        "copy", help="folder of the copy, such as <output>/encrypted/curated"
    )
    decrypt.add_argument("output_dir", help="folder for the restored tables")
    decrypt.add_argument("--key-file", dest="key", type=_key_file, required=True)

    compact = commands.add_parser(
        "compact", help="copy a changed table as plain Parquet"
    )
    compact.set_defaults(command=_compact)
    compact.add_argument("output_dir", help="the output folder that holds the table")
    compact.add_argument("table", help="the table's name, such as fact_visit")
    compact.add_argument("target", help="folder for the copy")
    compact.add_argument(
        "--key-column", action="append", help="a key column; repeatable"
    )
    return parser
