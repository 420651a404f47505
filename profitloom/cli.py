"""Command-line interface: `python -m profitloom JOB --data FOLDER --out FOLDER`."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from profitloom.jobs import JOBS
from profitloom.session import start_session
from profitloom.settings import Settings
from profitloom.sinks.output import Output
from profitloom.streaming.runner import TriggerConfig


def _parse_optional_int(text: str) -> int | None:
    return None if text == "none" else int(text)


def _load_settings(path: str) -> Settings:
    return Settings.from_json(Path(path).read_text(encoding="utf-8"))


# Maps the type annotation of a job's keyword argument to its argparse options.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": _parse_optional_int, "metavar": "N|none"},
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "N"},
    str | None: {"metavar": "FOLDER"},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="profitloom", description="Run a profit reporting job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the inputs"
        )
        subparser.add_argument(
            "--out", help="where to publish; without it a few rows are printed"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if parameter.annotation is TriggerConfig:
            parser.add_argument(
                "--every", help='keep running, at an interval such as "5 minutes"'
            )
            parser.add_argument("--files-per-batch", type=int, metavar="N")
        elif parameter.annotation is Settings:
            parser.add_argument(
                "--settings",
                type=_load_settings,
                default=parameter.default,
                metavar="FILE.json",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_OPTION_TYPES[parameter.annotation],
            )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, out_dir = (options.pop(key) for key in ("job", "data", "out"))
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("every"), options.pop("files_per_batch")
        )
    job_writes_output = "out_dir" in inspect.signature(JOBS[job_name]).parameters
    if job_writes_output:
        options["out_dir"] = out_dir

    spark = start_session()
    result_df = JOBS[job_name](spark, data_dir, **options)
    if out_dir is None:
        result_df.show(truncate=40)
    elif not job_writes_output:
        Output(spark, out_dir).publish(**{job_name: result_df})
