"""CLI that exposes each job as a subcommand and its keyword-only arguments as options."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from hearthline import plans, streaming
from hearthline.io.tables import write_table
from hearthline.session import build_session

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions callable as ``(spark, data_dir) -> DataFrame``."""
    return {
        name: job for name, job in vars(module).items() if _is_job(job, module.__name__)
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "hearthline", description="Regional home-value analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="where the input lies")
        command.add_argument(
            "--out", required=_accepts_out_dir(job), help="the folder for the output"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        for option, default in _get_job_options(job).items():
            _add_option(command, option, default)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, write its result unless the job writes its own, and show the first rows."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    job = args.job
    job_kwargs = {option: getattr(args, option) for option in _get_job_options(job)}
    if _accepts_out_dir(job):
        job_kwargs["out_dir"] = args.out
    try:
        result = job(build_session(args.master), args.data_dir, **job_kwargs)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{job.__name__}: {error}\n")
    if args.out and not _accepts_out_dir(job):
        result = write_table(result, f"{args.out}/{job.__name__}")
    if args.show:
        result.show(args.show, truncate=40)


def _is_job(member: object, module: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module
        or member.__name__[0] == "_"
    ):
        return False
    sig = inspect.signature(member)
    required = [
        name for name, param in sig.parameters.items() if param.default is param.empty
    ]
    return required == ["spark", "data_dir"] and sig.return_annotation is DataFrame


def _accepts_out_dir(job: Job) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def _get_job_options(job: Job) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, range):
        help_text = f"default: {default[0]}..{default[-1]}"
        kwargs = {"type": span, "metavar": "FIRST..LAST", "help": help_text}
    elif isinstance(default, tuple):
        help_text = f"default: {' '.join(map(str, default))}"
        kwargs = {"type": type(default[0]), "nargs": "+", "help": help_text}
    else:
        kwargs = {
            "type": type(default),
            "help": f"default: {default}" if default else None,
        }
    command.add_argument(f"--{name.replace('_', '-')}", default=default, **kwargs)


def span(text: str) -> range:
    """Parse ``FIRST..LAST`` as an inclusive integer range."""
    first, last = map(int, text.split(".."))
    if first > last:
        raise ValueError(text)
    return range(first, last + 1)
