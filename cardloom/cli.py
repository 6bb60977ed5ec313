"""Command-line interface: ``python -m cardloom JOB DATA_DIR [--out-dir DIR] [options]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cardloom import plans, streaming
from cardloom.errors import CardloomError
from cardloom.learning.recipes import Recipe
from cardloom.registry import JOBS
from cardloom.session import build_session

# Job parameters of these types, plus Recipe, are exposed as CLI options; the rest are Python-only.
OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="cardloom", description="Run one card catalogue job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_func in get_all_jobs().items():
        docstring = inspect.getdoc(job_func)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        for parameter in list(inspect.signature(job_func).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="write the returned table here, not to the screen"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. On a ``CardloomError``, print the message and return exit code 1."""
    options = vars(build_parser().parse_args(argv))
    job_name, result_path, show_rows = (
        options.pop(key) for key in ("job", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardloom").setLevel(logging.INFO)
    try:
        result_df = JOBS[job_name](build_session(), **options)
    except CardloomError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(show_rows, truncate=60)
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default

    def apply_recipe_overrides(overrides_json: str) -> Recipe:
        return default.but(**json.loads(overrides_json))

    if default is parameter.empty:
        parser.add_argument(parameter.name, **OPTION_TYPES[parameter.annotation])
    elif parameter.annotation is Recipe:
        help_text = 'settings to change, as in {"numTrees": 200}'
        parser.add_argument(
            flag, default=default, type=apply_recipe_overrides, help=help_text
        )
    elif parameter.annotation in OPTION_TYPES:
        parser.add_argument(flag, default=default, **OPTION_TYPES[parameter.annotation])
