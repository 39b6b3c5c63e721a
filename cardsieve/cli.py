"""Command-line interface with one subcommand per job and the job's keyword parameters as options."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from cardsieve import plans
from cardsieve.ml.learners import FULL_BUDGET, QUICK_BUDGET, Budget
from cardsieve.session import build_session

_SHARED_MODULE = "inputs"


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in `cardsieve.plans` whose first parameters are (spark, data_dir)."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name == _SHARED_MODULE:
            continue
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def parse_budget(text: str) -> Budget:
    """'full', 'quick', or limits such as 'rounds=100,depth=6'."""
    if text in ("full", "quick"):
        return FULL_BUDGET if text == "full" else QUICK_BUDGET
    return Budget(
        **{
            name: int(limit)
            for name, limit in (part.split("=") for part in text.split(","))
        }
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Card-fraud analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit gives"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation != DataFrame | None:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **_infer_argument_options(parameter.default),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    n_rows = options.pop("show")
    spark = build_session(options.pop("master"))
    job(spark, **options).show(n_rows, truncate=40)


def _infer_argument_options(default: Any) -> dict[str, Any]:
    """Infer the `add_argument` keyword arguments from a parameter's default value."""
    help_kwargs = {"help": "default: %(default)s"}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, **help_kwargs}
    if isinstance(default, Budget):
        return {
            "type": parse_budget,
            "help": f"{parse_budget.__doc__} Default: %(default)s",
        }
    if isinstance(default, Mapping):
        return {"type": json.loads, "help": "a JSON object"}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+", **help_kwargs}
    return {} if default is None else {"type": type(default), **help_kwargs}
