"""CLI that exposes public functions in ``commands`` as subcommands, with parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame

from dealmill import commands
from dealmill.session import build_session

MAX_DISPLAY_ROWS = 50


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = (get_args(param.annotation) or [param.annotation])[0]
    parser.add_argument(
        flag,
        required=param.default is param.empty,
        default=param.default,
        nargs="+" if "Sequence" in str(param.annotation) else None,
        type=value_type if value_type in (int, float) else str,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "dealmill",
        description=commands.__doc__,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in vars(commands).items():
        if (
            inspect.isfunction(job)
            and job.__module__ == commands.__name__
            and name[0] != "_"
        ):
            description = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=description.splitlines()[0],
                description=description,
            )
            subparser.set_defaults(job=job)
            signature = inspect.signature(job)
            for param in list(signature.parameters.values())[1:]:
                _add_option(subparser, param)
            if signature.return_annotation is DataFrame:
                subparser.add_argument(
                    "--save", help="a new folder for the whole result"
                )
                subparser.add_argument(
                    "--save-format", default="parquet", help="any Spark format"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Save its result if ``--save`` is given; otherwise show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, save_path, save_format = (
        options.pop(name, None) for name in ("job", "save", "save_format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dealmill").setLevel(logging.INFO)
    result = job(build_session(f"dealmill {job.__name__}"), **options)
    if save_path:
        result.write.save(save_path, save_format)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
