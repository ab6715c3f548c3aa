"""Command-line interface: `python -m reticent <query> --data <folder> [--out <folder>]`.

A query's keyword parameters become its options. Secrets are read from a file because
command-line arguments are visible in process lists and job histories.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

from reticent.registry import QUERIES
from reticent.session import build_session
from reticent.sources.store import Store
from reticent.streaming.batches import TriggerConfig


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _read_secret(path: str) -> str:
    secret = Path(path).read_text(encoding="utf-8").rstrip("\r\n")
    if not secret:
        raise argparse.ArgumentTypeError(f"{path} is empty")
    return secret


def _add_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--out", help="folder for all outputs; without it, a sample is printed"
    )
    for name, parameter in inspect.signature(query).parameters.items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name in ("spark", "data_dir", "out_dir"):
            continue
        if name == "secret":
            parser.add_argument(
                "--secret-file", dest=name, type=_read_secret, required=True
            )
        elif name == "pace":
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--interval", help="keep running, e.g. every '1 minute'"
            )
        elif default is None:
            parser.add_argument(option)
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                option, type=type(default[0]), nargs="+", default=default
            )
        else:
            arg_type = (
                _parse_timestamp if isinstance(default, datetime) else type(default)
            )
            parser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )


def build_parser(queries: Mapping[str, Callable] = QUERIES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reticent")
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
            query,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] = QUERIES
) -> None:
    options = vars(build_parser(queries).parse_args(argv))
    query = queries[options.pop("query")]
    data_dir = options.pop("data")
    out_dir = options.pop("out")
    parameters = inspect.signature(query).parameters
    if "pace" in parameters:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    if "out_dir" in parameters:
        options["out_dir"] = out_dir

    spark = build_session()
    result = query(spark, data_dir, **options)
    if out_dir is None:
        result.show(truncate=40)
    else:
        store = Store(spark, out_dir)
        store.write("output", result)
        print(store.location("output"))
