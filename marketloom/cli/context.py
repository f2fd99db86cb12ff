"""Shared CLI helpers for declaring options, opening topics and printing results."""

import json
import signal
from argparse import Namespace
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions import payload
from marketloom.reporting import Report
from marketloom.sources.stores import save
from marketloom.sources.topics import Topic, open_topic, tls_properties
from marketloom.streaming.service import Service
from marketloom.workspace import generate_run_id

Option = tuple[str, dict[str, Any]]


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Declare a command argument or option. ``kwargs`` are passed to ``add_argument``."""
    default_suffix = (
        " (default: %(default)s)" if kwargs.get("default") is not None else ""
    )
    return flag, {"help": help_text + default_suffix, **kwargs}


def topic_option(default: str) -> Option:
    """Declare the ``--topic`` option, which selects a command's main topic."""
    return option("--topic", "name of the topic", default=default)


def parse_properties(lines: Iterable[str]) -> dict[str, str]:
    """Parse ``name=value`` lines into a dict, skipping blank lines and comments."""
    pairs = (
        line.partition("=")
        for line in map(str.strip, lines)
        if line and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, _, value in pairs}


CATALOG_OPTION = option(
    "--catalog",
    "JSON array files, a .parquet table or a versioned table",
    required=True,
)
DENYLIST_OPTION = option(
    "--denylist",
    "JSON array files, a .parquet table or a folder of saved versions",
    required=True,
)
OUTPUT_OPTION = option("--output", "folder to write to", required=True)
SAVE_TO_OPTION = option(
    "--save-to",
    "save the rows as the next version of this table instead of printing them",
)
RUN_OPTION = option(
    "--run", "name of this run; repeat it after a failure and nothing is sent twice"
)
CHECKPOINT_OPTION = option(
    "--checkpoint",
    "shared folder in which the stream keeps its progress",
    required=True,
)
STREAM_OPTIONS = (
    CHECKPOINT_OPTION,
    option(
        "--every",
        'interval such as "10 seconds"; without it, process what is there and stop',
    ),
)


class CommandRegistry:
    """Decorator that registers functions as commands. The name and docstring become the command name and help text."""

    def __init__(self) -> None:
        self.registered: list[tuple[Callable, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Callable], Callable]:
        def register(handler: Callable) -> Callable:
            self.registered.append((handler, options))
            return handler

        return register


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    arguments: Namespace

    def topic(self, name: str) -> Topic:
        args = self.arguments
        if not args.bus:
            raise SystemExit("This command needs --bus")
        client_properties = (
            tls_properties(args.tls_authority, args.tls_identity)
            if args.tls_authority
            else {}
        )
        if args.client_settings:
            client_properties |= parse_properties(
                Path(args.client_settings).read_text().splitlines()
            )
        return open_topic(
            self.spark, args.bus, name, client_properties, args.batch_size
        )

    def run_name(self) -> str:
        return self.arguments.run or generate_run_id()

    def finish(self, result: DataFrame | Report | StreamingQuery | Service) -> None:
        """Await termination of a streaming result, or print or save a batch result."""
        if isinstance(result, StreamingQuery):
            result = Service({self.arguments.handler.__name__: result})
        if isinstance(result, Service):
            _await_shutdown(result)
        elif not isinstance(result, DataFrame):
            print(json.dumps(result, ensure_ascii=False))
        elif getattr(self.arguments, "save_to", None):
            save(result, self.arguments.save_to)
        else:
            for (line,) in result.select(payload.to_json_object("*")).toLocalIterator():
                print(line)


def _await_shutdown(service: Service) -> None:
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: service.request_stop())
        for signum in stop_signals
    ]
    try:
        service.wait()
    finally:
        for signum, handler in zip(stop_signals, previous_handlers):
            signal.signal(signum, handler)
