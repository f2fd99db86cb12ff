"""Run the marketplace jobs from the command line. Results and reports are printed as JSON lines."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketloom.cli import analytics, archives, products, shoppers
from marketloom.cli.context import CommandContext
from marketloom.reporting import logger
from marketloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per registered command."""
    parser = argparse.ArgumentParser(prog="marketloom", description=__doc__)
    parser.add_argument(
        "--bus", help="where topics are: kafka://host:port[,host:port] or a folder"
    )
    parser.add_argument(
        "--tls-authority",
        help="PEM file of the brokers' certificate authority; turns on encryption",
    )
    parser.add_argument(
        "--tls-identity", help="PEM file with this client's key and certificate"
    )
    parser.add_argument(
        "--client-settings",
        help="file of further Kafka client properties, one name=value per line",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help="most records from a broker, or files, in one micro-batch",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (products, shoppers, archives, analytics):
        for handler, options in module.command.registered:
            help_text = inspect.getdoc(handler)
            subparser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=help_text,
                description=help_text,
            )
            subparser.set_defaults(handler=handler)
            for flag, kwargs in options:
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    context = CommandContext(spark or build_session(), args)
    context.finish(args.handler(context, args))
