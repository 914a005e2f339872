"""Command-line entry point."""

import logging
from collections.abc import Sequence

from waybill.cli.parser import build_parser
from waybill.registry import get_named_queries
from waybill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in get_named_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    result = args.command(build_session(args.master), args)
    if result is not None:
        result.show(args.show, truncate=60)
