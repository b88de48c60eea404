"""Command-line interface: ``emberline <command> --data <tables> --output <folder> [terms]``.

Each report and job is a subcommand whose options are derived from its function signature.
Locations, contract terms and today's date can also be set through environment variables, e.g.
``EMBERLINE_CONTRACT_START`` for ``--contract-start``. Command-line arguments take precedence.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

from emberline.commands import COMMANDS, Command
from emberline.session import session_builder
from emberline.sources.schemas import SchemaMismatchError
from emberline.sources.store import OutputInUseError, Store
from emberline.sources.tables import NotStreamableError
from emberline.terms import (
    CONTRACT_UNIT,
    DISCOUNT_TABLES,
    PRICE_FIELDS,
    Contract,
    InvalidTerms,
)

ENVIRONMENT_PREFIX = "EMBERLINE_"

LOCATIONS = {
    "data": "the folder of the billing tables, or catalog:<database>",
    "output": "the folder to store the result in",
}
TERM_OPTIONS = {
    "contract_start": "the contract's first day, as YYYY-MM-DD",
    "contract_years": "the term, in years of 365 days",
    "contract_amount_usd": "the prepaid amount",
    "expected_annual_dbu_usd": "the spend that is planned per year",
}

# Maps each parameter annotation to its ``add_argument`` keyword arguments.
OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
    str | None: {"type": str},
    int | None: {"type": int},
    date | None: {"type": date.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "*"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reporting all option errors before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    if args.command not in COMMANDS:
        _run_maintenance(args)
        return

    command = COMMANDS[args.command]
    parameters = inspect.signature(command).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in parameters}
    required_locations = [name for name in LOCATIONS if name in parameters]
    errors = [
        f"{_to_flag(name)} is missing"
        for name in required_locations
        if not kwargs[name]
    ]
    if "contract" in parameters:
        try:
            kwargs["contract"] = _parse_contract(args)
        except InvalidTerms as error:
            errors.append(str(error))
    if errors:
        parser.error("; ".join(errors))

    spark = session_builder(f"emberline {args.command}").getOrCreate()
    try:
        result = command(spark, **kwargs)
        if args.output and "output" not in parameters:
            store = Store.at(spark, args.output, "reports")
            store.replace(**{args.command: result})
            result = store.table(args.command).read()
    except (
        FileNotFoundError,
        NotStreamableError,
        OutputInUseError,
        SchemaMismatchError,
    ) as error:
        parser.exit(1, f"{error}\n")
    if result is not None and args.show:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="emberline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, command)
    tables = subparsers.add_parser(
        "tables", help="List the Parquet folders of a job's output."
    )
    tables.add_argument("output")
    tables.add_argument(
        "--superseded", action="store_true", help="list the unused ones instead"
    )
    compact = subparsers.add_parser(
        "compact", help="Merge the small files of a stopped stream."
    )
    compact.add_argument("output")
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    for name, help_text in LOCATIONS.items():
        _add_setting(parser, name, help_text)
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    for name, parameter in inspect.signature(command).parameters.items():
        if name == "contract":
            _add_contract_options(parser)
        elif name == "today":
            today = str(datetime.now(UTC).date())
            _add_setting(
                parser, name, "the day to report as of", today, type=date.fromisoformat
            )
        elif name not in LOCATIONS and parameter.annotation in OPTION_TYPES:
            kwargs = OPTION_TYPES[parameter.annotation] | {
                "help": "default: %(default)s"
            }
            parser.add_argument(_to_flag(name), default=parameter.default, **kwargs)


def _add_contract_options(parser: argparse.ArgumentParser) -> None:
    for name, help_text in TERM_OPTIONS.items():
        _add_setting(parser, name, help_text)
    parser.add_argument(
        "--unit", default=CONTRACT_UNIT, help="the unit that draws on the pool"
    )
    parser.add_argument("--price", default="published", choices=PRICE_FIELDS)
    parser.add_argument(
        "--discount-by", default="product_group", choices=DISCOUNT_TABLES
    )
    parser.add_argument(
        "--discount",
        action="append",
        nargs=2,
        metavar=("KEY", "FRACTION"),
        help="one entry of a list that takes the place of the stored one; repeat for more",
    )


def _add_setting(
    parser: argparse.ArgumentParser,
    name: str,
    help_text: str,
    default: str | None = None,
    **kwargs: Any,
) -> None:
    env_var = ENVIRONMENT_PREFIX + name.upper()
    fallback = os.environ.get(env_var) or default
    parser.add_argument(
        _to_flag(name), default=fallback, help=f"{help_text} (${env_var})", **kwargs
    )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_contract(args: argparse.Namespace) -> Contract:
    discounts = args.discount and dict(args.discount)
    if discounts and len(discounts) < len(args.discount):
        raise InvalidTerms("--discount names a key more than once")
    return Contract.parse(
        *[getattr(args, name) for name in TERM_OPTIONS],
        unit=args.unit,
        price=args.price,
        discount_by=args.discount_by,
        discounts=discounts,
    )


def _run_maintenance(args: argparse.Namespace) -> None:
    store = Store(
        session_builder(f"emberline {args.command}").getOrCreate(), args.output
    )
    if args.command == "compact":
        store.compact()
        return
    for name in store.contents:
        table = store.table(name)
        for path in table.superseded() if args.superseded else table.paths():
            print(name, path, sep="\t")
