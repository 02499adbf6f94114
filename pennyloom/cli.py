"""The command line. A command exits with 0 on success, 1 on an error and 3 if a key check failed."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pennyloom import commands
from pennyloom.assistant.tools import TOOLS
from pennyloom.catalog import discover_queries, get_docstring_summary
from pennyloom.ingest.merge import LOOKBACK_DAYS, is_full_refresh
from pennyloom.plans.build import MODELS
from pennyloom.plans.scheduled import to_home_timezone
from pennyloom.session import build_session

log = logging.getLogger(__name__)

EXIT_FAILURE = 1

# Adds a command with the named shared options, and returns its parser.
AddCommand = Callable[..., ArgumentParser]


def _instant(text: str) -> datetime:
    return to_home_timezone(datetime.fromisoformat(text))


def _shared_options() -> dict[str, dict]:
    return {
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--rules": {
            "help": "folder with payee_rules.parquet and category_rules.parquet (default: no rules)"
        },
        "--at": {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "run instant with offset (default: now)",
        },
        "--today": {
            "type": date.fromisoformat,
            "help": "default: the local date of the run instant",
        },
        "--full-refresh": {
            "type": is_full_refresh,
            "default": False,
            "help": "true, 1 or yes to load old records",
        },
        "--budget": {
            "type": int,
            "default": 1,
            "help": "the budget of rows that name none (default: 1)",
        },
        "--table": {
            "default": "ledger",
            "help": "the ledger's table in the database (default: ledger)",
        },
        "--properties": {
            "type": Path,
            "help": "JSON file with the database's connection properties",
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--show": {
            "type": int,
            "default": 50,
            "help": "rows to print when there is no --output",
        },
    }


def _add_load_commands(add: AddCommand) -> None:
    importing = add(
        commands.import_ledger, "--warehouse", "--budget", "--table", "--properties"
    )
    importing.add_argument("source", help="Parquet file or folder, or JDBC address")

    landing = add(commands.land, "--warehouse", "--budget", "--full-refresh")
    landing.add_argument("source", help="JSON file, folder or glob")

    ingesting = add(commands.ingest, "--warehouse", "--at", "--today", "--full-refresh")
    ingesting.add_argument(
        "--days-back", type=int, default=LOOKBACK_DAYS, help=f"default: {LOOKBACK_DAYS}"
    )

    add(commands.load_nightly, "--warehouse", "--output", "--show")
    add(commands.load_feed, "--warehouse", "--at")
    add(commands.recover, "--warehouse", "--output", "--show")

    correcting = add(commands.correct_payees, "--warehouse", "--rules")
    correcting.add_argument(
        "--run-id", required=True, help="repeat it to resume a run that stopped"
    )

    syncing = add(commands.sync_database, "--warehouse", "--table", "--properties")
    syncing.add_argument("url", help="JDBC address")


def _add_run_commands(add: AddCommand) -> None:
    scope = add(
        commands.build, "--warehouse", "--rules", "--at", "--today"
    ).add_mutually_exclusive_group()
    scope.add_argument(
        "--model", choices=MODELS, metavar="NAME", help="rebuild only this table"
    )
    scope.add_argument(
        "--checks-only",
        action="store_true",
        help="check the stored tables without rebuilding any",
    )

    add(
        commands.refresh,
        "--warehouse",
        "--rules",
        "--at",
        "--today",
        "--output",
        "--show",
    )

    running = add(commands.scheduled_run, "--warehouse", "--rules", "--full-refresh")
    running.add_argument(
        "--at", type=_instant, required=True, help="the scheduled instant, with offset"
    )

    streaming = add(commands.stream, "--warehouse", "--rules")
    streaming.add_argument("name", choices=commands.STREAMS)
    streaming.add_argument(
        "--every", help='keep running with this interval, like "1 minute"'
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )

    add(commands.unused_folders, "--warehouse")


def _add_query_commands(add: AddCommand) -> None:
    asking = add(commands.ask, "--warehouse", "--output", "--show")
    asking.add_argument("tool", choices=TOOLS)
    asking.add_argument(
        "arguments", type=json.loads, nargs="?", default={}, help="a JSON object"
    )
    asking.add_argument("--budget", type=int, help="only this budget")

    add(commands.answer_calls, "--warehouse")
    add(commands.answer_questions, "--warehouse")
    add(commands.weekly_summary, "--warehouse", "--at", "--today", "--output", "--show")
    add(commands.show, "--warehouse", "--output", "--show").add_argument(
        "name", help="a table, like card_usage"
    )
    add(commands.sql, "--warehouse", "--output", "--show").add_argument("statement")

    querying = add(commands.query, "--output", "--show")
    querying.add_argument("name", choices=discover_queries(), metavar="NAME")
    querying.add_argument("data_dir", help="folder with one <table>.parquet per table")
    querying.epilog = "\n".join(
        f"  {name:28}{get_docstring_summary(query)}"
        for name, query in discover_queries().items()
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pennyloom", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = _shared_options()

    def add(command: Callable, *options: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = get_docstring_summary(command)
        added = choices.add_parser(
            name,
            help=purpose,
            description=purpose,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=command)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    _add_load_commands(add)
    _add_run_commands(add)
    _add_query_commands(add)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pennyloom").setLevel(logging.INFO)
    try:
        return options.command(build_session(), options) or 0
    except Exception:
        log.exception("%s failed", options.command.__name__)
        return EXIT_FAILURE
