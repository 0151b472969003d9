"""CLI subcommand and argument definitions."""

from argparse import ArgumentParser
from datetime import date, datetime

from martwright.catalog import FEEDS_BY_NAME, JOBS, LAYERS, LOADABLE, STREAMS, TABLES
from martwright.cli import commands
from martwright.functions.dates import utc_now

_ARGUMENTS = {
    "root": {"help": "the warehouse's folder"},
    "published": {"help": "the folder of the warehouse that readers use"},
    "folder": {"help": "an export or, for checks and reports, a warehouse"},
    "export": {"help": "a folder of <table>.parquet"},
    "inbox": {"help": "a folder with one subfolder of CSV files per feed"},
    "landing": {
        "help": "a folder with one subfolder of staged rows, as Parquet, per feed"
    },
    "path": {"help": "where the CSV files are"},
    "output": {"help": "a new folder"},
    "period": {"help": "a quarter, such as 2023_Q1"},
    "check_id": {"help": "the name under which the check is registered"},
    "sql": {"help": "a query that selects the faulty rows"},
    "feed": {"choices": FEEDS_BY_NAME},
    "layer": {"choices": LAYERS},
    "stream": {"choices": STREAMS},
    "table": {"choices": TABLES, "metavar": "table"},
    "name": {"choices": JOBS, "metavar": "name"},
    "targets": {"choices": LOADABLE, "metavar": "layer-or-table", "nargs": "+"},
    "--load-time": {"type": datetime.fromisoformat, "help": "in UTC; by default, now"},
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the days that the star covers; by default, every year with an order",
    },
    "--drop": {"action": "store_true", "help": "start every table empty"},
    "--discard": {
        "action": "store_true",
        "help": "replace tables that already have rows",
    },
    "--enforce": {
        "action": "store_true",
        "help": "refuse a load that would break a constraint",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--keep-going": {"action": "store_true", "help": "go on after a failed load"},
    "--constraints": {
        "action": "store_true",
        "help": "also register key, null and length checks",
    },
    "--every": {"help": "such as '5 minutes'; without it, stop once caught up"},
    "--where": {"default": "true", "help": "a SQL condition"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--output": {"help": "a new folder for the result as Parquet"},
}

_COMMANDS = {
    "run": (commands.run, "root inbox --load-time --calendar --enforce"),
    "setup": (commands.setup, "root layer --drop"),
    "adopt": (commands.adopt, "root export --discard"),
    "validate": (commands.validate, "feed path --rows"),
    "load-files": (commands.load_feed_files, "root feed path --load-time --strict"),
    "load": (
        commands.load,
        "root targets --load-time --calendar --strict --enforce --keep-going",
    ),
    "check": (commands.check, "root --load-time --constraints"),
    "add-check": (commands.add_check, "root check_id sql --load-time"),
    "reconcile": (commands.reconcile, "root inbox --load-time"),
    "publish": (commands.publish, "root published --load-time"),
    "summarise": (commands.summarise, "root --load-time"),
    "watch": (commands.watch, "root inbox --every"),
    "stream": (commands.stream, "root stream landing --every"),
    "repair": (commands.repair, "root --load-time"),
    "deduplicate": (commands.deduplicate, "root feed --load-time"),
    "quarantine": (commands.quarantine, "root --load-time"),
    "tidy": (commands.tidy, "root table --load-time"),
    "show": (commands.show, "root table --where --rows"),
    "extract": (commands.extract, "root period output"),
    "jobs": (commands.jobs, ""),
    "job": (commands.job, "name folder --output --rows"),
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed ``command`` attribute is the subcommand's handler."""
    parser = ArgumentParser(
        "martwright", description="Build and maintain a sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(command=command, load_time=utc_now())
    return parser
