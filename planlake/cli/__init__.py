"""Run the jobs and queries of the subscription lakehouse."""

import argparse
import logging
from collections.abc import Sequence

from planlake.cli import loading, reading, upkeep
from planlake.sources.landing import MissingHourError
from planlake.sources.versioned import VersionUnavailableError

log = logging.getLogger(__name__)

ALL_COMMANDS = (*loading.COMMANDS, *upkeep.COMMANDS, *reading.COMMANDS)

# These errors have self-explanatory messages, so they are logged without a stack trace.
_EXPECTED_ERRORS = (FileExistsError, MissingHourError, VersionUnavailableError)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Cluster settings come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("planlake").setLevel(logging.INFO)
    try:
        options.run(options)
    except _EXPECTED_ERRORS as error:
        log.error("The run failed: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="planlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in ALL_COMMANDS:
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(run=command.run)
        for add_options in command.option_groups:
            add_options(subparser)
    return parser
