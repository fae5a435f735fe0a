"""Run one corpus operator on a data folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from crestline.llm import queries
from crestline.session import build_session

COMMANDS = {
    "languages": queries.document_languages,
    "quality": queries.quality_scores,
    "licenses": queries.license_notices,
    "exact-duplicates": queries.exact_duplicate_groups,
    "near-duplicates": queries.near_duplicate_groups,
    "repeated-lines": queries.repeated_lines,
    "repeated-passages": queries.repeated_passages,
    "contamination": queries.benchmark_contamination,
    "token-counts": queries.token_counts,
    "packing": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    parser = argparse.ArgumentParser(prog="crestline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("``", "")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder to write to"
        )
    args = parser.parse_args(argv)
    COMMANDS[args.command](build_session(args.command), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
