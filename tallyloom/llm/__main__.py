"""Apply one corpus operator to a directory of tables and write the result as Parquet.

python -m tallyloom.llm near_duplicates tables/ out/classes
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyloom.folders import validate_output_paths
from tallyloom.llm import queries
from tallyloom.session import get_job_session

COMMANDS = (
    queries.near_duplicates,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.source_mix,
    queries.byte_pair_round_trip,
    queries.token_counts,
    queries.nearest_vectors,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        "tallyloom.llm", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("tables", help="the folder of the corpus tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = get_job_session(args.query.__name__)
    validate_output_paths(spark, args.output)
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
