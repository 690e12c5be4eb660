"""Run a corpus operator on a dataset directory, and preview the result or write it as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallymill.llm import queries
from tallymill.session import build_session

COMMANDS = (
    queries.quality_scores,
    queries.languages,
    queries.personal_data,
    queries.exact_duplicates,
    queries.similar_documents,
    queries.fingerprints,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.token_record_round_trip,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallymill.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        command_parser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__.replace("%", "%%")
        )
        command_parser.add_argument(
            "--dataset", required=True, help="folder of Parquet tables"
        )
        command_parser.add_argument(
            "--output", help="new folder for the result as Parquet"
        )
        command_parser.set_defaults(run=handler)

    args = parser.parse_args(argv)
    result_df = args.run(build_session(args.master), args.dataset)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
