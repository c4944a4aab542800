"""Run one of the predefined queries on a corpus."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickwright.llm import plans
from tickwright.session import build_session
from tickwright.sources.scratch import cleaned_up

QUERIES = (
    plans.url_verdicts,
    plans.main_texts,
    plans.quality_ledger,
    plans.rule_ablations,
    plans.toxicity_scores,
    plans.pseudonymized_documents,
    plans.deduplicated_lines,
    plans.near_duplicate_groups,
    plans.benchmark_leaks,
    plans.formatted_chats,
    plans.packed_pieces,
    plans.chat_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tickwright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "data_dir", help="the folder that holds the corpus's tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    with cleaned_up(spark):
        result_df = args.query(spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
