"""Command-line entry point: ``python -m daybook.llm <command> --input ... --output ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daybook.llm import queries, warc
from daybook.llm.frames import stage
from daybook.runtime import build_session
from daybook.sources.tables import write_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.archived_pages,
        queries.quality_rule_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.document_languages,
        queries.near_duplicates,
        queries.nearest_neighbours,
        queries.token_round_trips,
        queries.packed_sequences,
        queries.document_shards,
        queries.url_verdicts,
        queries.importance_ranks,
        queries.token_alignments,
    )
}


def salvage(spark: SparkSession, archives: str, output: str) -> None:
    """Read a folder of WARC archives; write valid records to ``records`` and corrupt byte ranges to ``quarantine``."""
    entries = stage(warc.read_archives(spark, archives), "archive-entries")
    write_table(
        entries.filter("gap_reason IS NULL").drop("gap_reason"), output, "records"
    )
    write_table(warc.select_gaps(entries), output, "quarantine")


def main(argv: Sequence[str] | None = None) -> None:
    """Recover records from archives, or run one query and write its result to a table of the same name."""
    parser = argparse.ArgumentParser(
        prog="daybook.llm", description="Prepare a corpus for training language models."
    )
    parser.add_argument("command", choices=[salvage.__name__, *QUERIES])
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the input tables, or of the archives to salvage",
    )
    parser.add_argument(
        "--output", required=True, help="folder in which the result is written"
    )
    args = parser.parse_args(argv)
    if args.command in QUERIES:
        write_table(
            QUERIES[args.command](build_session(), args.input),
            args.output,
            args.command,
        )
    else:
        salvage(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
