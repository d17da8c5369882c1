"""Write one of the built-in corpus reports as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lapsecast.llm import queries
from lapsecast.session import get_spark, scratch_scope

REPORTS = (
    queries.url_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.token_counts,
    queries.encoded_documents,
    queries.document_shards,
    queries.nearest_vectors,
    queries.repeated_strings,
    queries.documents_without_repeats,
    queries.token_alignments,
    queries.vector_codes,
)

# These reports also write sidecar output, to the output path with this suffix appended.
_SIDECAR_SUFFIXES = {
    queries.document_shards: "-shards",
    queries.vector_codes: "-codebooks.json",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m lapsecast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument("tables", help="the folder of the input tables")
        sidecar_help = (
            f"; OUTPUT{_SIDECAR_SUFFIXES[report]} is written too"
            if report in _SIDECAR_SUFFIXES
            else ""
        )
        subparser.add_argument(
            "output", help=f"a new folder for the report{sidecar_help}"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = spark or get_spark()
    sidecar_kwargs = (
        {"path": args.output.rstrip("/") + _SIDECAR_SUFFIXES[args.report]}
        if args.report in _SIDECAR_SUFFIXES
        else {}
    )
    with scratch_scope(spark):
        args.report(spark, args.tables, **sidecar_kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
