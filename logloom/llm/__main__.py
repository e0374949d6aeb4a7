"""Run a corpus operator with its production settings, or convert a directory of ARC files to WARC."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from logloom.llm import arc_conversion, queries
from logloom.session import build_session

QUERIES = {
    "pack": queries.packed_sequences,
    "count-tokens": queries.document_token_counts,
    "remove-repeats": queries.deduplicated_passages,
    "find-neighbours": queries.nearest_embeddings,
    "flag-overlaps": queries.benchmark_overlaps,
    "identify-languages": queries.document_languages,
    "find-personal-data": queries.personal_data,
    "group-near-copies": queries.jaccard_components,
    "score-toxicity": queries.toxicity_scores,
    "scan-licenses": queries.document_licenses,
    "align-tokenizers": queries.tokenizer_alignment,
    "resample": queries.importance_sample,
}
CONVERT_COMMAND = "convert-arc"


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's result as Parquet, or write WARC files and print each record that failed to convert."""
    parser = argparse.ArgumentParser(prog="logloom.llm", description=__doc__)
    parser.add_argument("job", choices=[*QUERIES, CONVERT_COMMAND])
    parser.add_argument("input", help="the folder of tables, or of ARC files")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = build_session(f"logloom {args.job}")
    if args.job in QUERIES:
        QUERIES[args.job](spark, args.input).write.parquet(args.output)
        return
    archives = spark.read.format("binaryFile").load(
        args.input, recursiveFileLookup=True
    )
    for error_row in arc_conversion.convert_to_warc(
        archives, args.output
    ).toLocalIterator():
        print(*error_row, sep="\t")


if __name__ == "__main__":
    main()
