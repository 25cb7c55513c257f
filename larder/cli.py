"""Command-line entry for submitted jobs.

    spark-submit larder/cli.py cluster --input exports/*.tsv --output-dir out/run1 --k 5
    spark-submit larder/cli.py wordcount --input corpus/*.txt --top 20

``cluster`` reads tab-separated exports (or Parquet with ``--format
parquet``) and runs :func:`larder.plans.clustering.run_clustering`;
``wordcount`` reads text files and prints or writes the word count.  The
session is created here when none is active, and stopped at the end only in
that case.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from larder.operators.words import word_count
from larder.plans.clustering import run_clustering
from larder.presets import DEFAULT_K, DEFAULT_SEED, NUTRITION
from larder.sources.delimited import normalize_export_columns, read_delimited
from larder.sources.text import read_text


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder")
    jobs = parser.add_subparsers(dest="job", required=True)
    cluster = jobs.add_parser("cluster", help="clean products and fit k-means")
    cluster.add_argument("--input", required=True, help="delimited export files or a Parquet table")
    cluster.add_argument("--format", choices=["tsv", "parquet"], default="tsv")
    cluster.add_argument("--sep", default="\t", help="field separator of delimited input")
    cluster.add_argument("--k", type=int, default=DEFAULT_K)
    cluster.add_argument("--sample-fraction", type=float, default=1.0)
    cluster.add_argument("--seed", type=int, default=DEFAULT_SEED)
    cluster.add_argument("--output-dir", required=True)
    cluster.add_argument("--run-id", default=None)
    cluster.add_argument("--sample-key", default=None, help="sample by a hash of the seed and this column")
    words = jobs.add_parser("wordcount", help="count words in text files")
    words.add_argument("--input", required=True)
    words.add_argument("--top", type=int, default=20, help="rows to print")
    words.add_argument("--output", default=None, help="write the whole count into this folder as CSV files")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run the job named on the command line; returns the exit status."""
    args = _parser().parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"larder-{args.job}").getOrCreate()
    try:
        if args.job == "cluster":
            if args.format == "parquet":
                products = spark.read.parquet(args.input)
            else:
                products = normalize_export_columns(read_delimited(spark, args.input, args.sep, NUTRITION.columns))
            run = run_clustering(
                products,
                args.output_dir,
                k=args.k,
                seed=args.seed,
                sample_fraction=args.sample_fraction,
                run_id=args.run_id,
                input_name=args.input,
                sample_key=args.sample_key,
            )
            print(json.dumps(run.record, indent=2))
        else:
            counts = word_count(read_text(spark, args.input))
            if args.output:
                counts.write.mode("overwrite").option("header", True).csv(args.output)
            counts.show(args.top, truncate=False)
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
