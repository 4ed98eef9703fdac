"""Command line for the whole-file jobs.

    spark-submit wordtide/cli.py run-text-features INPUT WORD_COUNTS MEDIANS
    python -m wordtide.cli word-count-files INPUT OUTPUT [--legacy]
    python -m wordtide.cli median-unique-files INPUT OUTPUT [--legacy]
    python -m wordtide.cli generate-corpus TABLES OUTPUT [--seed N]

The session comes from the environment (spark-submit options or defaults);
outputs are replaced if they exist.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordtide", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("run-text-features", help="sorted word counts and running medians from one read")
    p.add_argument("input")
    p.add_argument("word_counts")
    p.add_argument("medians")
    for name, text in (("word-count-files", "word counts as one sorted text file"),
                       ("median-unique-files", "running median of distinct words per line")):
        q = sub.add_parser(name, help=text)
        q.add_argument("input")
        q.add_argument("output")
        q.add_argument("--legacy", action="store_true", help="the old word rule")
    g = sub.add_parser("generate-corpus", help="synthetic corpus, one line per feed arrival")
    g.add_argument("tables")
    g.add_argument("output")
    g.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)

    from wordtide.plans import files, synthetic

    spark = SparkSession.builder.appName(f"wordtide {args.command}").getOrCreate()
    if args.command == "run-text-features":
        for row in files.run_text_features(spark, args.input, args.word_counts, args.medians).collect():
            print(f"{row.output}\t{row.n_lines}")
    elif args.command == "word-count-files":
        files.word_count_files(spark, args.input, args.output, legacy=args.legacy)
    elif args.command == "median-unique-files":
        files.median_unique_files(spark, args.input, args.output, legacy=args.legacy)
    else:
        synthetic.generate_corpus(spark, args.tables, seed=args.seed, out_path=args.output)
    return 0


if __name__ == "__main__":
    # Run as a file (spark-submit wordtide/cli.py ...): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
