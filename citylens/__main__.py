"""Command line: run the batch pipeline or one job over a folder of feed exports.

    python -m citylens full-run EXPORTS OUT        clean, profile, score, report into OUT
    python -m citylens full-run-csv FOLDER         the same over six CSV files, into FOLDER/output
    python -m citylens resume OUT                  rebuild both reports from OUT/cleaned
    python -m citylens answer OUT REQUESTS ANSWERS answer both request logs from the reports in OUT
    python -m citylens job NAME EXPORTS OUT        run one job, write its result to OUT

Under ``spark-submit`` the session comes from the submit options; OUT should
be on a shared file system.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citylens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-run", help="clean, profile, score and report")
    full.add_argument("exports")
    full.add_argument("out")
    from_csv = sub.add_parser("full-run-csv", help="clean, profile, score and report a folder of CSV files")
    from_csv.add_argument("folder")
    resume = sub.add_parser("resume", help="rebuild the reports from written cleaned tables")
    resume.add_argument("out")
    answer = sub.add_parser("answer", help="answer request logs from written reports")
    answer.add_argument("out")
    answer.add_argument("requests")
    answer.add_argument("answers")
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("exports")
    one.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"citylens {args.command}").getOrCreate()
    from citylens import jobs
    from citylens.plans import pipeline
    from citylens.sources.feeds import FeedPaths
    from citylens.sources.sinks import write_table

    if args.command == "full-run":
        pipeline.full_run(spark, FeedPaths.in_folder(args.exports), args.out)
    elif args.command == "full-run-csv":
        pipeline.full_run_csv(spark, args.folder)
    elif args.command == "resume":
        pipeline.resume_scoring(spark, args.out)
    elif args.command == "answer":
        write_table(pipeline.answer_from_reports(spark, args.out, FeedPaths.in_folder(args.requests)), args.answers)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_") or not callable(job):
            parser.error(f"unknown job {args.name!r}")
        write_table(job(spark, args.exports), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
