"""Command line for the batch ETL, the landing stream and the named queries.

    spark-submit --py-files marquee.zip marquee/__main__.py run-etl \\
        --data /data --table /warehouse/movies --cleaned /exports/cleaned --until load
    python -m marquee ingest-csv --landing /landing --manifest /data/feed_files.parquet \\
        --table /warehouse/movies --state /state/ingest
    python -m marquee query rank_in_country --data /data --out /reports/rank_in_country

Settings are arguments; the Spark session (master, checkpoint folder,
adaptive execution) comes from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marquee", description="Movie metadata ETL and analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("run-etl", help="extract, validate, clean, save and load landed movie lines")
    etl.add_argument("--data", required=True, help="folder with feed_files.parquet and feed_rows.parquet")
    etl.add_argument("--table", help="folder of the stored table's loads (needed for --until load)")
    etl.add_argument("--base", help="existing stored movie table read before the loads (Parquet)")
    etl.add_argument("--cleaned", help="folder for the cleaned CSV (written for transform and load)")
    etl.add_argument("--landing", help="read landed CSV files under this folder instead of feed_rows")
    etl.add_argument("--until", choices=["extract", "transform", "load"], default="load")

    ingest = sub.add_parser("ingest-csv", help="stream landed CSV files into the stored table")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--manifest", required=True, help="Parquet table of landed files and headers")
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--base")
    ingest.add_argument("--state", required=True, help="folder for the stream checkpoint and file log")
    ingest.add_argument("--max-files-per-trigger", type=int)

    for name, does in [("update", "give stored movies their latest known values and append unseen ones"),
                       ("rebuild", "start the stored table anew from all landed lines"),
                       ("repair", "write all keys in one style and keep each movie once"),
                       ("withdraw", "undo what the landed files of one source put into the stored table")]:
        job = sub.add_parser(name, help=does)
        job.add_argument("--table", required=True)
        job.add_argument("--base", help="existing stored movie table read before the loads (Parquet)")
        if name == "withdraw":
            job.add_argument("--source", required=True, help="source of the files, as in feed_files")
        if name in ("repair", "withdraw"):
            job.add_argument("--removed", required=True, help="folder for the rows taken out")
        if name != "repair":
            job.add_argument("--data", required=True, help="folder with feed_files.parquet and feed_rows.parquet")

    profile = sub.add_parser("profile-csv", help="profile headered CSV files, whatever their columns")
    profile.add_argument("--csv", required=True)
    profile.add_argument("--out", required=True)

    report = sub.add_parser("report", help="write the profiling, exploration or SQL report as JSON lines")
    report.add_argument("kind", choices=["profile", "exploration", "sql"])
    report.add_argument("--data", required=True)
    report.add_argument("--out", required=True, help="report folder; each run adds a version")

    query = sub.add_parser("query", help="run a named query and write its result as Parquet")
    query.add_argument("name")
    query.add_argument("--data", required=True)
    query.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"marquee-{args.command}").getOrCreate()
    from marquee.plans import etl, queries
    from marquee.sources import movie_table, tables

    if args.command == "run-etl":
        table = movie_table.open_table(spark, args.table, args.base) if args.table else None
        files = tables.feed_files(spark, args.data)
        if args.landing:
            result = etl.run_etl_from_csv(spark, args.landing, files, table, args.cleaned, args.until)
        else:
            result = etl.run_etl(spark, tables.feed_rows(spark, args.data), files, table, args.cleaned, args.until)
        rejected = result.rejected_files.count()
        appended = result.load.n_appended if result.load else 0
        print(f"rejected files: {rejected}; appended movies: {appended}")
    elif args.command == "ingest-csv":
        from marquee.streaming.ingest import ingest_landed_csv_stream

        table = movie_table.open_table(spark, args.table, args.base)
        ingest_landed_csv_stream(
            spark, args.landing, args.manifest, table,
            os.path.join(args.state, "file-log"), os.path.join(args.state, "checkpoint"),
            max_files_per_trigger=args.max_files_per_trigger,
        )
    elif args.command in ("update", "rebuild", "repair", "withdraw"):
        from marquee.plans import upkeep

        table = movie_table.open_table(spark, args.table, args.base)
        if args.command == "repair":
            done = upkeep.repair_table(spark, table, args.removed)
        elif args.command == "withdraw":
            files = tables.feed_files(spark, args.data)
            done = upkeep.withdraw_files(
                spark, tables.feed_rows(spark, args.data), files, table, files.where(files["source"] == args.source), args.removed)
        else:
            job = upkeep.update_table if args.command == "update" else upkeep.rebuild_table
            done = job(spark, tables.feed_rows(spark, args.data), tables.feed_files(spark, args.data), table)
        print("; ".join(f"{what}: {n}" for what, n in done.counts.items()) or "nothing to change")
    elif args.command == "profile-csv":
        from marquee.plans import reports

        reports.profile_csv(spark, args.csv, args.out).show(1000, truncate=False)
    elif args.command == "report":
        from marquee.operators import clean as C
        from marquee.plans import reports

        if args.kind == "profile":
            cleaned = C.clean_movies(C.parse_lines(tables.feed_rows(spark, args.data), tables.feed_files(spark, args.data)))
            sections = reports.profile_sections(cleaned.checkpoint(eager=True))
        elif args.kind == "exploration":
            sections = reports.exploration_sections(tables.movie_catalog(spark, args.data))
        else:
            sections = reports.sql_report_sections(tables.movie_catalog(spark, args.data))
        print(reports.write_report(spark, sections, args.out))
    else:
        job = getattr(queries, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown query: {args.name}", file=sys.stderr)
            return 2
        job(spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
