"""Command line: run the daily job, the validation reports, publishing or one report.

    python -m meterlake daily    --lake ROOT --raw FOLDER --zones CSV [--strict]
    python -m meterlake validate --lake ROOT [--out PATH]
    python -m meterlake publish  --lake ROOT --jdbc-url URL --user NAME --password-file FILE
    python -m meterlake rollback --lake ROOT --run BATCH_ID
    python -m meterlake report   NAME --tables FOLDER --out PATH

Works the same under ``spark-submit``; the session takes the cluster's
settings, and ``--master`` sets one for a local run.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

from meterlake import queries
from meterlake.plans import stages
from meterlake.session import build_session
from meterlake.sources.jdbc import JdbcTarget
from meterlake.sources.lake import Lake


def report_names() -> list[str]:
    """Jobs of :mod:`meterlake.queries` that take only a session and a tables folder."""
    names = []
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if len(params) >= 2 and all(p.default is not p.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


def parser() -> argparse.ArgumentParser:
    """The command-line arguments of the four commands."""
    top = argparse.ArgumentParser(prog="python -m meterlake")
    top.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    sub = top.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="bronze, silver and gold in order")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--raw", required=True, help="folder of raw trip Parquet files")
    daily.add_argument("--zones", required=True, help="zone lookup CSV")
    daily.add_argument("--jdbc-url", help="also publish each mart to this database")
    daily.add_argument("--user")
    daily.add_argument("--password-file", type=Path)
    daily.add_argument("--driver", default=None, help="JDBC driver class, if the URL needs one")
    daily.add_argument("--strict", action="store_true", help="quarantine undecidable rows too")

    validate = sub.add_parser("validate", help="the four validation reports on the stored marts")
    validate.add_argument("--lake", required=True)
    validate.add_argument("--out", default=None, help="write the report lines as CSV here")

    publish = sub.add_parser("publish", help="replace the serving tables by the stored marts")
    publish.add_argument("--lake", required=True)
    publish.add_argument("--jdbc-url", required=True)
    publish.add_argument("--user", required=True)
    publish.add_argument("--password-file", required=True, type=Path)
    publish.add_argument("--driver", default=None, help="JDBC driver class, if the URL needs one")

    rollback = sub.add_parser("rollback", help="return all layers to their state after an earlier run")
    rollback.add_argument("--lake", required=True)
    rollback.add_argument("--run", help="batch id of the run; without it the runs are listed")

    report = sub.add_parser("report", help="one report over a folder of source tables")
    report.add_argument("name", choices=report_names())
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of source tables")
    source.add_argument("--lake", help="lake whose stored marts the dashboard reports serve, without reading trips")
    report.add_argument("--out", required=True, help="write the result as Parquet here")
    return top


def jdbc_target(args: argparse.Namespace) -> JdbcTarget:
    """The database the arguments name; an absent user or password is left for the writer to refuse."""
    password = args.password_file.read_text(encoding="utf-8").strip() if args.password_file else ""
    return JdbcTarget(url=args.jdbc_url, user=args.user or "", password=password, driver=args.driver)


def main(argv: list[str] | None = None) -> int:
    """Run one command; the exit code is 0 when every stage or mart succeeded."""
    args = parser().parse_args(argv)
    spark = build_session(args.master) if args.master else build_session_from_cluster()
    if args.command == "daily":
        target = jdbc_target(args) if args.jdbc_url else None
        statuses = stages.daily_layers(spark, Lake(spark, args.lake), args.raw, args.zones, target, strict=args.strict)
        for stage, status in statuses:
            print(f"{stage}\t{status}")
        return 0 if all(s == "succeeded" for _, s in statuses) else 1
    if args.command == "validate":
        lines = stages.gold_validation(spark, Lake(spark, args.lake))
        if args.out:
            lines.write.mode("overwrite").option("header", True).csv(args.out)
        else:
            for row in lines.orderBy("report", "position").toLocalIterator():
                print(f"{row.report}\t{row.position}\t{row.line}")
        return 0
    if args.command == "rollback":
        lake = Lake(spark, args.lake)
        if not args.run:
            print("\n".join(lake.runs()))
            return 0
        for row in stages.rollback(spark, lake, args.run).collect():
            print(f"{row.table_name}\t{row.rows_before}\t{row.rows_after}")
        return 0
    if args.command == "publish":
        statuses = stages.publish_marts(spark, Lake(spark, args.lake), jdbc_target(args)).collect()
        for row in statuses:
            print(f"{row.table_name}\t{row.status}\t{row.rows}")
        return 0 if all(r.status != "failed" for r in statuses) else 1
    result = getattr(queries, args.name)(spark, args.tables or Lake(spark, args.lake))
    result.write.mode("overwrite").parquet(args.out)
    return 0


def build_session_from_cluster():
    """The session ``spark-submit`` configured, with the settings the jobs rely on."""
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("meterlake").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


if __name__ == "__main__":
    sys.exit(main())
