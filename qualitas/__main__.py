"""Command line: validate a rule catalog, run one rule, or sweep the whole catalog.

    python -m qualitas validate --tables /warehouse
    python -m qualitas run-rule --tables /warehouse --rule trade_daily_audit --results /quality
    python -m qualitas sweep --tables /warehouse --results /quality

    python -m qualitas run-rule --database jdbc:mysql://host/quality --property user=me --rule trade_daily_audit

``--tables`` is a folder of Parquet tables: the catalog (``rule_sets``, ``rule_entries``,
``rule_periods``) and the tables the rules' SQL names, registered under their own names.
Results are appended to ``qt_result`` and ``qt_result_overview`` below ``--results``.

With ``--database`` the catalog (``rule``, ``rule_item``, ``date_parameter``) and both result tables
are in that database. Without ``--tables``, the rules' SQL reads the session's own tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from qualitas.plans.records import RunClock
from qualitas.plans.runner import RuleRejected, run_catalog, run_rule
from qualitas.plans.stores import JdbcResultStore, ParquetResultStore
from qualitas.sources.catalog import RuleCatalog, catalog_from_jdbc, rule_preflight, validate_rule_catalog
from qualitas.sources.warehouse import WAREHOUSE_TABLES, register_tables


def _print_rows(df: DataFrame) -> None:
    """Every row as tab-separated text under a header; the driver holds one partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="qualitas", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("validate", "run-rule", "sweep"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--tables", help="folder of Parquet tables")
        cmd.add_argument("--table", action="append", help="table to register; by default the four of the payments warehouse")
        cmd.add_argument("--database", help="JDBC address of the catalog and the result tables")
        cmd.add_argument("--property", action="append", default=[], help="connection property, as name=value")
        if name != "validate":
            cmd.add_argument("--results", help="folder of the result tables")
            cmd.add_argument(
                "--run-time", help="fixed run time, e.g. 2024-01-15T00:00:00Z (resumes that run)"
            )
            cmd.add_argument("--resume", action="store_true", help="skip items already finished in this run")
        if name == "run-rule":
            cmd.add_argument("--rule", required=True, help="exact rule name")
    args = parser.parse_args(argv)
    if not args.database and not (args.tables and getattr(args, "results", True)):
        parser.error("give --database, or --tables and --results")
    properties = dict(p.split("=", 1) for p in args.property)

    spark = SparkSession.builder.appName(f"qualitas {args.command}").getOrCreate()
    if args.database:
        catalog = catalog_from_jdbc(spark, args.database, properties)
    else:
        catalog = RuleCatalog.from_parquet(spark, args.tables)
    if args.command == "validate":
        _print_rows(validate_rule_catalog(catalog).where("not valid").orderBy("rule_item_id"))
        _print_rows(rule_preflight(catalog).where("not runnable").orderBy("rule_id"))
        return 0
    if args.tables:
        register_tables(spark, args.tables, args.table or WAREHOUSE_TABLES)
    store = ParquetResultStore(spark, args.results) if args.results else JdbcResultStore(spark, args.database, properties)
    clock = RunClock.at_utc(args.run_time) if args.run_time else RunClock.now()
    if args.command == "run-rule":
        try:
            overview = run_rule(spark, catalog, args.rule, store, clock, resume=args.resume)
        except RuleRejected as err:
            print(f"rule rejected: {err}", file=sys.stderr)
            return 2
    else:
        overview = run_catalog(spark, catalog, store, clock, resume=args.resume)
    _print_rows(overview)
    return 0


if __name__ == "__main__":
    sys.exit(main())
