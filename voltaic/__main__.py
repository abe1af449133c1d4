"""Command line for the scheduled jobs, for `spark-submit` or `python -m voltaic`.

    python -m voltaic daily --source /lake/messages --weights /lake/model/weights \\
        --silver /lake/silver --gold /lake/gold --topic solar.segment.01 [--as-of 2026-06-16]
    python -m voltaic backfill-silver --source ... --silver ... --first 2026-06-01 --last 2026-06-30
    python -m voltaic backfill-gold --silver ... --gold ... --weights ... --first ... --last ...

`--source` is a folder of broker-record Parquet, or `kafka:<bootstrap servers>` for the Kafka
source, whose further settings (protocol, authentication) follow as `--broker-option
kafka.security.protocol=SASL_SSL`, once per setting. The session comes from `SparkSession.builder.getOrCreate()`, so cluster settings,
including `spark.checkpoint.dir`, come from spark-submit or the cluster defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from voltaic.plans import jobs
from voltaic.schemas import DEFAULT_TOPIC


def _source(value: str, options: list[str]):
    if value.startswith("kafka:"):
        return {"kafka.bootstrap.servers": value[len("kafka:") :], **dict(o.split("=", 1) for o in options)}
    if options:
        raise SystemExit("--broker-option needs a kafka: source")
    return value


def _add_source(command: argparse.ArgumentParser) -> None:
    command.add_argument("--source", required=True)
    command.add_argument("--broker-option", action="append", default=[], metavar="NAME=VALUE")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="voltaic", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="ingest yesterday's messages to silver, then predict to gold")
    _add_source(daily)
    daily.add_argument("--weights", required=True, help="folder of the stored network weights")
    daily.add_argument("--silver", required=True)
    daily.add_argument("--gold", required=True)
    daily.add_argument("--topic", default=DEFAULT_TOPIC)
    daily.add_argument("--as-of", default=None, help="run date, default today in UTC")
    daily.add_argument("--overwrite", action="store_true", help="replace an existing gold batch")

    silver = sub.add_parser("backfill-silver", help="rebuild silver for a range of days")
    _add_source(silver)
    silver.add_argument("--silver", required=True)
    silver.add_argument("--topic", default=DEFAULT_TOPIC)
    silver.add_argument("--first", required=True)
    silver.add_argument("--last", required=True)

    gold = sub.add_parser("backfill-gold", help="score every silver batch of a range of days")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gold", required=True)
    gold.add_argument("--weights", required=True)
    gold.add_argument("--topic", default=DEFAULT_TOPIC)
    gold.add_argument("--first", required=True)
    gold.add_argument("--last", required=True)
    gold.add_argument("--overwrite", action="store_true")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"voltaic-{args.command}").getOrCreate()
    if args.command == "daily":
        out = jobs.daily_fault_run(
            spark, _source(args.source, args.broker_option), spark.read.parquet(args.weights), args.silver, args.gold,
            args.topic, args.as_of, args.overwrite,
        )
        print("no clean readings; nothing written" if out is None else f"gold rows: {out.count()}")
    elif args.command == "backfill-silver":
        out = jobs.silver_backfill(spark, _source(args.source, args.broker_option), args.silver, args.first, args.last, args.topic)
        print(f"silver rows: {0 if out is None else out.count()}")
    else:
        out = jobs.gold_backfill(
            spark, args.silver, args.gold, spark.read.parquet(args.weights), args.first, args.last,
            args.topic, args.overwrite,
        )
        print(f"gold rows: {0 if out is None else out.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
