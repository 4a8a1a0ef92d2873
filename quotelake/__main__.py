"""Command line: ``python -m quotelake COMMAND --help`` tells each command's options.

``publish`` sends captured vendor replies to the quote topics, ``land`` takes the topics
into the raw records of a store, ``refresh`` brings a store's histories and dashboard
tables up to date, and ``dataset`` prints one dashboard dataset computed in batch.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.paths import CRYPTO_FEED, CRYPTO_TOPIC, STOCK_FEED, STOCK_TOPIC
from quotelake.plans import dashboards, refresh, system
from quotelake.session import build_session
from quotelake.sources import bronze, tables
from quotelake.sources.store import QuoteStore
from quotelake.sources.topic import read_topic_stream
from quotelake.streaming.publish import start_publishing


def _datasets() -> list[str]:
    return [n for n, f in vars(dashboards).items() if not n.startswith("_") and callable(f) and f.__module__ == dashboards.__name__]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelake")
    sub = parser.add_subparsers(dest="command", required=True)

    publish = sub.add_parser("publish", help="captured replies to both topics, going on after the last published one")
    publish.add_argument("--tables", required=True, help="folder holding api_responses.parquet")
    publish.add_argument("--servers", required=True, help="the broker's bootstrap servers")
    publish.add_argument("--checkpoint", required=True, help="folder that remembers what was published")

    land = sub.add_parser("land", help="both topics into a store's raw records, going on after the last landed one")
    source = land.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="the broker's bootstrap servers")
    source.add_argument("--tables", help="folder holding quote_topic.parquet")
    land.add_argument("--store", required=True, help="folder of the stored tables")

    run = sub.add_parser("refresh", help="one run to all dashboard tables")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding bronze_objects.parquet, a table of the raw store's writes")
    source.add_argument("--objects", help="folder of a raw store: stocks/SYMBOL/TIME.json and crypto/ID/TIME.json")
    source.add_argument("--landed", action="store_true", help="take the records that `land` put into the store")
    run.add_argument("--store", required=True, help="folder of the stored tables")
    run.add_argument("--feed", choices=[STOCK_FEED, CRYPTO_FEED], help="only this feed; not with --landed")

    show = sub.add_parser("dataset", help="print one dashboard dataset computed in batch")
    show.add_argument("name", choices=_datasets())
    show.add_argument("--tables", required=True)
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = QuoteStore(spark, args.store)
    if args.landed:
        system.refresh_from_landed(store)
        return system.dashboard_values(store).groupBy("table").count()
    objects = bronze.read_object_folder(spark, args.objects) if args.objects else tables.bronze_objects(spark, args.tables)
    return refresh.refresh_feed(store, objects, args.feed) if args.feed else refresh.refresh_all(store, objects)


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "refresh" and args.landed and args.feed:
        parser.error("--landed refreshes both feeds")
    spark = build_session()
    if args.command == "publish":
        replies = tables.stream_table(spark, args.tables, tables.API_RESPONSES)
        start_publishing(replies, {"kafka.bootstrap.servers": args.servers}, args.checkpoint).awaitTermination()
    elif args.command == "land":
        records = (read_topic_stream(spark, args.servers, [STOCK_TOPIC, CRYPTO_TOPIC]) if args.servers
                   else tables.stream_table(spark, args.tables, tables.QUOTE_TOPIC))
        system.land_topics(QuoteStore(spark, args.store), records)
    elif args.command == "refresh":
        _refresh(spark, args).show(truncate=False)
    else:
        getattr(dashboards, args.name)(spark, args.tables).show(50, truncate=False)


if __name__ == "__main__":
    main()
