"""The scheduled run: raw store -> staging -> history -> dashboard tables, per feed.

A run takes the current quote objects of one feed that no earlier run has taken,
stages the decodable valid ones, quarantines the rest, inserts new keys into the
history and upserts the feed's dashboard tables. The keys taken go to a journal that is
partitioned by the day in the key, so a run looks up only the days of the objects it is
offered. A one-row progress table names the last run and whether it was finished. A run
that stopped on the way is resumed from its staged rows by the next call, and every step
is idempotent for its run number, so a retry neither loses nor doubles rows. Apart from
listing the objects, a run costs time in proportion to what it takes; row counts come from
the progress and the day state, not from the history.
The two feeds share nothing and may run one after the other or at the same time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas
from quotelake.functions import is_feed_object
from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED
from quotelake.functions.time import in_time_range
from quotelake.operators import history
from quotelake.operators.upsert import insert_if_absent
from quotelake.plans.maintain import CRYPTO_HISTORY, STOCK_HISTORY, apply_batch, read_day_state, run_together, upsert_snapshot
from quotelake.sources import bronze, tables
from quotelake.sources.store import QuoteStore, fresh_store

RUN, JOB = "run", "job"
SCHEDULED = "refresh"
KEY_DAY = "key_day"
TAKEN_SCHEMA = T.StructType([T.StructField("object_key", T.StringType()), T.StructField(KEY_DAY, T.LongType())])
PROGRESS_SCHEMA = T.StructType([T.StructField(JOB, T.StringType()), T.StructField(RUN, T.LongType()),
                                T.StructField("finished", T.BooleanType()), T.StructField("staged", T.LongType())])
COUNT_SCHEMA = T.StructType([T.StructField("table", T.StringType()), T.StructField("row_count", T.LongType())])

FEEDS = {
    STOCK_FEED: (STOCK_HISTORY, "stock_staging", "stock_quarantine", schemas.STOCK_STAGED),
    CRYPTO_FEED: (CRYPTO_HISTORY, "crypto_staging", "crypto_quarantine", schemas.CRYPTO_STAGED),
}


def _staged_schema(feed: str) -> T.StructType:
    staged = FEEDS[feed][3]
    fields = [T.StructField("object_key", T.StringType()), T.StructField("version", T.LongType())]
    return T.StructType(fields + [f for f in staged.fields if f.name != "seq"])


def _progress(store: QuoteStore, feed: str) -> DataFrame:
    """The last run of every job that stages objects of ``feed``, with the rows staged by then."""
    return store.read_snapshot(f"{feed}_progress", PROGRESS_SCHEMA)


def _last_run(store: QuoteStore, feed: str, job: str) -> tuple[int, bool, int]:
    row = _progress(store, feed).where(F.col(JOB) == job).select(RUN, "finished", "staged").first()
    return tuple(row) if row else (0, True, 0)


def _mark(store: QuoteStore, feed: str, job: str, run: int, finished: bool, staged: int) -> None:
    mark = store.spark.range(1).select(F.lit(job).alias(JOB), F.lit(run).cast("long").alias(RUN), F.lit(finished).alias("finished"),
                                       F.lit(staged).cast("long").alias("staged"))
    upsert_snapshot(store, f"{feed}_progress", mark, (JOB,), PROGRESS_SCHEMA)


def _key_day(key: Column) -> Column:
    """Days from the epoch to the second in an object key, -1 where there is none that a timestamp holds."""
    second = F.regexp_extract(key, r"/([0-9]+)\.json$", 1).try_cast("long")
    return F.when(in_time_range(second), F.floor(second / 86400)).otherwise(-1).cast("long")


def _new_objects(store: QuoteStore, objects: DataFrame, feed: str) -> DataFrame:
    """Current objects whose key no earlier run has taken; only their bodies are shuffled."""
    dated = objects.where(is_feed_object(F.col("object_key"), feed)).withColumn(KEY_DAY, _key_day(F.col("object_key")))
    taken = store.read_appended(f"{feed}_taken", TAKEN_SCHEMA)
    days = dated.select(KEY_DAY).distinct()
    fresh = insert_if_absent(taken.join(days, KEY_DAY, "left_semi"), dated, [KEY_DAY, "object_key"])
    return bronze.latest_versions(fresh)


def _stage(store: QuoteStore, objects: DataFrame, feed: str, run: int, job: str) -> None:
    """Write the valid ones of ``objects`` to the staging table and the others to the quarantine."""
    _, staging, quarantine, _ = FEEDS[feed]
    decoded = bronze.decoded_objects(objects, feed).persist(StorageLevel.MEMORY_AND_DISK)
    tags = {JOB: F.lit(job), RUN: F.lit(run).cast("long")}
    staged = bronze.staged_quotes(objects, feed, decoded).withColumns(tags)
    rejects = bronze.rejected_objects(objects, feed, decoded).withColumns(tags)
    run_together(lambda: store.overwrite_partitions(staging, staged, [JOB, RUN]),
                 lambda: store.overwrite_partitions(quarantine, rejects, [JOB, RUN]))
    decoded.unpersist()


def _staged(store: QuoteStore, feed: str, run: int, job: str) -> DataFrame:
    return store.read_partition(FEEDS[feed][1], _staged_schema(feed), {JOB: job, RUN: run})


def _apply_staged(store: QuoteStore, feed: str, run: int, job: str) -> None:
    build = history.silver_stocks if feed == STOCK_FEED else history.silver_crypto
    apply_batch(store, FEEDS[feed][0], build(_staged(store, feed, run, job), arrival="version"), run, job=job)


def apply_objects(store: QuoteStore, objects: DataFrame, feed: str, run: int, job: str) -> None:
    """Stage, quarantine and apply one batch of current raw objects of ``feed`` as run ``run`` of ``job``.

    Every write is keyed by the job and its run number (staging and quarantine partitions,
    the history change log, the day-state marker), so repeating a run changes nothing, and
    the scheduled job and streams may share a store.
    """
    last, _, before = _last_run(store, feed, job)
    _stage(store, objects, feed, run, job)
    _apply_staged(store, feed, run, job)
    if run > last or not before:
        _mark(store, feed, job, run, True, before + _staged(store, feed, run, job).count())


def _finish(store: QuoteStore, feed: str, run: int, staged: int) -> None:
    """Apply a staged run and journal its keys, then mark it finished."""
    quarantined = store.read_partition(FEEDS[feed][2], T.StructType(TAKEN_SCHEMA.fields[:1]), {JOB: SCHEDULED, RUN: run})
    keys = _staged(store, feed, run, SCHEDULED).select("object_key").union(quarantined).distinct()
    run_together(lambda: store.append(f"{feed}_taken", keys.withColumn(KEY_DAY, _key_day(F.col("object_key"))), [KEY_DAY]),
                 lambda: _apply_staged(store, feed, run, SCHEDULED))
    _mark(store, feed, SCHEDULED, run, True, staged)


def refresh_feed(store: QuoteStore, objects: DataFrame, feed: str) -> DataFrame:
    """One scheduled run for ``feed``: finish an interrupted run, then take new objects.

    Returns the row count of every table the run writes.
    """
    last, finished, staged = _last_run(store, feed, SCHEDULED)
    if not finished:
        _finish(store, feed, last, staged)
    fresh = _new_objects(store, objects, feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not fresh.isEmpty():
            _stage(store, fresh, feed, last + 1, SCHEDULED)
            staged += _staged(store, feed, last + 1, SCHEDULED).count()
            _mark(store, feed, SCHEDULED, last + 1, False, staged)
            _finish(store, feed, last + 1, staged)
    finally:
        fresh.unpersist()
    return table_counts(store, feed)


def table_counts(store: QuoteStore, feed: str) -> DataFrame:
    """Rows held by each table the feed's run writes (evaluated when the result is used)."""
    hist, staging, _, _ = FEEDS[feed]
    total = lambda rows, column: rows.agg(F.coalesce(F.sum(column), F.lit(0)).alias("row_count"))
    counts = {staging: total(_progress(store, feed), "staged"), hist.name: total(read_day_state(store, hist), "n")}
    counts |= {g.name: store.read_snapshot(g.name, g.schema).agg(F.count("*").alias("row_count")) for g in hist.gold}
    return reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("table"), "row_count") for name, df in counts.items()))


def refresh_all(store: QuoteStore, objects: DataFrame) -> DataFrame:
    """Run both feeds at the same time; a failure in one leaves the other's writes in place."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = [pool.submit(refresh_feed, store, objects, feed) for feed in (STOCK_FEED, CRYPTO_FEED)]
    results, errors = [], []
    for f in futures:
        try:
            results.append(f.result())
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return results[0].unionByName(results[1])


def _store_for(spark: SparkSession, store_root: str | None, label: str) -> QuoteStore:
    return QuoteStore(spark, store_root) if store_root else fresh_store(spark, label)


def refresh_stock_gold(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Scheduled stock run from the raw store at ``root`` into the store at ``store_root``."""
    store = _store_for(spark, store_root, "refresh_stock_gold")
    return refresh_feed(store, tables.bronze_objects(spark, root), STOCK_FEED)


def refresh_crypto_gold(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Scheduled coin run from the raw store at ``root`` into the store at ``store_root``."""
    store = _store_for(spark, store_root, "refresh_crypto_gold")
    return refresh_feed(store, tables.bronze_objects(spark, root), CRYPTO_FEED)


def refresh_all_gold(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Scheduled run of both feeds, independently, into one store."""
    store = _store_for(spark, store_root, "refresh_all_gold")
    return refresh_all(store, tables.bronze_objects(spark, root))
