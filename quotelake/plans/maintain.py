"""Table maintenance shared by the scheduled refresh and the streaming jobs.

A batch of candidate history rows (at most one per key: the batch's first valid
arrival) is applied in steps that are each safe to repeat:

1. **Change log.** The candidates whose key the history lacks are written once to a
   folder for this batch number. Insert-if-absent reads only the history partitions
   (UTC days of the key time) that the candidates fall into.
2. **History.** Change-log rows not yet in the history are appended to it.
3. **Day state.** The change log is summarised per (instrument, day) and merged into
   the stored day state (count, mean, m2, range, open and close). The state records
   the last batch it merged, so a retried batch is never merged twice.
4. **Latest state.** The newest row per instrument is merged into a one-row-per-
   instrument table (taking the later time is naturally repeatable).
5. **Dashboards.** KPI, treemap and candles are derived from these small state tables
   and upserted; nothing rescans the history. A candle is upserted when its day was
   touched and is among its symbol's 12 latest days; untouched days in the window
   already hold their final values from when they were last touched.

A batch's cost therefore grows with the batch and the state tables (instruments x
days), not with the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas
from quotelake.functions import utc_date
from quotelake.functions.exact import SUM_FIELDS
from quotelake.operators import gold, summary
from quotelake.operators.upsert import insert_if_absent, keyed_upsert
from quotelake.sources.store import QuoteStore

DAY = "day"
THROUGH = "through_batch"


@dataclass(frozen=True)
class GoldTable:
    name: str
    compute: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    schema: T.StructType


@dataclass(frozen=True)
class HistoryTable:
    name: str
    instrument: str
    keys: tuple[str, ...]
    time: str
    schema: T.StructType
    gold: tuple[GoldTable, ...] = field(default_factory=tuple)

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(DAY, T.DateType())])


STOCK_GOLD = (
    GoldTable("gold_stocks_kpi", gold.stock_kpi, ("symbol",), schemas.STOCK_KPI),
    GoldTable("gold_stocks_treemap", gold.stock_treemap, ("symbol",), schemas.STOCK_TREEMAP),
    GoldTable("gold_stocks_candles", gold.stock_candles, ("symbol", "candle_time"), schemas.STOCK_CANDLES),
)
CRYPTO_GOLD = (
    GoldTable("gold_crypto_kpi", gold.crypto_kpi, ("crypto",), schemas.CRYPTO_KPI),
    GoldTable("gold_crypto_treemap", gold.crypto_treemap, ("crypto",), schemas.CRYPTO_TREEMAP),
)
STOCK_HISTORY = HistoryTable("silver_stocks", "symbol", ("symbol", "fetched_at"), "fetched_at",
                             schemas.SILVER_STOCKS, STOCK_GOLD)
CRYPTO_HISTORY = HistoryTable("silver_crypto", "crypto", ("crypto", "last_updated_at"), "last_updated_at",
                              schemas.SILVER_CRYPTO, CRYPTO_GOLD)

_KEY = T.DecimalType(38, 0)
STOCK_DAY_STATE = T.StructType(
    schemas.STOCK_DAILY_SUMMARY.fields[:7] + SUM_FIELDS
    + [T.StructField(summary.FIRST_KEY, _KEY), T.StructField(summary.FIRST_PRICE, T.DoubleType()),
       T.StructField(summary.LAST_KEY, _KEY), T.StructField(summary.LAST_PRICE, T.DoubleType()),
       T.StructField(THROUGH, T.MapType(T.StringType(), T.LongType()))]
)
CRYPTO_DAY_STATE = T.StructType(schemas.CRYPTO_DAILY_SUMMARY.fields + SUM_FIELDS + [T.StructField(THROUGH, T.MapType(T.StringType(), T.LongType()))])
DAILY_CANDLES = "daily_candles"
STOCK_CANDLES_SCHEMA = schemas.STOCK_CANDLES


def read_history(store: QuoteStore, table: HistoryTable) -> DataFrame:
    """The stored history rows, without the partition column."""
    return store.read_appended(table.name, table.stored_schema).drop(DAY)


def _stored_days(store: QuoteStore, table: HistoryTable, rows: DataFrame) -> DataFrame:
    days = [r[0] for r in rows.select(DAY).distinct().collect()]
    return store.read_appended(table.name, table.stored_schema).where(F.col(DAY).isin(days))


def load_history(store: QuoteStore, table: HistoryTable, candidates: DataFrame) -> None:
    """Insert the candidate rows whose key is not stored yet; stored rows always win.

    Only the history partitions of the days the candidates fall into are read; those
    days are few per batch, so their list is small.
    """
    dated = candidates.withColumn(DAY, utc_date(table.time))
    stored = _stored_days(store, table, dated)
    new_rows = insert_if_absent(stored, dated, list(table.keys) + [DAY])
    store.append(table.name, new_rows.select(*table.stored_schema.fieldNames()), partition_by=[DAY])


def upsert_snapshot(store: QuoteStore, name: str, fresh: DataFrame, keys: Sequence[str],
                    schema: T.StructType) -> int:
    """Keyed upsert of ``fresh`` into snapshot table ``name``; returns the new version."""
    stored = store.read_snapshot(name, schema)
    return store.replace(name, keyed_upsert(stored, fresh.select(*schema.fieldNames()), keys))


def refresh_gold(store: QuoteStore, table: HistoryTable, history: DataFrame | None = None) -> None:
    """Recompute the feed's dashboard tables from a whole history and upsert them.

    The incremental path (``apply_batch``) never needs this; it serves back-fills and
    repairs, for instance after the history was loaded by other means.
    """
    history = history if history is not None else read_history(store, table)
    for g in table.gold:
        upsert_snapshot(store, g.name, g.compute(history), g.keys, g.schema)


def _is_stock(table: HistoryTable) -> bool:
    return table.instrument == "symbol"


def write_changes(store: QuoteStore, table: HistoryTable, candidates: DataFrame, batch: int,
                  job: str = "refresh") -> tuple[DataFrame, bool]:
    """Step 1: this batch's new history rows, written once; returns them and whether just written."""
    folder = f"{table.name}_changes/job={job}/batch={batch:012d}"
    fresh = not store.is_committed(folder)
    if fresh:
        dated = candidates.withColumn(DAY, utc_date(table.time))
        new_rows = insert_if_absent(_stored_days(store, table, dated), dated, list(table.keys) + [DAY])
        store.write_once(folder, new_rows.select(*table.stored_schema.fieldNames()))
    return store.read_folder(folder, table.stored_schema), fresh


def append_changes(store: QuoteStore, table: HistoryTable, changes: DataFrame, just_written: bool) -> None:
    """Step 2: append change-log rows to the history (only missing ones when resuming)."""
    rows = changes if just_written else insert_if_absent(_stored_days(store, table, changes), changes,
                                                         list(table.keys) + [DAY])
    store.append(table.name, rows, partition_by=[DAY])


def _state_name(table: HistoryTable) -> str:
    return f"{table.name}_day_state"


def read_day_state(store: QuoteStore, table: HistoryTable) -> DataFrame:
    schema = STOCK_DAY_STATE if _is_stock(table) else CRYPTO_DAY_STATE
    return store.read_snapshot(_state_name(table), schema)


def merge_day_state(store: QuoteStore, table: HistoryTable, changes: DataFrame, batch: int,
                    job: str = "refresh") -> DataFrame:
    """Step 3: merge the change log into the stored day state once; returns touched days."""
    rows = changes.drop(DAY)
    fresh = summary.stock_day_state(rows) if _is_stock(table) else summary.crypto_day_state(rows)
    touched = fresh.select(table.instrument, "trade_date")
    stored = read_day_state(store, table)
    row = stored.select(THROUGH).first()  # every row holds the same marks
    done = row[0] if row else {}
    if done.get(job, -1) >= batch:
        return touched
    t = touched.select(F.col(table.instrument).alias("_i"), F.col("trade_date").alias("_d"))
    match = (stored[table.instrument] == t["_i"]) & stored["trade_date"].eqNullSafe(t["_d"])
    before = stored.join(t, match, "left_semi").drop(THROUGH)
    kept = stored.join(t, match, "left_anti").drop(THROUGH)
    merged = summary.merge_day_states(before.unionByName(fresh), table.instrument)
    marks = F.create_map(*(F.lit(v).cast(t) for mark in (done | {job: batch}).items() for v, t in zip(mark, ("string", "long"), strict=True)))
    store.replace(_state_name(table), kept.unionByName(merged).withColumn(THROUGH, marks))
    return touched


_LATEST = {
    "symbol": ("fetched_at", ["current_price", "change_amount", "change_percent"]),
    "crypto": ("last_updated_at", ["usd_price", "market_cap", "usd_24h_vol"]),
}


def _latest_schema(table: HistoryTable) -> T.StructType:
    time, values = _LATEST[table.instrument]
    return T.StructType([table.schema[table.instrument], table.schema[time]] + [table.schema[v] for v in values])


def merge_latest(store: QuoteStore, table: HistoryTable, changes: DataFrame) -> DataFrame:
    """Step 4: keep the newest row per instrument; returns the touched instruments' rows."""
    time, values = _LATEST[table.instrument]
    name, schema = f"{table.name}_latest", _latest_schema(table)
    stored = store.read_snapshot(name, schema)
    fresh = gold.latest_by_time(changes, table.instrument, time, [time] + values)
    both = stored.join(fresh.select(table.instrument), table.instrument, "left_semi").unionByName(fresh)
    newest = gold.latest_by_time(both, table.instrument, time, [time] + values)
    store.replace(name, keyed_upsert(stored, newest, [table.instrument]))
    return newest


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]


def apply_batch(store: QuoteStore, table: HistoryTable, candidates: DataFrame, batch: int,
                daily_candles: bool = False, job: str = "refresh") -> None:
    """Apply one batch of candidate rows through history, state and dashboard tables.

    Batch numbers count within ``job``; jobs that share a store need different names.
    """
    changes, just_written = write_changes(store, table, candidates, batch, job)
    if changes.isEmpty():
        return
    append_changes(store, table, changes, just_written)
    touched = merge_day_state(store, table, changes, batch, job)
    newest = merge_latest(store, table, changes.drop(DAY))
    state = read_day_state(store, table).drop(THROUGH)
    kpi, treemap = table.gold[0], table.gold[1]
    steps = [lambda: upsert_snapshot(store, kpi.name, kpi.compute(newest), kpi.keys, kpi.schema)]
    if _is_stock(table):
        view = summary.stock_summary_view(state)
        candles = table.gold[2]
        steps.append(lambda: upsert_snapshot(store, treemap.name, summary.treemap_from_summary(view, "symbol"),
                                             treemap.keys, treemap.schema))
        steps.append(lambda: upsert_snapshot(store, candles.name,
                                             summary.ranked_candles(view, touched, gold.RECENT_DAYS),
                                             candles.keys, candles.schema))
        if daily_candles:
            days = view.join(touched.where(F.col("trade_date").isNotNull()), ["symbol", "trade_date"], "left_semi")
            steps.append(lambda: upsert_snapshot(store, DAILY_CANDLES, summary.candles_from_summary(days),
                                                 ("symbol", "candle_time"), schemas.STOCK_CANDLES))
    else:
        steps.append(lambda: upsert_snapshot(store, treemap.name, summary.treemap_from_summary(state, "crypto"),
                                             treemap.keys, treemap.schema))
    run_together(*steps)
