-- Gain, swing and deepest fall per instrument, from its last positive price of each day.
WITH quotes AS (
    SELECT 'stocks' AS feed, symbol AS instrument, fetched_at AS quoted, arg_min(c, seq) AS price, arg_min_null(t, seq) AS t FROM stock_ticks
    WHERE c IS NOT NULL AND NOT isnan(c) AND c <> 0 AND fetched_at <> 0 AND symbol IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'crypto', crypto, last_updated_at, arg_min(usd, seq), last_updated_at FROM coin_ticks
    WHERE usd IS NOT NULL AND NOT isnan(usd) AND usd <> 0 AND last_updated_at <> 0 AND crypto IS NOT NULL
    GROUP BY ALL
), closes AS (
    SELECT feed, instrument, t // 86400 AS day, arg_max(price, (t, quoted)) AS close FROM quotes
    WHERE price > 0 AND isfinite(price) AND t <> 0
    GROUP BY ALL
), moves AS (
    SELECT *, close / lag(close) OVER past - 1 AS change, 1 - close / max(close) OVER past AS fall
    FROM closes WINDOW past AS (PARTITION BY feed, instrument ORDER BY day)
)
SELECT feed, instrument, count(*) AS days, arg_max(close, day) / arg_min(close, day) - 1 AS total_return,
       stddev_pop(change) AS volatility, min(change) AS worst_return, max(fall) AS max_drawdown
FROM moves GROUP BY feed, instrument
