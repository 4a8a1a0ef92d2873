-- Quotes whose price leaves that of the quote before by over a fifth and returns at the quote after.
WITH quotes AS (
    SELECT 'stocks' AS feed, symbol AS instrument, fetched_at AS quoted, arg_min(c, seq) AS price FROM stock_ticks
    WHERE c IS NOT NULL AND NOT isnan(c) AND c <> 0 AND fetched_at <> 0 AND symbol IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'crypto', crypto, last_updated_at, arg_min(usd, seq) FROM coin_ticks
    WHERE usd IS NOT NULL AND NOT isnan(usd) AND usd <> 0 AND last_updated_at <> 0 AND crypto IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, lag(price) OVER quote AS price_before, lead(price) OVER quote AS price_after
    FROM quotes WINDOW quote AS (PARTITION BY feed, instrument ORDER BY quoted)
)
SELECT feed, instrument, make_timestamp(quoted * 1000000) AS quote_time, price, price_before, price_after
FROM placed
WHERE abs(price - price_before) > 0.2 * abs(price_before) AND abs(price - price_after) > 0.2 * abs(price_after)
  AND abs(price_after - price_before) <= 0.2 * abs(price_before)
