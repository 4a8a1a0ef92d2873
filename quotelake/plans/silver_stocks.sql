-- Stock history: first valid arrival per (symbol, fetched_at), vendor fields rounded half to even.
WITH staged AS (
    SELECT * FROM stock_ticks
    WHERE c IS NOT NULL AND NOT isnan(c) AND c <> 0 AND fetched_at IS NOT NULL AND fetched_at <> 0
      AND symbol IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS rn FROM staged
), silver AS (
    SELECT symbol, c AS current_price,
           (CASE WHEN abs(h * 100.0 - trunc(h * 100.0)) = 0.5 THEN 2 * round(h * 100.0 / 2) ELSE round(h * 100.0) END) / 100.0 + 0.0 AS day_high,
           (CASE WHEN abs(l * 100.0 - trunc(l * 100.0)) = 0.5 THEN 2 * round(l * 100.0 / 2) ELSE round(l * 100.0) END) / 100.0 + 0.0 AS day_low,
           (CASE WHEN abs(o * 100.0 - trunc(o * 100.0)) = 0.5 THEN 2 * round(o * 100.0 / 2) ELSE round(o * 100.0) END) / 100.0 + 0.0 AS day_open,
           (CASE WHEN abs(pc * 100.0 - trunc(pc * 100.0)) = 0.5 THEN 2 * round(pc * 100.0 / 2) ELSE round(pc * 100.0) END) / 100.0 + 0.0 AS prev_close,
           d AS change_amount,
           (CASE WHEN abs(dp * 10000.0 - trunc(dp * 10000.0)) = 0.5 THEN 2 * round(dp * 10000.0 / 2) ELSE round(dp * 10000.0) END) / 10000.0 + 0.0 AS change_percent,
           make_timestamp(t * 1000000) AS market_timestamp,
           make_timestamp(fetched_at * 1000000) AS fetched_at
    FROM ranked WHERE rn = 1
)
SELECT * FROM silver
