-- Coin history where the last message per (crypto, last_updated_at) wins, then validity applies.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY crypto, last_updated_at ORDER BY seq DESC) AS rn
    FROM coin_ticks WHERE crypto IS NOT NULL AND last_updated_at IS NOT NULL
)
SELECT crypto,
       (CASE WHEN abs(usd * 100000.0 - trunc(usd * 100000.0)) = 0.5 THEN 2 * round(usd * 100000.0 / 2) ELSE round(usd * 100000.0) END) / 100000.0 + 0.0 AS usd_price,
       (CASE WHEN abs(usd_market_cap * 100000.0 - trunc(usd_market_cap * 100000.0)) = 0.5 THEN 2 * round(usd_market_cap * 100000.0 / 2) ELSE round(usd_market_cap * 100000.0) END) / 100000.0 + 0.0 AS market_cap,
       usd_24h_vol,
       (CASE WHEN abs(usd_24h_change * 100.0 - trunc(usd_24h_change * 100.0)) = 0.5 THEN 2 * round(usd_24h_change * 100.0 / 2) ELSE round(usd_24h_change * 100.0) END) / 100.0 + 0.0 AS change_24hr,
       make_timestamp(last_updated_at * 1000000) AS last_updated_at
FROM ranked
WHERE rn = 1 AND usd IS NOT NULL AND NOT isnan(usd) AND usd <> 0 AND last_updated_at <> 0
