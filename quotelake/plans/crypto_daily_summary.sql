-- Mergeable per-coin, per-day summary with the day's latest update.
WITH staged AS (
    SELECT * FROM coin_ticks
    WHERE usd IS NOT NULL AND NOT isnan(usd) AND usd <> 0 AND last_updated_at IS NOT NULL
      AND last_updated_at <> 0 AND crypto IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY crypto, last_updated_at ORDER BY seq) AS rn FROM staged
), silver AS (
    SELECT crypto,
           (CASE WHEN abs(usd * 100000.0 - trunc(usd * 100000.0)) = 0.5 THEN 2 * round(usd * 100000.0 / 2) ELSE round(usd * 100000.0) END) / 100000.0 + 0.0 AS usd_price,
           (CASE WHEN abs(usd_market_cap * 100000.0 - trunc(usd_market_cap * 100000.0)) = 0.5 THEN 2 * round(usd_market_cap * 100000.0 / 2) ELSE round(usd_market_cap * 100000.0) END) / 100000.0 + 0.0 AS market_cap,
           usd_24h_vol,
           (CASE WHEN abs(usd_24h_change * 100.0 - trunc(usd_24h_change * 100.0)) = 0.5 THEN 2 * round(usd_24h_change * 100.0 / 2) ELSE round(usd_24h_change * 100.0) END) / 100.0 + 0.0 AS change_24hr,
           make_timestamp(last_updated_at * 1000000) AS last_updated_at
    FROM ranked WHERE rn = 1
), dated AS (
    SELECT *, CAST(last_updated_at AS DATE) AS trade_date FROM silver
), stats AS (
    SELECT crypto, trade_date, count(*) AS n, avg(usd_price) AS mean_price, max(last_updated_at) AS last_update
    FROM dated GROUP BY crypto, trade_date
), m2 AS (
    SELECT d.crypto, d.trade_date, sum((d.usd_price - s.mean_price) * (d.usd_price - s.mean_price)) AS m2
    FROM dated d JOIN stats s ON d.crypto = s.crypto AND d.trade_date = s.trade_date
    GROUP BY d.crypto, d.trade_date
)
SELECT s.crypto, s.trade_date, n, mean_price, m2.m2, last_update
FROM stats s JOIN m2 ON s.crypto = m2.crypto AND s.trade_date = m2.trade_date
