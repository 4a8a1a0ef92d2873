-- Latest update per coin with the 2 dp volume and its ratio to market cap.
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
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY crypto ORDER BY last_updated_at DESC) AS k FROM silver
), vol AS (
    SELECT crypto, usd_price, market_cap, (CASE WHEN abs(usd_24h_vol * 100.0 - trunc(usd_24h_vol * 100.0)) = 0.5 THEN 2 * round(usd_24h_vol * 100.0 / 2) ELSE round(usd_24h_vol * 100.0) END) / 100.0 + 0.0 AS v FROM latest WHERE k = 1
)
SELECT crypto, usd_price AS current_price, market_cap, v AS trading_volume_24h,
       CASE WHEN market_cap <> 0 THEN v / market_cap END AS market_cap_ratio
FROM vol
