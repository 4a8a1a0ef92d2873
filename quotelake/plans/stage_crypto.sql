-- Staged coin messages: usable price and update time, epoch seconds as UTC times.
SELECT seq, crypto, usd, usd_market_cap, usd_24h_vol, usd_24h_change,
       make_timestamp(last_updated_at * 1000000) AS last_updated_at
FROM coin_ticks
WHERE usd IS NOT NULL AND NOT isnan(usd) AND usd <> 0 AND last_updated_at IS NOT NULL AND last_updated_at <> 0
