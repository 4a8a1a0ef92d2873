-- Staged stock messages: usable price and poll time, renamed, epoch seconds as UTC times.
SELECT seq, symbol,
       c AS current_price, h AS day_high, l AS day_low, o AS day_open, pc AS prev_close,
       d AS change_amount, dp AS change_percent,
       make_timestamp(t * 1000000) AS market_timestamp,
       make_timestamp(fetched_at * 1000000) AS fetched_at
FROM stock_ticks
WHERE c IS NOT NULL AND NOT isnan(c) AND c <> 0 AND fetched_at IS NOT NULL AND fetched_at <> 0
