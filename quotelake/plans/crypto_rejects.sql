-- Coin messages barred from the history, with the first failed check.
SELECT seq, CASE
        WHEN usd IS NULL THEN 'usd missing'
        WHEN isnan(usd) THEN 'usd is NaN'
        WHEN usd = 0 THEN 'usd is zero'
        WHEN last_updated_at IS NULL THEN 'last_updated_at missing'
        WHEN last_updated_at = 0 THEN 'last_updated_at is zero'
        WHEN crypto IS NULL THEN 'crypto missing'
    END AS reason
FROM coin_ticks
WHERE usd IS NULL OR isnan(usd) OR usd = 0 OR last_updated_at IS NULL OR last_updated_at = 0 OR crypto IS NULL
