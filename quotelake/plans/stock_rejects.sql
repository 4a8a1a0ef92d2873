-- Stock messages barred from the history, with the first failed check.
SELECT seq, CASE
        WHEN c IS NULL THEN 'c missing'
        WHEN isnan(c) THEN 'c is NaN'
        WHEN c = 0 THEN 'c is zero'
        WHEN fetched_at IS NULL THEN 'fetched_at missing'
        WHEN fetched_at = 0 THEN 'fetched_at is zero'
        WHEN symbol IS NULL THEN 'symbol missing'
    END AS reason
FROM stock_ticks
WHERE c IS NULL OR isnan(c) OR c = 0 OR fetched_at IS NULL OR fetched_at = 0 OR symbol IS NULL
