-- Stock quote objects first written at or after the midpoint of the feed's first-write times.
WITH feed AS (
    SELECT * FROM bronze_objects WHERE starts_with(object_key, 'stocks/') AND ends_with(object_key, '.json')
), firsts AS (
    SELECT object_key, arg_min(last_modified, version) AS first_written FROM feed GROUP BY object_key
), cut AS (
    SELECT to_timestamp((epoch_us(min(first_written)) + (epoch_us(max(first_written)) - epoch_us(min(first_written))) / 2) / 1e6) AS c
    FROM firsts
), latest AS (
    SELECT object_key, version, body, row_number() OVER (PARTITION BY object_key ORDER BY version DESC) AS rn FROM feed
)
SELECT l.object_key, l.version, l.body
FROM latest l JOIN firsts f ON l.object_key = f.object_key, cut
WHERE l.rn = 1 AND f.first_written >= cut.c
