-- Current objects of the raw store: the latest write of every key.
SELECT object_key, version, last_modified, body
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY version DESC) AS rn FROM bronze_objects)
WHERE rn = 1
