-- Landed raw files per feed and data year.
-- DuckDB SQL over the landing tables registered as views under their names.
SELECT CASE WHEN path LIKE '%/world_bank/%' THEN 'indicators' ELSE 'emissions' END AS feed,
       TRY_CAST(regexp_extract(path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS year,
       count(*) AS files, count(*) FILTER (WHERE bytes = 0) AS empty_files, sum(bytes) AS bytes,
       min(updated_at) AS first_landed, max(updated_at) AS last_landed
FROM raw_objects
WHERE path LIKE '%.csv' AND (path LIKE '%/world_bank/%' OR path LIKE '%/climate_trace/%')
GROUP BY ALL;
