-- Valid items of successful indicator calls, one row per item.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, run_id, indicator, year, fetched_at, json_extract(body, '$[1]') AS el
  FROM indicator_responses
  WHERE endpoint = 'indicator' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'),
lists AS (SELECT *, el::JSON[] AS items FROM calls WHERE coalesce(try(json_type(el)), '') = 'ARRAY'),
items AS (
  SELECT fetch_id, run_id, indicator, year, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
  FROM lists)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, run_id, indicator, year,
       json_extract_string(item, '$.countryiso3code') AS country,
       CAST(json_extract_string(item, '$.value') AS DOUBLE) AS value, fetched_at
FROM items
WHERE json_extract_string(item, '$.value') IS NOT NULL
  AND json_extract_string(item, '$.countryiso3code') IS NOT NULL
  AND json_extract_string(item, '$.countryiso3code') <> '';
