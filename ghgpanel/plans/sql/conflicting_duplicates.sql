-- Observations given more than once in one run with different values.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (SELECT DISTINCT ON (fetch_id) * FROM indicator_responses
  WHERE endpoint = 'indicator' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'),
lists AS (
  SELECT fetch_id, run_id, indicator, year, fetched_at, json_extract(body, '$[1]')::JSON[] AS items
  FROM calls WHERE coalesce(try(json_type(json_extract(body, '$[1]'))), '') = 'ARRAY'),
items AS (
  SELECT fetch_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, run_id, indicator, year, fetched_at,
         unnest(items) AS item
  FROM lists),
obs AS (
  SELECT fetch_id, pos, run_id, indicator, year,
         json_extract_string(item, '$.countryiso3code') AS country,
         CASE WHEN regexp_full_match(json_extract_string(item, '$.value'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(item, '$.value') AS DOUBLE) END AS value, fetched_at
  FROM items),
valid AS (SELECT * FROM obs WHERE value IS NOT NULL AND country IS NOT NULL AND country <> '')
SELECT run_id, indicator, year, country, count(*) AS observations,
       arg_min(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) AS first_value, arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) AS last_value
FROM valid GROUP BY ALL HAVING count(DISTINCT value) >= 2;
