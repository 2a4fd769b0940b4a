-- Each version of each indicator and gas value, with the time it was current.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, run_id, indicator, year, fetched_at, json_extract(body, '$[1]') AS el
  FROM indicator_responses
  WHERE endpoint = 'indicator' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'),
lists AS (SELECT *, el::JSON[] AS items FROM calls WHERE coalesce(try(json_type(el)), '') = 'ARRAY'),
items AS (
  SELECT fetch_id, run_id, indicator, year, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
  FROM lists),
observed AS (
  SELECT 'indicators' AS feed, indicator AS metric, json_extract_string(item, '$.countryiso3code') AS country, year,
         fetched_at, fetch_id, pos, CAST(json_extract_string(item, '$.value') AS DOUBLE) AS value
  FROM items
  WHERE json_extract_string(item, '$.value') IS NOT NULL AND json_extract_string(item, '$.countryiso3code') <> ''),
ecalls AS (
  SELECT DISTINCT ON (fetch_id) * FROM emission_responses
  WHERE endpoint = 'country/emissions' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'),
recs AS (
  SELECT fetch_id, run_id, year, fetched_at, CAST(generate_subscripts(r, 1) - 1 AS INTEGER) AS pos, unnest(r) AS rec
  FROM (SELECT *, body::JSON[] AS r FROM ecalls)),
objs AS (
  SELECT fetch_id, run_id, year, fetched_at, pos, json_extract_string(rec, '$.country') AS country,
         json_extract(rec, '$.emissions') AS em
  FROM recs WHERE coalesce(try(json_type(json_extract(rec, '$.emissions'))), '') = 'OBJECT'),
entries AS (
  SELECT fetch_id, pos, gas, run_id, year, country,
         CASE WHEN regexp_full_match(json_extract_string(em, '$."' || gas || '"'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(em, '$."' || gas || '"') AS DOUBLE) END AS value, fetched_at
  FROM (SELECT *, unnest(json_keys(em)) AS gas FROM objs)),
fetched AS (
  SELECT feed, metric, country, year, fetched_at, arg_max(value, struct_pack(f := fetch_id, p := pos)) AS value
  FROM (SELECT * FROM observed UNION ALL
        SELECT 'emissions', gas, country, year, fetched_at, fetch_id, pos, value FROM entries
        WHERE country IS NOT NULL AND value IS NOT NULL)
  GROUP BY ALL),
starts AS (
  SELECT * FROM fetched
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY feed, metric, country, year ORDER BY fetched_at))
SELECT feed, metric, country, year, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY feed, metric, country, year ORDER BY fetched_at) AS valid_to, value
FROM starts;
