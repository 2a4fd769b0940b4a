-- Per feed, run and year of an extraction: countries landed and calls rejected.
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
valid AS (SELECT * FROM obs WHERE value IS NOT NULL AND country IS NOT NULL AND country <> ''),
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
ind_wide AS (SELECT DISTINCT run_id, country, year FROM valid WHERE indicator IN ('SP.POP.TOTL', 'NY.GDP.PCAP.CD', 'SI.POV.GAPS', 'SP.DYN.LE00.IN', 'SE.SEC.ENRR', 'SI.POV.GINI', 'SL.UEM.TOTL.ZS', 'EN.ATM.CO2E.PC') AND year BETWEEN 1995 AND 2024),
em_wide AS (SELECT DISTINCT run_id, country, year FROM entries WHERE country IS NOT NULL AND year BETWEEN 1995 AND 2024),
ind_calls AS (
  SELECT 'indicators' AS feed, run_id, year, fetch_id,
         status IS NULL OR status <> 200 OR coalesce(try(json_type(body)), '') <> 'ARRAY' AS rejected
  FROM indicator_responses WHERE endpoint = 'indicator' AND year BETWEEN 1995 AND 2024),
em_calls AS (
  SELECT 'emissions' AS feed, run_id, year, fetch_id,
         status IS NULL OR status <> 200 OR coalesce(try(json_type(body)), '') <> 'ARRAY' AS rejected
  FROM emission_responses WHERE endpoint = 'country/emissions' AND year BETWEEN 1995 AND 2024),
calls_all AS (SELECT * FROM ind_calls UNION ALL SELECT * FROM em_calls),
per AS (SELECT feed, run_id, year, count(DISTINCT fetch_id) FILTER (WHERE rejected) AS rejected_calls FROM calls_all GROUP BY ALL),
landed AS (
  SELECT 'indicators' AS feed, run_id, year, count(*) AS n FROM ind_wide GROUP BY ALL
  UNION ALL
  SELECT 'emissions' AS feed, run_id, year, count(*) AS n FROM em_wide GROUP BY ALL)
SELECT p.feed, p.run_id, p.year, coalesce(l.n, 0) AS countries, p.rejected_calls
FROM per p LEFT JOIN landed l ON l.feed = p.feed AND l.run_id = p.run_id AND l.year = p.year;
