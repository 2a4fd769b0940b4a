-- Successful emissions calls as one row per record and gas.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH ecalls AS (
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
  FROM (SELECT *, unnest(json_keys(em)) AS gas FROM objs))
SELECT fetch_id, pos, gas, run_id, year, country, value FROM entries;
