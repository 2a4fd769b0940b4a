-- Each run's ordered emissions country list.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH lists AS (
  SELECT run_id, arg_min(fetch_id, struct_pack(t := fetched_at, f := fetch_id)) AS fetch_id
  FROM emission_responses
  WHERE endpoint = 'definitions/countries' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'
  GROUP BY run_id),
chosen AS (
  SELECT DISTINCT ON (r.fetch_id) l.run_id, r.body FROM lists l JOIN emission_responses r USING (fetch_id)),
entries AS (
  SELECT run_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos, json_extract_string(unnest(a), '$.alpha3') AS alpha3
  FROM (SELECT run_id, body::JSON[] AS a FROM chosen))
SELECT run_id, pos, alpha3 FROM entries;
