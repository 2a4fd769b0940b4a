-- Batches of 20 countries per run and year 2015 to 2024.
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
  FROM (SELECT run_id, body::JSON[] AS a FROM chosen)),
codes AS (SELECT run_id, list(alpha3 ORDER BY pos) FILTER (WHERE alpha3 IS NOT NULL) AS l FROM entries GROUP BY run_id),
batches AS (
  SELECT run_id, l, CAST(unnest(range(0, CAST(ceil(len(l) / 20.0) AS BIGINT))) AS INTEGER) AS batch_no FROM codes WHERE len(l) > 0)
SELECT run_id, CAST(y.range AS INTEGER) AS year, batch_no, array_to_string(l[batch_no * 20 + 1 : batch_no * 20 + 20], ',') AS countries,
       CAST(y.range AS INTEGER) AS since_year, CAST(y.range + 1 AS INTEGER) AS to_year
FROM batches, range(2015, 2025) AS y;
