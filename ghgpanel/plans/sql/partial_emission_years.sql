-- Run-years of the emissions feed with failed batches or unanswered countries.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (
  SELECT DISTINCT fetch_id, run_id, year, batch_no, countries,
         coalesce(status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY', false) AS ok, body
  FROM emission_responses WHERE endpoint = 'country/emissions'),
per_batch AS (SELECT run_id, year, batch_no, bool_or(ok) AS ok FROM calls WHERE batch_no IS NOT NULL GROUP BY ALL),
asked AS (SELECT DISTINCT run_id, year, unnest(string_split(countries, ',')) AS code FROM calls WHERE countries IS NOT NULL),
named AS (
  SELECT DISTINCT run_id, year, json_extract_string(unnest(body::JSON[]), '$.country') AS code FROM calls WHERE ok),
missing AS (
  SELECT a.run_id, a.year, count(*) AS n FROM asked a
  WHERE a.code <> '' AND NOT EXISTS (SELECT 1 FROM named m WHERE m.run_id = a.run_id AND m.year IS NOT DISTINCT FROM a.year AND m.code = a.code)
  GROUP BY ALL),
ry AS (SELECT DISTINCT run_id, year FROM calls)
SELECT ry.run_id, ry.year,
       (SELECT count(*) FROM per_batch b WHERE b.run_id = ry.run_id AND b.year IS NOT DISTINCT FROM ry.year) AS batches,
       (SELECT count(*) FROM per_batch b WHERE b.run_id = ry.run_id AND b.year IS NOT DISTINCT FROM ry.year AND NOT b.ok) AS failed_batches,
       coalesce((SELECT n FROM missing m WHERE m.run_id = ry.run_id AND m.year IS NOT DISTINCT FROM ry.year), 0) AS missing_countries,
       (SELECT count(*) FROM per_batch b WHERE b.run_id = ry.run_id AND b.year IS NOT DISTINCT FROM ry.year AND NOT b.ok) = 0
         AND coalesce((SELECT n FROM missing m WHERE m.run_id = ry.run_id AND m.year IS NOT DISTINCT FROM ry.year), 0) = 0 AS complete
FROM ry;
