-- Indicator requests where a run fetched fewer pages than the feed reported.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (
  SELECT run_id, indicator, year, page, TRY_CAST(json_extract_string(body, '$[0].pages') AS INTEGER) AS pages
  FROM indicator_responses
  WHERE endpoint = 'indicator' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'
    AND coalesce(try(json_type(json_extract(body, '$[1]'))), '') = 'ARRAY')
SELECT run_id, indicator, year, max(pages) AS pages_reported, count(DISTINCT page) AS pages_fetched
FROM calls WHERE pages >= 1 GROUP BY ALL HAVING count(DISTINCT page) < max(pages);
