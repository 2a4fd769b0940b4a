-- Calls per feed, endpoint and run by outcome.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (
  SELECT 'indicators' AS feed, fetch_id, run_id, endpoint, status FROM indicator_responses
  UNION ALL
  SELECT 'emissions' AS feed, fetch_id, run_id, endpoint, status FROM emission_responses)
SELECT feed, endpoint, run_id, count(DISTINCT fetch_id) AS calls,
       count(DISTINCT fetch_id) FILTER (WHERE status = 200) AS ok,
       count(DISTINCT fetch_id) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(DISTINCT fetch_id) FILTER (WHERE status IS NULL) AS no_response
FROM calls GROUP BY ALL;
