-- Calls stored more than once.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (
  SELECT 'indicators' AS feed, fetch_id FROM indicator_responses
  UNION ALL
  SELECT 'emissions' AS feed, fetch_id FROM emission_responses)
SELECT feed, fetch_id, count(*) AS copies FROM calls GROUP BY ALL HAVING count(*) > 1;
