-- Entity ids of the indicator feed's country list, runs listing each and the latest name.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (SELECT * FROM indicator_responses
  WHERE endpoint = 'countries' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'
    AND coalesce(try(json_type(json_extract(body, '$[1]'))), '') = 'ARRAY'),
e AS (
  SELECT fetch_id, run_id, fetched_at, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos, unnest(l) AS item
  FROM (SELECT *, json_extract(body, '$[1]')::JSON[] AS l FROM calls))
SELECT json_extract_string(item, '$.id') AS id, count(DISTINCT run_id) AS runs,
       arg_max(json_extract_string(item, '$.name'), struct_pack(t := fetched_at, f := fetch_id, p := pos)) AS latest_name
FROM e WHERE json_extract_string(item, '$.id') IS NOT NULL GROUP BY 1;
